"""Queries that run each operator on a table in a folder, summarizing large outputs as hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    crc32,
    expr,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from linkaudit.filesystem import Location
from linkaudit.llm.decontamination import measure_contamination
from linkaudit.llm.extraction import extract_main_text
from linkaudit.llm.licenses import scan_licenses
from linkaudit.llm.packing import split_into_pieces, pack_sequences, place_pieces
from linkaudit.llm.positional_index import build_index
from linkaudit.llm.quality import evaluate_quality
from linkaudit.llm.sharding import assign_shards
from linkaudit.llm.simhash import group_near_duplicates
from linkaudit.llm.texts import utf8
from linkaudit.llm.token_files import read_token_files, write_token_files
from linkaudit.llm.tokens import ID_BYTES, Vocabulary
from linkaudit.llm.warc import fetch_pages, write_archive
from linkaudit.workspace import LARGE_ROW_PARQUET_OPTIONS, make_temp_path, save_parquet

TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 2
PAD_ID = 0
FILE_END_ID = 1
N_SHARDS = 16

_PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_ID_STORAGE_OPTIONS = {**LARGE_ROW_PARQUET_OPTIONS, "compression": "zstd"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, folder) / f"{name}.parquet").pattern)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_table(spark, folder, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence, offset and token ID checksum."""
    pieces = split_into_pieces(documents, Vocabulary.load(TOKENIZER), PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def write_sequences(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the padded training sequences to a new folder and return their `packing_layout`."""
    pieces = split_into_pieces(documents, Vocabulary.load(TOKENIZER), PACKED_END_ID)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    sequences = pack_sequences(pieces, PAD_ID, _PIECE_COLUMNS, **_ID_STORAGE_OPTIONS)
    saved_sequences = save_parquet(sequences, output_path, **_ID_STORAGE_OPTIONS)
    pieces = saved_sequences.select("sequence_id", inline("pieces"))
    return pieces.select(*_PIECE_COLUMNS, "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    index = build_index(read_table(spark, folder, "documents"))
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards, balanced by row count and stratified by source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        "source",
    )
    identity_cols = ("doc_id", "size", "text_crc32")
    return assign_shards(documents, N_SHARDS, identity=identity_cols).select(
        *identity_cols,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices and tags, with a restrictiveness score."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("base_places").cast("long").alias("n_base"),
        array_min("base_places").alias("first_word"),
        array_max("base_places").alias("last_word"),
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, fetch them back through the capture index and summarize each record."""
    pages = read_table(spark, folder, "pages")
    archive = _scratch_folder(spark, "archive")
    write_archive(pages, archive.path)
    archive.delete_on_exit()
    return fetch_pages(pages.select("page_id", "url"), archive.path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and summarize each document."""
    documents = read_table(spark, folder, "documents")
    token_dir = _scratch_folder(spark, "tokens")
    write_token_files(
        documents, token_dir.path, Vocabulary.load(TOKENIZER), FILE_END_ID
    )
    token_dir.delete_on_exit()
    return read_token_files(spark, token_dir.path).select(
        "doc_id",
        "start",
        expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _scratch_folder(spark: SparkSession, label: str) -> Location:
    return Location(spark, make_temp_path(spark, label))
