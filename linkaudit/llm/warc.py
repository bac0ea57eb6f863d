"""Write pages to deduplicated WARC files with a capture index, and fetch them by URL.

An archive is a folder with the WARC files in `warc` and their index in `index`.
"""

from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, when

from linkaudit.batches import Rows, map_rows
from linkaudit.filesystem import Location
from linkaudit.llm.capture_index import (
    CaptureIndex,
    capture_key,
    list_shards,
    write_index,
)
from linkaudit.llm.outputs import unique_part_name, require_empty_folder
from linkaudit.llm.ranking import estimate_num_partitions
from linkaudit.llm.texts import utf8
from linkaudit.llm.warc_records import (
    Capture,
    Record,
    info_record,
    page_record,
    parse_record,
)
from linkaudit.operators.skew import lookup_join, repartition_if_small
from linkaudit.task_files import SharedFolder
from linkaudit.workspace import materialize

_BYTES_PER_READER = 32 << 20
_CAPTURE_SCHEMA = "key string, original string, digest string, filename string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id string, url string, record_type string, refers_to string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new archive; return index shards.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
    written as a response record and the others as revisit records that refer to it. Records are
    timestamped with `captured_at`, which defaults to the current time.

    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`. Every row is
    written. Duplicates that tie for the smallest ID, or whose IDs are all null, are all written as
    responses. Empty input produces an archive with no records.
    """
    archive = require_empty_folder(pages.sparkSession, folder)
    df = pages.select(
        "page_id", col("url").cast("string"), utf8("html").alias("payload")
    )
    df = repartition_if_small(df, "page_id").withColumn("digest", sha2("payload", 256))
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    df = lookup_join(df, materialize(originals.drop("n"), "originals"), "digest")
    original_id = col("first.page_id")
    original_url = col("first.url")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    records = df.select(
        capture_key(col("url"), col("page_id")).alias("key"),
        when(is_revisit, capture_key(original_url, original_id)).alias("original_key"),
        col("page_id").cast("string"),
        "url",
        "digest",
        "payload",
        original_id.cast("string").alias("original_id"),
        original_url.alias("original_url"),
    )
    write_files = partial(
        _write_files,
        uri=(archive / "warc").uri,
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
    )
    captures = materialize(map_rows(records, write_files, _CAPTURE_SCHEMA), "captures")
    return write_index(captures, archive / "index", block_lines)


def fetch_pages(lookup_keys: DataFrame, folder: str) -> DataFrame:
    """Fetch archived records by `url`, or by `url` and `page_id` if both columns are present.

    Returns `page_id`, `url`, `record_type`, `refers_to` and `payload` for each record. Revisits
    resolve to the payload of the original response. IDs are cast to the type of the input
    `page_id` if present, and are strings otherwise. URLs are matched by `url_key`. Duplicate
    lookup keys are fetched once, and unmatched keys produce no rows.
    """
    if "page_id" not in lookup_keys.columns:
        return _fetch(lookup_keys.select(capture_key(col("url"))), folder)
    id_type = lookup_keys.schema["page_id"].dataType
    records = _fetch(
        lookup_keys.select(capture_key(col("url"), col("page_id"))), folder
    )
    return records.withColumns(
        {c: col(c).cast(id_type) for c in ("page_id", "refers_to")}
    )


def _fetch(prefixes: DataFrame, folder: str) -> DataFrame:
    spark = prefixes.sparkSession
    archive = Location(spark, folder)
    n_partitions = estimate_num_partitions(prefixes, _BYTES_PER_READER)
    prefixes = prefixes.toDF("prefix").select(col("prefix").cast("binary")).distinct()
    read_records = partial(
        _read_records,
        warc_uri=(archive / "warc").uri,
        index_uri=(archive / "index").uri,
        shards=spark.sparkContext.broadcast(list_shards(archive / "index")),
    )
    # Sort by key so that each task's lookups hit few index blocks and read each block once.
    sorted_df = prefixes.repartitionByRange(
        n_partitions, "prefix"
    ).sortWithinPartitions("prefix")
    return map_rows(sorted_df, read_records, _RECORD_SCHEMA)


def _write_files(records: Rows, uri: str, date: str, file_bytes: int) -> Rows:
    for first in records:
        name = f"{unique_part_name()}.warc.gz"
        with SharedFolder(uri).create(name) as file:
            offset = file.write(info_record(name, date))
            for key, original_key, page_id, url, digest, payload, *ref in chain(
                [first], records
            ):
                original = Capture(*ref, digest) if original_key else None
                record = page_record(
                    Capture(page_id, url, digest), payload, date, original
                )
                yield key, original_key, digest, name, offset, len(record)
                offset += file.write(record)
                if offset >= file_bytes:
                    break


def _read_records(
    prefixes: Rows, warc_uri: str, index_uri: str, shards: Broadcast
) -> Rows:
    index = CaptureIndex(index_uri, shards.value)
    open_file = lru_cache(64)(SharedFolder(warc_uri).open)

    def read_record(entry: dict) -> Record:
        return parse_record(
            open_file(entry["filename"]).read_at(entry["length"], entry["offset"])
        )

    @lru_cache(8)
    def read_original_payload(key: str, digest: str) -> bytes:
        entries = index.find(key.encode())
        return read_record(
            next(entry for entry in entries if entry["digest"] == digest)
        ).payload

    for (prefix,) in prefixes:
        for entry in index.find(prefix):
            capture, record_type, refers_to, payload = read_record(entry)
            if record_type == "revisit":
                payload = read_original_payload(entry["original"], capture.digest)
            yield capture.page_id, capture.url, record_type, refers_to, payload
