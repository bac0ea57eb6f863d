"""Read and write token IDs as flat binary files that a trainer can memory-map.

Documents are sorted by ascending `doc_id` and split into parts of three files each:

    NAME.bin    little-endian token IDs, 16-bit if the vocabulary fits and 32-bit otherwise
    NAME.idx    unsigned 64-bit token offsets: the start of each document, then the end offset
    NAME.docs   document IDs, as an Arrow stream

The `manifest` Parquet table is written last. It lists the parts in order, each with its base
offsets: the number of documents and tokens in all preceding parts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from linkaudit.batches import Rows, batch_by_size, get_columns_ddl, map_rows
from linkaudit.filesystem import Location
from linkaudit.llm.outputs import unique_part_name, require_empty_folder
from linkaudit.llm.ranking import estimate_num_partitions
from linkaudit.llm.texts import utf8
from linkaudit.llm.tokens import ID_BYTES, ID_TYPE, Vocabulary, pack_ids, text_encoder
from linkaudit.session import get_conf_bytes
from linkaudit.task_files import SharedFolder
from linkaudit.workspace import save_parquet

_OFFSET_TYPE = np.dtype("<u8")
_WRITE_BYTES = 2 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    part_bytes: int | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write to a new folder and return the manifest.

    Each part covers about `part_bytes` of input (default: `spark.sql.files.maxPartitionBytes`).
    Texts are not truncated, and a null or empty text produces only `end_id`. Every row is written,
    including duplicates. Null document IDs sort first, and rows with the same ID are ordered by
    text hash. Empty input produces no parts.
    """
    spark = documents.sparkSession
    target = require_empty_folder(spark, folder)
    part_bytes = part_bytes or get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    df = documents.select("doc_id", utf8("text").alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    df = df.repartitionByRange(estimate_num_partitions(df, part_bytes), *sort_keys)
    key_type = df.schema["doc_id"].dataType
    write_part = partial(
        _write_part,
        uri=target.uri,
        vocabulary=vocabulary,
        end=pack_ids([end_id]),
        dtype="<u2" if max(vocabulary.largest_id(), end_id) < 2**16 else "<u4",
        keys=pa.schema({"doc_id": to_arrow_type(key_type)}),
    )
    part_ddl = f"name string, dtype string, first_doc_id {key_type.simpleString()}"
    parts = map_rows(
        df.sortWithinPartitions(*sort_keys),
        write_part,
        f"{part_ddl}, n_docs long, n_tokens long",
    )
    cumulative_window = Window.orderBy("name")
    base_offsets = {
        "doc_base": F.sum("n_docs").over(cumulative_window) - col("n_docs"),
        "token_base": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    return save_parquet(parts.withColumns(base_offsets), (target / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset) and `ids`."""
    source = Location(spark, folder)
    manifest = spark.read.parquet((source / "manifest").pattern)
    parts = manifest.select("name", "dtype", "token_base")
    key_ddl = get_columns_ddl(
        manifest.withColumnRenamed("first_doc_id", "doc_id"), "doc_id"
    )
    return map_rows(
        parts.repartition(max(parts.count(), 1)),
        partial(_read_parts, uri=source.uri),
        f"{key_ddl}, start long, ids binary",
    )


def _write_part(
    rows: Rows,
    uri: str,
    vocabulary: Vocabulary,
    end: bytes,
    dtype: str,
    keys: pa.Schema,
) -> Rows:
    if (first_row := next(rows, None)) is None:
        return
    encode = text_encoder(vocabulary)
    folder = SharedFolder(uri)
    name = unique_part_name()
    n_docs = n_tokens = 0
    with (
        folder.create(f"{name}.bin") as ids_file,
        folder.create(f"{name}.idx") as offsets_file,
        folder.create(f"{name}.docs") as keys_file,
        pa.ipc.new_stream(keys_file, keys) as keys_stream,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_TYPE).tobytes())
        for batch in batch_by_size(chain([first_row], rows), _WRITE_BYTES):
            doc_ids, texts = zip(*batch)
            encoded = [encode(text) + end for text in texts]
            end_offsets = n_tokens + np.cumsum(
                [len(ids) // ID_BYTES for ids in encoded]
            )
            ids_file.write(
                np.frombuffer(b"".join(encoded), ID_TYPE).astype(dtype).tobytes()
            )
            offsets_file.write(end_offsets.astype(_OFFSET_TYPE).tobytes())
            keys_stream.write_batch(pa.record_batch([doc_ids], schema=keys))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    yield name, dtype, first_row[0], n_docs, n_tokens


def _read_parts(parts: Rows, uri: str) -> Rows:
    for name, dtype, token_base in parts:
        folder = SharedFolder(uri)
        with (
            folder.open(f"{name}.bin") as ids_file,
            folder.open(f"{name}.idx") as offsets_file,
            folder.open(f"{name}.docs") as keys_file,
        ):
            for doc_ids, offsets in _read_document_batches(keys_file, offsets_file):
                first = offsets[0]
                ids = _read_array_slice(
                    ids_file, np.dtype(dtype), first, offsets[-1]
                ).astype(ID_TYPE)
                for doc_id, start, stop in zip(doc_ids, offsets, offsets[1:]):
                    yield doc_id, token_base + start, ids[
                        start - first : stop - first
                    ].tobytes()


def _read_document_batches(
    keys_file: pa.NativeFile, offsets_file: pa.NativeFile
) -> Iterator[tuple[list, list[int]]]:
    """Yield batches of document IDs with their start offsets, plus the batch's end offset."""
    n_read = 0
    for batch in pa.ipc.open_stream(keys_file):
        offsets = _read_array_slice(
            offsets_file, _OFFSET_TYPE, n_read, n_read + len(batch) + 1
        )
        yield batch["doc_id"].to_pylist(), offsets.tolist()
        n_read += len(batch)


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements [start, stop) of an integer array file; zero-copy if it is memory-mapped."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(file.read_buffer((stop - start) * dtype.itemsize), dtype)
