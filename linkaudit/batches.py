"""Helpers for processing partition rows in Python, using Arrow batches for JVM data transfer."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkaudit.workspace import add_package_to_worker_path

Rows = Iterator[tuple]
R = TypeVar("R", bound=Sequence)

_BATCH_BYTES = 4 << 20


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Call `transform` once per partition on its rows, in order. Output must match `schema_ddl`.

    Only a few megabytes of input and output rows are held as Python objects at a time.
    """
    add_package_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(transform(_iter_rows(batches)), _BATCH_BYTES):
            arrays = map(pa.array, zip(*rows), arrow_schema.types)
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def get_columns_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL for the named columns, for passing them through to an output schema."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )


def batch_by_size(rows: Iterable[R], target_bytes: int) -> Iterator[list[R]]:
    """Batch consecutive rows, yielding each batch once its estimated size reaches the target."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes, then release unused Arrow memory."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)
    pa.default_memory_pool().release_unused()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))
