"""Assign line or record numbers to files that are read in parallel.

A window partitioned by file would shuffle each file into a single task. Instead, each task numbers
its own split, and a window over one summary row per split computes the split offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, when

from linkaudit.workspace import materialize


def split_metadata_columns() -> list[Column]:
    """Return columns for a row's source file and split offset. Select them directly on a scan."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
    ]


def add_scan_order(df: DataFrame) -> DataFrame:
    """Record the scan order in `_row`. Call after the last filter and before any shuffle."""
    return df.withColumn("_row", monotonically_increasing_id())


def add_row_numbers(
    df: DataFrame, output_col: str, header_rows: int = 0, files: DataFrame | None = None
) -> DataFrame:
    """Number `add_scan_order` rows from 1 within each file, after dropping its `header_rows`.

    `files` groups several files so they are numbered as one input: it maps `_file` to an `_input`
    and to its `_part` within that input. Its other columns are passed through.
    """
    # Materialize, because a rescan could split the files differently if the executor count changes.
    df = materialize(df, "scanned")
    n_skipped = when(col("_split") == 0, header_rows).otherwise(0)
    splits = df.groupBy("_file", "_split").agg(
        (F.min("_row") + n_skipped).alias("_first"),
        (count("*") - n_skipped).alias("_size"),
    )
    if files is None:
        window = Window.partitionBy("_file").orderBy("_split")
    else:
        splits = splits.join(files, "_file")
        window = Window.partitionBy("_input").orderBy("_part", "_split")
    n_preceding = F.sum("_size").over(window) - col("_size")
    # Materializing gives Spark size statistics, so it can broadcast this table and avoid a shuffle.
    split_offsets = materialize(
        splits.withColumn("_before", n_preceding), "split-starts"
    )
    row_offset = col("_row") - col("_first")
    return (
        df.join(split_offsets, ["_file", "_split"])
        .filter(row_offset >= 0)
        .withColumn(output_col, col("_before") + row_offset + 1)
        .drop("_split", "_row", "_first", "_size", "_before", "_part")
    )
