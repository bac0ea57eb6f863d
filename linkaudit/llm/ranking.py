"""Exact ranking within arbitrarily large groups, and partition count estimation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, shiftrightunsigned, xxhash64

from linkaudit.filesystem import input_bytes

_BUCKETS_PER_PARTITION = 3
_MAX_PARTITIONS = 200_000
# Spark's size estimate for data that does not come from files.
_UNKNOWN_SIZE = 2**63 - 1


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a value uniformly distributed over [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the `group_size`.

    Rows are ordered by `order_col`, which should be uniformly distributed over [0, 1], and then by
    `tiebreakers`. They are bucketed by range of `order_col` and numbered within each bucket. Only
    the bucket counts go to a single task, for a prefix sum, so this scales to any group size.
    `df` is read twice, and `group_cols` must not contain nulls.
    """
    n_buckets = _BUCKETS_PER_PARTITION * _shuffle_partitions(df)
    df = df.withColumn("_bucket", floor(col(order_col) * n_buckets))
    bucket_cols = [*group_cols, "_bucket"]
    group_window = Window.partitionBy(*group_cols)
    bucket_counts = df.groupBy(*bucket_cols).count()
    offsets = bucket_counts.select(
        *bucket_cols,
        (F.sum("count").over(group_window.orderBy("_bucket")) - col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    row_num = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(order_col, *tiebreakers)
    )
    ranked = df.join(offsets, bucket_cols).withColumn(
        "rank", col("_before") + row_num - 1
    )
    return ranked.drop("_bucket", "_before")


def estimate_num_partitions(df: DataFrame, part_bytes: int) -> int:
    """Estimate one partition per `part_bytes` of input: at least one per core, at most 200,000."""
    size = input_bytes(df)
    estimate = (
        _shuffle_partitions(df)
        if size >= _UNKNOWN_SIZE
        else math.ceil(size / part_bytes)
    )
    return min(
        max(estimate, df.sparkSession.sparkContext.defaultParallelism), _MAX_PARTITIONS
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
