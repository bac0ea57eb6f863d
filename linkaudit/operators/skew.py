"""Salted joins for data with skewed join keys.

Adaptive query execution splits a skewed partition only when both sides of a join come directly
from a shuffle, but most joins here deduplicate one side on the join key first. Hot keys are
therefore salted: their rows are distributed across several salt buckets, and the matching rows on
the other side are replicated once per bucket. The choice of hot keys affects only performance,
never the result.
"""

import math
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from linkaudit.filesystem import estimated_bytes, input_bytes
from linkaudit.functions.text import literal_column
from linkaudit.session import get_conf_bytes
from linkaudit.workspace import materialize, run_concurrently

# Session config for the row count above which a key is considered hot. Defaults to a fraction of
# an average shuffle partition, estimated from the input size and clamped to the bounds below.
ROWS_PER_SALT_CONF = "spark.linkaudit.skew.rowsPerSalt"
_MIN_ROWS_PER_SALT = 1_000
_MAX_ROWS_PER_SALT = 1_000_000
_BYTES_PER_ROW = 200

# Salt only the most frequent keys, to limit what is collected to the driver and embedded in the
# query plan. Any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_SALT = 100
_SALTS_PER_PARTITION = 4

# Suffixes of row number columns, which distinguish even exact duplicates of an input line.
_ROW_NUMBER_COLUMNS = ("seq", "line_no")

# Maps each hot key (possibly None) to its number of salt buckets.
HotKeys = Mapping[Any, int]


def repartition_if_small(df: DataFrame, key: str = "seq") -> DataFrame:
    """Repartition an input too small to be split, so expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = get_conf_bytes(df.sparkSession, "spark.sql.files.openCostInBytes")
    if df.isStreaming or input_bytes(df) >= parallelism * min_split_bytes:
        return df
    return df.repartition(parallelism, key)


def hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample the key column to estimate which keys have too many rows for a single task.

    Returns an empty mapping if the input files of `df` are small enough in total to broadcast.
    """
    size_bytes = input_bytes(df)
    if size_bytes <= _broadcast_threshold(df):
        return {}
    conf = df.sparkSession.conf
    max_salts = _SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    avg_rows_per_salt = size_bytes // _BYTES_PER_ROW // max_salts
    default = min(max(avg_rows_per_salt, _MIN_ROWS_PER_SALT), _MAX_ROWS_PER_SALT)
    rows_per_salt = int(conf.get(ROWS_PER_SALT_CONF, str(default)))
    sampled_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)

    counts = (
        df.select(key)
        .sample(sampled_per_salt / rows_per_salt, seed=0)
        .groupBy(key)
        .count()
    )
    hot_key_counts = counts.filter(col("count") > sampled_per_salt).orderBy(
        desc("count")
    )
    return {
        value: min(math.ceil(n_sampled / sampled_per_salt), max_salts)
        for value, n_sampled in hot_key_counts.take(_MAX_HOT_KEYS)
    }


def materialize_for_sampling(df: DataFrame, label: str) -> DataFrame:
    """Materialize an expensive join input if `hot_keys` would otherwise recompute it."""
    return df if input_bytes(df) <= _broadcast_threshold(df) else materialize(df, label)


def keys_to_salt(rows: DataFrame, records: DataFrame, key: str) -> HotKeys:
    """Return the hot keys of `rows`, or no keys if either side is small enough to broadcast."""
    threshold = _broadcast_threshold(rows)
    if input_bytes(rows) <= threshold or estimated_bytes(records) <= threshold:
        return {}
    return hot_keys(rows, key)


def lookup_join(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `records`, which has one row per key.

    Pass `hot` if the hot keys are already known or are cheaper to find upstream of `rows`.
    """
    if hot is None:
        hot = keys_to_salt(rows, records, key)
    return salted_join(rows, records, key, how, hot, {})


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where either or both sides may be skewed.

    `left_like` is a proxy for `left` that is cheaper to sample, such as the same table before
    deduplication.
    """
    dfs_to_sample = (left if left_like is None else left_like, right)
    sampling_jobs = [partial(hot_keys, df, key) for df in dfs_to_sample]
    left_hot, right_hot = run_concurrently(left.sparkSession, sampling_jobs)
    if left_like is not None and (left_hot.keys() & right_hot.keys()) - {None}:
        # Overestimating a key that is hot on both sides would needlessly replicate many rows of
        # `right`, so sample `left` itself.
        left_hot = hot_keys(left, key)
    return salted_join(left, right, key, how, left_hot, right_hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot: HotKeys,
    right_hot: HotKeys,
    min_salts: int = 1,
) -> DataFrame:
    """Return the same rows as `left.join(right, key, how)`, salting the given keys on each side.

    For a left join, every key in `right_hot` must exist in `right`. For an inner join whose hot
    keys are not known in advance, `min_salts` sets a minimum salt count per key on both sides.
    """
    if how != "inner" and (how != "left" or min_salts > 1):
        raise ValueError(f"cannot salt a join of type {how!r} in this way")
    right_hot = {value: n for value, n in right_hot.items() if value is not None}
    left_hash = _row_hash(left)
    right_hash = _row_hash(right)
    join_keys = [key]
    if left_hot or min_salts > 1:
        n_salts = greatest(_salt_count(key, left_hot), lit(min_salts))
        left, right = _add_salt(left, left_hash, right, n_salts, "_left_salt")
        join_keys.append("_left_salt")
    if right_hot or min_salts > 1:
        n_salts = greatest(_salt_count(key, right_hot), lit(min_salts))
        right, left = _add_salt(right, right_hash, left, n_salts, "_right_salt")
        join_keys.append("_right_salt")
    if how == "left" and right_hot:
        # A replicated left row may land in an empty salt bucket despite matching in another one.
        joined = left.join(right.withColumn("_matched", lit(True)), join_keys, how)
        is_valid = col("_matched") | (_salt_count(key, right_hot) == 1)
        return joined.filter(is_valid).drop("_matched", *join_keys[1:])
    return left.join(right, join_keys, how).drop(*join_keys[1:])


def _add_salt(
    skewed_df: DataFrame,
    row_hash: Column,
    other_df: DataFrame,
    n_salts: Column,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    return (
        skewed_df.withColumn(salt_column, pmod(row_hash, n_salts)),
        other_df.withColumn(salt_column, explode(sequence(lit(0), n_salts - 1))),
    )


def _row_hash(df: DataFrame) -> Column:
    # Unlike a random number, a hash gives a row the same salt when a task is retried.
    id_columns = [name for name in df.columns if name.endswith(_ROW_NUMBER_COLUMNS)]
    return F.hash(*map(literal_column, id_columns or df.columns))


def _salt_count(key: str, hot: HotKeys) -> Column:
    key_column = col(key)
    n_salts = when(key_column.isNull(), hot.get(None, 1))
    if values := [value for value in hot if value is not None]:
        salts_by_key = map_from_arrays(
            lit(values), lit([hot[value] for value in values])
        )
        n_salts = n_salts.when(key_column.isin(values), salts_by_key[key_column])
    return n_salts.otherwise(1)


def _broadcast_threshold(df: DataFrame) -> int:
    return get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
