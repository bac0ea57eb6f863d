"""General-purpose DataFrame operations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    grouping,
    grouping_id,
    inline,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from linkaudit.functions.text import ColumnOrName, literal_column


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns that exist in `df`, ignoring repeated names."""
    return df.select(*(literal_column(name) for name in df.columns if name in names))


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName = "seq"
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order`.

    Null keys are grouped like any other value. Uses an aggregation rather than a window function,
    so hot keys are partially aggregated before the shuffle.
    """
    return _one_row_per_key(df, keys, min_by, order)


def dedup_last(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName = "seq"
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order`. See `dedup_first`."""
    return _one_row_per_key(df, keys, max_by, order)


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order: ColumnOrName
) -> DataFrame:
    values = struct(*(literal_column(name) for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, order).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_column`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its
    local top `n` per group before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def search_records(
    df: DataFrame, column: str, pattern: str | None = None, equals: str | None = None
) -> DataFrame:
    """Filter to rows where `column` matches the regex `pattern` or the exact value `equals`."""
    if (pattern is None) == (equals is None):
        raise ValueError("give either a pattern or a key")
    return df.filter(
        col(column).rlike(pattern) if equals is None else col(column) == equals
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that downstream filters reuse the computed values.

    With `withColumns`, Catalyst would inline each expression into every filter that references it.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    replaced_columns = [df[name] for name in columns if name in df.columns]
    result = df.select("*", inline(array(values)))
    return result.drop(*replaced_columns) if replaced_columns else result


def total_by_label(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sum `n_rows` into one row per label in `labels`, using 0 for labels with no rows."""
    totals = (F.sum(when(col(column) == label, col("n_rows"))) for label in labels)
    wide = df.agg(
        *(zeroifnull(total).alias(label) for total, label in zip(totals, labels))
    )
    return wide.unpivot([], list(labels), column, "n_rows")


def with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate `measures` over a cube of `dimensions`, a mapping of label to column name.

    `grain` concatenates the labels that a row is grouped by, or is `total` for the grand total.
    It distinguishes a subtotal from a group whose dimension value is null.
    """
    grouped_by = (
        when(grouping(column) == 0, label) for label, column in dimensions.items()
    )
    grain = when(grouping_id() == 2 ** len(dimensions) - 1, "total")
    grain = grain.otherwise(concat_ws("_", *grouped_by))
    cube = df.cube(*dimensions.values()).agg(grain.alias("grain"), *measures)
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))
