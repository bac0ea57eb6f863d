"""Stream-stream inner join that salts a key starting from the batch in which it becomes hot.

Salting a key replicates all its rows in the join state, so salting every key up front is too
expensive. Instead, an upstream query stores each incoming row with a salting group (`_lane`) that
determines how it is salted. The join streams the stored rows and matches on key and salting group.
When a key becomes hot, its earlier rows are re-emitted in the new group so later rows match them.
"""

from collections.abc import Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from linkaudit.operators.skew import HotKeys, hot_keys, lookup_join, salted_join
from linkaudit.operators.tables import union_tables
from linkaudit.sinks.appended_table import AppendedTable
from linkaudit.streaming.runner import StreamRunner

# Besides these two salting groups, each initially hot key has its own group, named after the key.
_UNSALTED, _TURNED_HOT = "-", "+"


def join_streams(
    runner: StreamRunner,
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    min_salts: int,
) -> DataFrame:
    """Inner-join two streams on the string column `key`, which must be their only shared column.

    The given hot keys are salted from the start and must be the same in every run. These keys, and
    any that become hot later, get at least `min_salts` salts on each side. Uses the job's default
    checkpoint location.
    """
    known_hot_keys = left_hot_keys.keys() | right_hot_keys.keys()
    combined_df = union_tables(left.withColumn("_left", lit(True)), right).fillna(
        False, "_left"
    )
    staged_df = runner.following(
        _add_salted_stream(runner, combined_df.dropna(subset=key), key, known_hot_keys)
    )
    left_df = staged_df.filter("_left").select(*left.columns, "_lane", "_resent")
    right_df = staged_df.filter("NOT _left").select(*right.columns, "_lane", "_resent")
    right_df = right_df.withColumnsRenamed(
        {key: "_right_key", "_resent": "_right_resent"}
    )

    def get_salt_counts(key_salts: HotKeys) -> HotKeys:
        return {
            group: max(key_salts.get(group, 1), min_salts)
            for group in (_TURNED_HOT, *sorted(known_hot_keys))
        }

    joined_df = salted_join(
        left_df,
        right_df,
        "_lane",
        "inner",
        get_salt_counts(left_hot_keys),
        get_salt_counts(right_hot_keys),
    )
    # Spark pushes this equality into the join as an additional join key.
    same_key = col(key) == col("_right_key")
    already_joined = col("_resent") & col("_right_resent")
    return joined_df.filter(same_key & ~already_joined).select(
        combined_df.drop("_left").columns
    )


def _add_salted_stream(
    runner: StreamRunner, df: DataFrame, key: str, known_hot_keys: Set[str]
) -> AppendedTable:
    """Register the query that stores rows with their salting group (`_lane`) and `_resent` flag."""
    spark = runner.spark
    folder = f"{runner.folder}/lanes"
    schema = (
        StructType(list(df.schema)).add("_lane", "string").add("_resent", "boolean")
    )
    staging_table = AppendedTable(spark, folder, schema)
    hot_key_table = AppendedTable(
        spark, f"{folder}/hot", StructType.fromDDL(f"{key} string, _since long")
    )
    salting_group = (
        when(col("_since").isNotNull(), _TURNED_HOT)
        .when(col(key).isin(sorted(known_hot_keys)), col(key))
        .otherwise(_UNSALTED)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may be sampled differently, so keep the output already written.
        if staging_table.has_appended(batch_id):
            return
        batch_hot_keys = {
            **hot_keys(batch_df.filter("_left"), key),
            **hot_keys(batch_df.filter("NOT _left"), key),
        }
        if late_hot_keys := sorted(batch_hot_keys.keys() - known_hot_keys):
            new_keys_df = spark.createDataFrame(pa.table({key: late_hot_keys})).join(
                hot_key_table.read(), key, "anti"
            )
            hot_key_table.append(
                new_keys_df.withColumn("_since", lit(batch_id).cast("long")), batch_id
            )
        tagged_df = lookup_join(batch_df, hot_key_table.read(), key, hot=batch_hot_keys)
        tagged_df = tagged_df.withColumns(
            {"_lane": salting_group, "_resent": lit(False)}
        )
        newly_hot_df = hot_key_table.read().filter(col("_since") == batch_id)
        if not newly_hot_df.isEmpty():
            history_df = staging_table.read().join(newly_hot_df, key, "semi")
            resent_df = history_df.withColumns(
                {"_lane": lit(_TURNED_HOT), "_resent": lit(True)}
            )
            tagged_df = union_tables(tagged_df, resent_df)
        staging_table.append(tagged_df, batch_id)

    runner.add(df.writeStream.foreachBatch(write_batch))
    return staging_table
