"""Write streams to tables idempotently, so replaying a batch has no effect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from linkaudit.sinks.merged_table import MergedTable
from linkaudit.streaming.runner import StreamRunner


def append_stream(
    runner: StreamRunner, df: DataFrame, checkpoint: str = "checkpoint"
) -> DataFrame:
    """Append a stream using Spark's transactional file sink and return all stored rows."""
    path = f"{runner.folder}/rows"
    runner.add(df.writeStream.format("parquet").option("path", path), checkpoint)
    runner.run()
    return runner.spark.read.schema(df.schema).parquet(path)


def write_distinct_counts(
    runner: StreamRunner,
    df: DataFrame,
    group_cols: Sequence[str],
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Incrementally compute `count_exprs` over each group's distinct rows and return the totals.

    Deduplicates with a stateful aggregation rather than `dropDuplicates`, which would shuffle all
    copies of a row to a single task. The stored table holds the per-batch deltas for each group.
    """
    spark, folder = runner.spark, runner.folder
    # The timestamp is constant within a batch and unchanged if the batch is replayed.
    first_seen = F.min("batch_time")
    last_seen = F.max("batch_time")
    distinct_df = (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((first_seen == last_seen).alias("is_new"))
    )

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        deltas_df = (
            batch_df.filter("is_new")
            .groupBy(*group_cols)
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        return deltas_df.withColumn("batch_no", lit(batch_id).cast("long"))

    table = MergedTable(
        spark,
        f"{folder}/counts",
        compute_deltas(distinct_df, 0).schema,
        DataFrame.distinct,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(compute_deltas(batch_df, batch_id))

    runner.add(distinct_df.writeStream.outputMode("update").foreachBatch(write_batch))
    runner.run()
    return (
        table.read()
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
