"""Find links that need the registry's lookup service because the target has no person record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from linkaudit.functions.decisions import (
    REGISTRY,
    headings_present,
    in_validation_scope,
)
from linkaudit.functions.rates import percent
from linkaudit.functions.responses import lookup_failed


def _person_ids(registry_records: DataFrame) -> DataFrame:
    return (
        registry_records.filter(col("record_set") == "person")
        .select("target_id")
        .distinct()
    )


def summarize_scope(
    decisions: DataFrame, registry_records: DataFrame, repository: str = REGISTRY
) -> DataFrame:
    """Count each report's rows in and out of validation scope, and its links that need a lookup."""
    in_scope = in_validation_scope(repository=repository)
    # Aggregate before the join to avoid skew: a hot target is reduced to one row per report.
    target_counts = decisions.groupBy("report_file", "target_id").agg(
        count_if(in_scope).alias("n_in_scope"),
        count_if(~in_scope).alias("n_out_of_scope"),
        count_if(in_scope & headings_present()).alias("n_comparable"),
    )
    known_targets = _person_ids(registry_records).withColumn("known", lit(True))
    report_counts = (
        target_counts.join(known_targets, "target_id", "left")
        .groupBy("report_file")
        .agg(
            F.sum("n_in_scope").alias("n_in_scope"),
            F.sum("n_out_of_scope").alias("n_out_of_scope"),
            F.sum(when(col("known"), 0).otherwise(col("n_comparable"))).alias(
                "n_lookups"
            ),
        )
    )
    lookup_pct = percent("n_lookups", "n_in_scope", decimals=0)
    return report_counts.withColumn("lookup_pct", lookup_pct.cast("int"))


def list_open_lookups(
    links: DataFrame, registry_records: DataFrame, registry_responses: DataFrame
) -> DataFrame:
    """Return link targets whose required lookup was never attempted or failed most recently."""
    targets = links.groupBy("target_id").agg(count("*").alias("n_links")).dropna()
    attempts = registry_responses.groupBy("target_id").agg(
        count_distinct("fetched_at").alias("n_attempts"),
        max_by("status", struct("fetched_at", "seq")).alias("status"),
    )
    reason = when(col("n_attempts").isNull(), "never_fetched").otherwise("failed")
    return (
        targets.join(_person_ids(registry_records), "target_id", "left_anti")
        .join(attempts, "target_id", "left")
        .filter(lookup_failed())
        .select(
            "target_id",
            reason.alias("reason"),
            "n_links",
            zeroifnull("n_attempts").alias("n_attempts"),
            col("status").alias("last_status"),
        )
    )


def mark_latest(responses: DataFrame) -> DataFrame:
    """Add `is_latest`, which flags the most recent response for each target."""
    # Join back on the unique `seq` so that frequently fetched targets do not cause skew.
    latest = responses.groupBy("target_id").agg(
        F.max(struct("fetched_at", "seq")).alias("last")
    )
    latest_flags = latest.select("last.seq", lit(True).alias("is_latest"))
    return responses.join(latest_flags, "seq", "left").fillna({"is_latest": False})
