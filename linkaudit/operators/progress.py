"""Summarize progress per instance: decisions made, decision methods and pending rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    get,
    lag,
    posexplode,
    struct,
    when,
)

from linkaudit.functions.decisions import AUTO, MANUAL, is_non_match
from linkaudit.functions.identifiers import extract_instance_name
from linkaudit.operators.reports import tag_instance
from linkaudit.operators.tables import union_tables


def _count_per_report(decisions: DataFrame) -> DataFrame:
    # Aggregate first so that the instance is looked up once per group instead of once per row.
    group_cols = ("report_file", (~is_non_match()).alias("is_match"), "decision")
    return tag_instance(decisions.groupBy(*group_cols).agg(count("*").alias("n_rows")))


def count_decisions(decisions: DataFrame) -> DataFrame:
    """Count rows by instance, match status and decision label, excluding null decisions."""
    counts = _count_per_report(decisions.dropna(subset="decision"))
    return counts.groupBy("instance", "is_match", "decision").agg(
        F.sum("n_rows").alias("n_rows")
    )


def progress_table(decisions: DataFrame, undecided: DataFrame) -> DataFrame:
    """Pivot decision counts per instance; `n_pending` is null if it has no pending report."""
    pending = tag_instance(
        undecided.groupBy("report_file").agg(count("*").alias("n_pending"))
    )
    decision = col("decision")
    outcomes = {"match": col("is_match"), "no_match": ~col("is_match")}
    modes = {
        "auto": decision == AUTO,
        "manual": decision == MANUAL,
        "other": ~decision.isin(AUTO, MANUAL),
    }
    agg_exprs = [
        F.sum(when(is_outcome & is_mode, col("n_rows")).otherwise(0)).alias(
            f"{outcome}_{mode}"
        )
        for outcome, is_outcome in outcomes.items()
        for mode, is_mode in modes.items()
    ]
    counts = union_tables(_count_per_report(decisions), pending)
    return counts.groupBy("instance").agg(
        *agg_exprs, F.sum("n_pending").alias("n_pending")
    )


def progress_by_export(past_decisions: DataFrame) -> DataFrame:
    """Count decided, first-seen, newly dropped and cumulative sources per instance and export."""
    # A source's array has at most one entry per export of its instance, regardless of row count.
    appearances = (
        past_decisions.dropna(subset="source_id")
        .groupBy(extract_instance_name().alias("instance"), "source_id")
        .agg(array_sort(collect_set("exported_at")).alias("exports"))
        .select(
            "instance",
            "exports",
            posexplode("exports").alias("position", "exported_at"),
        )
    )
    last_seen = get("exports", col("position") - 1).alias("last_seen")
    transitions = appearances.groupBy("instance", "exported_at", last_seen).count()
    export_counts = transitions.groupBy("instance", "exported_at").agg(
        F.sum("count").alias("n_sources"),
        F.sum(when(col("last_seen").isNull(), col("count")).otherwise(0)).alias(
            "n_new"
        ),
        F.max(struct("last_seen", "count")).alias("returning"),
    )
    window = Window.partitionBy("instance").orderBy("exported_at")
    in_previous_export = col("returning.last_seen") == lag("exported_at").over(window)
    n_retained = when(in_previous_export, col("returning.count")).otherwise(0)
    return export_counts.select(
        "instance",
        "exported_at",
        "n_sources",
        "n_new",
        (lag("n_sources", default=0).over(window) - n_retained).alias("n_dropped"),
        F.sum("n_new").over(window).alias("n_ever"),
    )
