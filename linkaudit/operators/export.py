"""Export manual decisions keyed by the partner's ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from linkaudit.functions.decisions import is_manual
from linkaudit.operators.reports import manual_decisions
from linkaudit.operators.skew import skew_join, materialize_for_sampling
from linkaudit.operators.tables import select_existing_columns, union_tables
from linkaudit.operators.truth import key_crosswalk


def export_manual(decisions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join manual decisions to the crosswalk on `source_id`, without deduplicating."""
    manual = manual_decisions(decisions).select(
        "seq", "report_file", "source_id", "target_id"
    )
    keys = select_existing_columns(
        key_crosswalk(crosswalk), "line_no", "source_id", "partner_key"
    )
    return skew_join(manual, keys, "source_id").select(
        "report_file", "partner_key", "target_id", lit("").alias("link_type")
    )


def count_exports(decisions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count each report's manual decisions and the rows `export_manual` produces for them.

    Multiplies the per-source counts of both sides to avoid a many-to-many join.
    """
    manual_source = when(is_manual(), col("source_id")).alias("source_id")
    manual_counts = decisions.groupBy("report_file", manual_source).agg(
        count_if(is_manual()).alias("n_manual")
    )
    key_counts = crosswalk.groupBy("source_id").agg(count("*").alias("n_keys"))
    return (
        manual_counts.join(key_counts, "source_id", "left")
        .groupBy("report_file")
        .agg(
            F.sum("n_manual").alias("n_manual"),
            F.sum(col("n_manual") * zeroifnull("n_keys")).alias("n_exported"),
        )
    )


def export_changes(new: DataFrame, old: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Diff the old and new decisions and return the exported pairs to `add` or `withdraw`."""
    manual = union_tables(
        *(
            manual_decisions(decisions).select(
                "source_id", "target_id", lit(kind).alias("kind")
            )
            for kind, decisions in (("add", new), ("withdraw", old))
        )
    )
    keys = key_crosswalk(crosswalk).select("source_id", "partner_key").dropna()
    manual, keys = (
        materialize_for_sampling(df.distinct(), "export-side") for df in (manual, keys)
    )
    return (
        skew_join(manual, keys, "source_id")
        .groupBy("partner_key", "target_id")
        .agg(
            bool_or(col("kind") == "add").alias("is_new"),
            bool_or(col("kind") == "withdraw").alias("is_old"),
        )
        .filter(col("is_new") != col("is_old"))
        .select(
            "partner_key",
            "target_id",
            when(col("is_new"), "add").otherwise("withdraw").alias("change_kind"),
        )
    )
