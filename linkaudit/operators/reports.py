"""Filters and consistency checks for the matcher's reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from linkaudit.functions.decisions import (
    decision_state,
    is_auto,
    is_manual,
    is_non_match,
)
from linkaudit.functions.identifiers import (
    SOURCE_ID,
    TARGET_ID,
    extract_instance_name,
    is_full_match,
)
from linkaudit.functions.text import has_text, labels_where
from linkaudit.operators.skew import hot_keys, lookup_join
from linkaudit.operators.tables import dedup_first, top_n_per_group


def tag_instance(reports: DataFrame) -> DataFrame:
    """Add `instance`, extracted from the report's file name, or null if not found."""
    return reports.withColumn("instance", extract_instance_name())


def classify_decisions(decisions: DataFrame) -> DataFrame:
    """Add `state`: `auto_match`, `auto_no_match` or `non_auto`."""
    return decisions.withColumn("state", decision_state())


def manual_decisions(decisions: DataFrame) -> DataFrame:
    """Return manual matches and non-matches, excluding imported decisions."""
    return decisions.filter(is_manual())


def non_matches_to_review(decisions: DataFrame) -> DataFrame:
    """Return non-matches that were not decided automatically."""
    return decisions.filter(is_non_match() & ~is_auto())


def preview(reports: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows of each report in load order, numbered in `row_no`."""
    return top_n_per_group(reports, n, ["report_file"], ["seq"], "row_no")


def find_faults(decisions: DataFrame) -> DataFrame:
    """Add `faults`, listing the format and consistency checks that each row fails."""
    has_target = col("target_id").isNotNull()
    faults = labels_where(
        bad_source_id=~is_full_match("source_id", SOURCE_ID),
        bad_target_id=has_target & ~is_full_match("target_id", TARGET_ID),
        bad_count=~is_full_match("n_candidates", "[0-9]+"),
        missing_decision=~has_text("decision"),
        match_without_target=~has_target & ~is_non_match(),
        non_match_with_target=has_target & is_non_match(),
    )
    return decisions.withColumn("faults", faults)


def find_conflicts(decisions: DataFrame, undecided: DataFrame) -> DataFrame:
    """Find sources that have multiple targets (counting null) or are both decided and pending."""
    decision_counts = (
        decisions.dropna(subset="source_id")
        .groupBy("source_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("report_file").alias("n_reports"),
            count_distinct(struct("target_id")).alias("n_answers"),
        )
    )
    pending_counts = undecided.groupBy("source_id").agg(count("*").alias("n_pending"))
    return (
        decision_counts.join(pending_counts, "source_id", "left")
        .fillna({"n_pending": 0})
        .filter((col("n_answers") > 1) | (col("n_pending") > 0))
    )


def find_shared_targets(decisions: DataFrame) -> DataFrame:
    """Find links whose target is shared by multiple sources, with the source count per target."""
    links = decisions.filter(~is_non_match()).dropna(subset=["source_id", "target_id"])
    pairs = dedup_first(
        links.select("target_id", "source_id", "seq", "source_heading"),
        ["target_id", "source_id"],
    )
    shared_targets = (
        pairs.groupBy("target_id")
        .agg(
            count("*").alias("n_sources"),
            min_by("source_id", "seq").alias("first_source_id"),
        )
        .filter(col("n_sources") > 1)
    )
    return lookup_join(
        pairs, shared_targets, "target_id", "inner", hot_keys(links, "target_id")
    ).drop("seq")
