"""Quality metrics for the matcher and validation rules, using agency links as ground truth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    least,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    struct,
    try_divide,
    when,
)

from linkaudit.functions.decisions import is_auto, is_auto_match, is_non_match
from linkaudit.functions.identifiers import extract_instance_name
from linkaudit.operators.reports import tag_instance
from linkaudit.operators.skew import lookup_join
from linkaudit.operators.tables import top_n_per_group, with_subtotals
from linkaudit.operators.truth import LINK, count_support

_MAX_LIMIT_PCT = 100


def label_against_agency(links: DataFrame, agency_links: DataFrame) -> DataFrame:
    """Add `is_wrong`: whether `target_id` differs from `agency_target`, null if that is missing."""
    is_wrong = ~col("target_id").eqNullSafe(col("agency_target"))
    joined = lookup_join(links, agency_links, "source_id")
    return joined.withColumn(
        "is_wrong", when(col("agency_target").isNotNull(), is_wrong)
    )


def agreement_by_instance(decisions: DataFrame, trusted_links: DataFrame) -> DataFrame:
    """Compute benchmark agreement by instance and candidate count band, with subtotals.

    Each match is weighted by its source's number of trusted links, avoiding a many-to-many join.
    """
    band = when(col("n_candidates") == "1", "single").otherwise("other").alias("band")
    matches = decisions.filter(is_auto_match()).select(
        "seq", "report_file", *LINK, band
    )
    # As in the benchmark, two null targets count as both agreeing and diverging.
    n_same_target = when(col("target_id").isNotNull(), col("n_confirming")).otherwise(0)
    counts = {
        "n_overlap": F.sum("n_claims"),
        "n_agree": F.sum("n_confirming"),
        "n_diverge": F.sum(col("n_claims") - n_same_target),
    }
    per_report = (
        count_support(matches, trusted_links)
        .dropna(subset="n_claims")
        .groupBy("report_file", "band")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    totals = with_subtotals(
        tag_instance(per_report),
        {"instance": "instance", "band": "band"},
        [F.sum(name).alias(name) for name in counts],
    )
    return totals.withColumn("agree_rate", try_divide("n_agree", "n_overlap"))


def agreement_by_export(
    past_decisions: DataFrame, agency_links: DataFrame
) -> DataFrame:
    """Compute the agency agreement rate of distinct automatic links per instance and export."""
    labeled = label_against_agency(
        past_decisions.filter(is_auto_match()), agency_links
    ).dropna(subset="is_wrong")
    rates = (
        labeled.select(
            extract_instance_name().alias("instance"), "exported_at", *LINK, "is_wrong"
        )
        .distinct()
        .groupBy("instance", "exported_at")
        .agg(F.count("*").alias("n_links"), count_if(~col("is_wrong")).alias("n_agree"))
        .withColumn("agree_rate", col("n_agree") / col("n_links"))
    )
    export_window = Window.partitionBy("instance").orderBy("exported_at")
    return rates.withColumn("previous_rate", lag("agree_rate").over(export_window))


def grade_attempts(
    past_decisions: DataFrame, decisions: DataFrame, agency_links: DataFrame
) -> DataFrame:
    """Grade the earliest archived and the current automatic decision for each agency source."""
    outcome = struct("target_id", is_non_match().alias("is_non_match"))
    earliest_export_last_row = struct(
        "exported_at", bitwise_not("seq").alias("reversed")
    )
    archived = past_decisions.filter(is_auto()).groupBy("source_id")
    current = decisions.filter(is_auto()).groupBy("source_id")
    attempts = agency_links.join(
        archived.agg(min_by(outcome, earliest_export_last_row).alias("old")),
        "source_id",
        "left",
    ).join(current.agg(max_by(outcome, "seq").alias("new")), "source_id", "left")

    def grade_attempt(attempt: Column) -> Column:
        return (
            when(attempt.isNull(), "absent")
            .when(attempt["is_non_match"], "no_match")
            .when(attempt["target_id"] == col("agency_target"), "right")
            .otherwise("wrong")
        )

    return attempts.select(
        "source_id",
        "agency_target",
        col("old.target_id").alias("old_target"),
        col("new.target_id").alias("new_target"),
        grade_attempt(col("old")).alias("old_grade"),
        grade_attempt(col("new")).alias("new_grade"),
    )


def wrong_links_by_verdict(labeled_links: DataFrame) -> DataFrame:
    """Count total, labeled and wrong links per rule set and verdict, and add the error rate."""
    verdict = coalesce("verdict", lit("none")).alias("verdict")
    counts = labeled_links.groupBy("rule_set", verdict).agg(
        F.count("*").alias("n_links"),
        F.count("is_wrong").alias("n_judged"),
        count_if("is_wrong").alias("n_wrong"),
    )
    return counts.withColumn("wrong_rate", try_divide("n_wrong", "n_judged"))


def sweep_thresholds(labeled_links: DataFrame) -> DataFrame:
    """Compute precision and recall for flagging wrong links at distance limits of 0 to 100 percent.

    Links with a label and an edit distance are counted once, grouped by the lowest limit they
    pass. Each limit is then evaluated by summing over that histogram of at most 102 bins.
    """
    min_passing_pct = ceil(
        try_divide(100 * col("edits").cast("long"), length("source_term"))
    )
    histogram = (
        labeled_links.dropna(subset=["edits", "is_wrong"])
        .groupBy(least(min_passing_pct, lit(_MAX_LIMIT_PCT + 1)).alias("passes_from"))
        .agg(F.count("*").alias("n_links"), count_if("is_wrong").alias("n_wrong"))
    )
    limits = histogram.agg(collect_list(struct("*")).alias("histogram")).withColumn(
        "limit_pct", explode(sequence(lit(0), lit(_MAX_LIMIT_PCT)))
    )

    def sum_bins(count_field: str, flagged: bool) -> Column:
        limit = col("limit_pct")
        bins = F.filter(
            "histogram", lambda entry: (entry["passes_from"] > limit) == flagged
        )
        return aggregate(bins[count_field], lit(0).cast("long"), lambda acc, x: acc + x)

    counts = limits.select(
        "limit_pct",
        sum_bins("n_links", flagged=True).alias("n_flagged"),
        sum_bins("n_wrong", flagged=True).alias("n_caught"),
        sum_bins("n_wrong", flagged=False).alias("n_missed"),
    )
    return counts.withColumns(
        {
            "flag_precision": try_divide("n_caught", "n_flagged"),
            "flag_recall": try_divide("n_caught", col("n_caught") + col("n_missed")),
        }
    )


def draw_stratified_sample(
    validated_links: DataFrame, per_stratum: int = 50
) -> DataFrame:
    """Draw a deterministic sample stratified by report and verdict, with a `weight` per row.

    Selects the rows in each stratum with the smallest SHA-256 digest of `seq`.
    """
    strata = ["report_file", "verdict"]
    digest = sha2(col("seq").cast("string"), 256)
    sampled = top_n_per_group(
        validated_links, per_stratum, strata, [digest], "_rank"
    ).drop("_rank")
    stratum_sizes = validated_links.groupBy(*strata).agg(
        F.count("*").alias("n_stratum")
    )
    weight = col("n_stratum") / least("n_stratum", lit(per_stratum))
    return sampled.join(stratum_sizes, strata).withColumn("weight", weight)
