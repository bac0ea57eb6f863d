"""Audit manual and imported decisions against a baseline: the matcher or a consensus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from linkaudit.functions.decisions import PLACEHOLDER_TARGET, is_auto, is_auto_match
from linkaudit.functions.identifiers import clean_id
from linkaudit.functions.rates import percent
from linkaudit.operators.skew import skew_join, lookup_join
from linkaudit.operators.tables import evaluate_once, union_tables
from linkaudit.operators.truth import LINK

BASELINES = ("matcher", "consensus")
FINDING_COUNTS = {
    "n_confirmed": "confirmed",
    "n_contradicted": "contradicted",
    "n_contested": "contested_no_match",
}


def classify_reviews(
    reviews: DataFrame, placeholder: str = PLACEHOLDER_TARGET
) -> DataFrame:
    """Clean both ids and set `review_kind` to `match` or `no_match`, dropping all other rows.

    Links to the placeholder and the matcher's own non-matches have nothing to audit.
    """
    target = col("target_id")
    kind = when(target != placeholder, "match").when(
        target.isNull() & ~is_auto(), "no_match"
    )
    cleaned = evaluate_once(reviews, {name: clean_id(name) for name in LINK})
    return cleaned.withColumn("review_kind", kind).dropna(subset="review_kind")


def matcher_links(decisions: DataFrame) -> DataFrame:
    """Return the matcher's automatic links for use as a baseline."""
    return decisions.filter(is_auto_match()).select(
        col("seq").alias("decision_seq"),
        "source_id",
        "target_id",
        "source_heading",
        "target_heading",
    )


def build_consensus(decisions: DataFrame, merged_agency: DataFrame) -> DataFrame:
    """Return the matcher links that agree with the merged agency link for the same source."""
    agency = merged_agency.drop("seq").withColumnRenamed("target_id", "agency_target")
    joined = lookup_join(matcher_links(decisions), agency, "source_id", "inner")
    return joined.filter(col("target_id").eqNullSafe(col("agency_target"))).select(
        "decision_seq",
        "source_id",
        "target_id",
        "target_heading",
        "truth_set",
        "candidate_name",
        "candidate_forename",
    )


def prepare_audit_inputs(
    reviews: DataFrame, baseline: DataFrame, baseline_name: str
) -> tuple[DataFrame, DataFrame]:
    """Rename columns so classified reviews and the baseline share only the join key, `source_id`.

    The source heading comes from the baseline if it has one, otherwise from the review.
    """
    source_heading = [] if "source_heading" in baseline.columns else ["source_heading"]
    renamed_reviews = reviews.select(
        col("seq").alias("review_seq"),
        col("target_id").alias("review_target"),
        col("target_heading").alias("review_heading"),
        "source_id",
        "review_kind",
        "decision",
        "reviewer",
        *source_heading,
    )
    column_mapping = {
        "target_id": f"{baseline_name}_target",
        "target_heading": f"{baseline_name}_heading",
    }
    return renamed_reviews, baseline.withColumnsRenamed(column_mapping)


def _classify_finding(review_target: str, baseline_target: str) -> Column:
    return (
        when(col("review_kind") == "no_match", "contested_no_match")
        .when(col(review_target) == col(baseline_target), "confirmed")
        .otherwise("contradicted")
    )


def _finding_counts() -> list[Column]:
    return [
        count_if(col("finding") == label).alias(col_name)
        for col_name, label in FINDING_COUNTS.items()
    ]


def label_findings(pairs: DataFrame, baseline_name: str) -> DataFrame:
    """Add a `finding` column to the joined outputs of `prepare_audit_inputs`."""
    return pairs.select(
        "review_seq",
        "decision_seq",
        "source_id",
        _classify_finding("review_target", f"{baseline_name}_target").alias("finding"),
        "review_target",
        f"{baseline_name}_target",
        "source_heading",
        f"{baseline_name}_heading",
        "review_heading",
        "decision",
        "reviewer",
    )


def audit_reviews(
    reviews: DataFrame, baseline: DataFrame, baseline_name: str
) -> DataFrame:
    """Join classified reviews to baseline links on `source_id` and return one `finding` per pair.

    `baseline_name` prefixes the baseline's target and heading columns, as in `matcher_target`.
    """
    return label_findings(
        skew_join(*prepare_audit_inputs(reviews, baseline, baseline_name), "source_id"),
        baseline_name,
    )


def summarize_findings(
    findings: DataFrame, reviews: DataFrame, baseline_name: str
) -> DataFrame:
    """Aggregate precomputed audit findings into one row of counts and rates."""
    kind = col("review_kind")
    counts = union_tables(
        reviews.select("review_kind"), findings.select("finding")
    ).agg(
        lit(baseline_name).alias("yardstick"),
        count_if(kind == "match").alias("n_review_match"),
        count_if(kind == "no_match").alias("n_review_no_match"),
        *_finding_counts(),
    )
    return _with_rates(counts)


def summarize_audits(
    reviews: DataFrame, decisions: DataFrame, agency: DataFrame
) -> DataFrame:
    """Compute counts and rates for both `BASELINES` from classified reviews and merged agency links.

    Multiplying per-link and per-source row counts avoids materialising the joined pairs.
    """
    matches = decisions.filter(is_auto_match()).dropna(subset="source_id")
    combined = union_tables(
        reviews.select(*LINK, col("review_kind").alias("origin")),
        matches.select(*LINK, lit("matcher").alias("origin")),
        agency.select(*LINK, lit("agency").alias("origin")),
    )
    origins = ("match", "no_match", "matcher", "agency")
    n_match = col("match")
    n_no_match = col("no_match")
    per_source = (
        combined.groupBy(*LINK)
        .agg(*(count_if(col("origin") == origin).alias(origin) for origin in origins))
        .withColumn("consensus", col("matcher") * col("agency"))
        .groupBy("source_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("match", "no_match", *BASELINES)),
            *(
                F.sum(n_match * col(name)).alias(f"{name}_confirms")
                for name in BASELINES
            ),
        )
    )

    def build_totals(baseline_name: str) -> Column:
        n_links = col(baseline_name)
        n_confirmed = col(f"{baseline_name}_confirms")
        counts = {
            "n_review_match": n_match,
            "n_review_no_match": n_no_match,
            "n_confirmed": n_confirmed,
            "n_contradicted": n_match * n_links - n_confirmed,
            "n_contested": n_no_match * n_links,
        }
        sums = (
            zeroifnull(F.sum(count)).alias(col_name)
            for col_name, count in counts.items()
        )
        return struct(lit(baseline_name).alias("yardstick"), *sums)

    summaries = per_source.agg(array(*map(build_totals, BASELINES)).alias("audits"))
    return _with_rates(summaries.select(inline("audits")))


def _with_rates(counts: DataFrame) -> DataFrame:
    """Add finding percentages, relative to audited matches or, for contested, reviewed non-matches."""
    n_audited = col("n_confirmed") + col("n_contradicted")
    rates = {
        "confirmed_pct": percent("n_confirmed", n_audited),
        "contradicted_pct": percent("n_contradicted", n_audited),
        "contested_pct": percent("n_contested", "n_review_no_match"),
    }
    return counts.withColumns(rates)


def score_reviewers(reviews: DataFrame, consensus: DataFrame) -> DataFrame:
    """Return the review count, finding counts and dispute rate for each `reviewer`."""
    # Deduplicate by source: the consensus has one target each, but the matcher can repeat a link.
    targets = consensus.groupBy("source_id").agg(
        F.min(struct("target_id")).alias("agreed")
    )
    attributed_reviews = reviews.dropna(subset="reviewer").select(
        "seq", "reviewer", "review_kind", *LINK
    )
    finding = when(
        col("agreed").isNotNull(), _classify_finding("target_id", "agreed.target_id")
    )
    counts = (
        lookup_join(attributed_reviews, targets, "source_id")
        .withColumn("finding", finding)
        .groupBy("reviewer")
        .agg(F.count("*").alias("n_reviews"), *_finding_counts())
    )
    n_disputed = col("n_contradicted") + col("n_contested")
    n_audited = n_disputed + col("n_confirmed")
    return counts.withColumn("dispute_rate", try_divide(n_disputed, n_audited))
