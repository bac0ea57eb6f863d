"""Audit jobs for manual and imported decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkaudit.operators import audit
from linkaudit.operators.truth import merge_agency_links
from linkaudit.plans.publishing import job_folder, publishing, report_summary
from linkaudit.sinks.editions import load_or_build_table, save_table
from linkaudit.sinks.tables import write_review_tables
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder

CONSENSUS = "consensus"
_CONSENSUS_INPUTS = ("decisions", "agency_links", "agency_trials")


def clean_reviews(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return the reviewed decisions to audit, with cleaned ids and a match or non-match label."""
    return _load_reviews(InputCatalog(spark, inputs)).select(
        "seq",
        "source_id",
        "target_id",
        "review_kind",
        "decision",
        "reviewer",
        "source_heading",
        "target_heading",
    )


def consensus_build(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Save the links on which matcher and agency agree, for later audits with the same `output`."""
    return save_table(
        _build_consensus(InputCatalog(spark, inputs)),
        job_folder(spark, output, CONSENSUS),
    )


def audit_against_matcher(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Compare reviewed decisions with the links produced by the matcher.

    Writes one table per finding, and a `summary` of counts and rates.
    """
    catalog = InputCatalog(spark, inputs).require("reviews", "decisions")
    baseline = audit.matcher_links(catalog["decisions"])
    return _run_audit(_load_reviews(catalog), baseline, "matcher", output, file_format)


def audit_against_consensus(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Compare reviewed decisions with the consensus.

    Uses the consensus from the inputs if present, otherwise the one saved under `output`. If
    neither exists, builds it from the matcher and agency links and saves it. Output is written
    as in `audit_against_matcher`.
    """
    catalog = InputCatalog(spark, inputs)
    reviews = _load_reviews(catalog)
    if CONSENSUS in catalog:
        # An external consensus may lack `decision_seq`, so fall back to its own row numbers.
        consensus = catalog[CONSENSUS]
        seq_column = "decision_seq" if "decision_seq" in consensus.columns else "seq"
        catalog.require_columns(CONSENSUS, [seq_column])
        consensus = consensus.withColumn("decision_seq", col(seq_column).cast("long"))
    else:
        folder = job_folder(spark, output, CONSENSUS)
        consensus = load_or_build_table(
            spark, folder, lambda: _build_consensus(catalog)
        )
    baseline = consensus.select(
        "decision_seq", "source_id", "target_id", "target_heading"
    )
    return _run_audit(reviews, baseline, CONSENSUS, output, file_format)


def audit_summary(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return counts and rates for the matcher and consensus audits, one row per baseline."""
    catalog = InputCatalog(spark, inputs).require("reviews", *_CONSENSUS_INPUTS)
    merged = merge_agency_links(
        catalog["agency_links"], catalog["agency_trials"], columns=()
    )
    return audit.summarize_audits(_load_reviews(catalog), catalog["decisions"], merged)


def reviewer_scorecard(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Report how often each manual reviewer agrees or disagrees with the consensus."""
    catalog = InputCatalog(spark, inputs).require("reviews", *_CONSENSUS_INPUTS)
    return audit.score_reviewers(_load_reviews(catalog), _build_consensus(catalog))


def _load_reviews(catalog: InputCatalog) -> DataFrame:
    return audit.classify_reviews(catalog["reviews"], catalog.inputs.placeholder_target)


def _build_consensus(catalog: InputCatalog) -> DataFrame:
    catalog.require(*_CONSENSUS_INPUTS)
    merged = merge_agency_links(catalog["agency_links"], catalog["agency_trials"])
    return audit.build_consensus(catalog["decisions"], merged)


def _run_audit(
    reviews: DataFrame,
    baseline: DataFrame,
    name: str,
    output: str | None,
    file_format: str,
) -> DataFrame:
    findings = audit.audit_reviews(reviews, baseline, name)
    with publishing(reviews.sparkSession, output, f"audit-{name}") as run_dir:
        findings = write_review_tables(
            findings, f"{run_dir}/findings", file_format, by="finding"
        )
        report_summary(
            audit.summarize_findings(findings, reviews, name), run_dir, file_format
        )
    return findings
