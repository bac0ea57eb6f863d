"""Jobs that evaluate the matcher and the validation rules against the agency's links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from linkaudit.functions.decisions import headings_present, in_validation_scope
from linkaudit.operators import quality, truth, validation
from linkaudit.operators.rule_settings import ALL_RULES, HEADING_RULES
from linkaudit.operators.rules import compare_headings
from linkaudit.operators.skew import repartition_if_small
from linkaudit.plans.publishing import job_folder
from linkaudit.plans.validation import links_to_check, load_records
from linkaudit.sinks.editions import save_table
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import materialize


def benchmark_by_instance(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Compute agreement by instance and candidate count to show where the matcher is weak."""
    tables = InputCatalog(spark, inputs).require("decisions", "agency_links")
    sure_links = truth.agency_set(tables["agency_links"], "sure")
    return quality.agreement_by_instance(tables["decisions"], sure_links)


def matcher_trend(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Compute the matcher's agreement with the agency per export to track it over time."""
    tables = InputCatalog(spark, inputs)
    return quality.agreement_by_export(
        tables["past_decisions"], _load_agency_targets(tables)
    )


def matcher_regressions(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Count sources by the grade of the matcher's first and current attempt.

    Sources that were initially correct but no longer are get saved as `regressions`.
    """
    tables = InputCatalog(spark, inputs)
    grades = quality.grade_attempts(
        *tables.open("past_decisions", "decisions"), _load_agency_targets(tables)
    )
    grades = materialize(grades, "grades")
    regressions = grades.filter(
        (col("old_grade") == "right") & (col("new_grade") != "right")
    )
    save_table(regressions, job_folder(spark, output, "regressions"))
    return grades.groupBy("old_grade", "new_grade").agg(count("*").alias("n_sources"))


def verdict_accuracy(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Measure link errors per verdict, validating each link with the rules for its record kind."""
    tables = InputCatalog(spark, inputs)
    links = tables["decisions"].filter(
        in_validation_scope(repository=tables.inputs.repository)
    )
    links = links.select(
        "seq", "source_id", "target_id", "source_heading", "target_heading"
    )
    # Label first so the joins to agency links and local records share one shuffle by source.
    labelled = quality.label_against_agency(
        repartition_if_small(links), _load_agency_targets(tables)
    )
    enriched = validation.with_records(
        labelled, load_records(tables, ALL_RULES), keys_like=links
    )
    validated = validation.resolve_verdicts(
        validation.gather_evidence(enriched, ALL_RULES)
    )
    verdict = when(headings_present(), col("verdict")).otherwise(
        validation.MISSING_HEADING
    )
    return quality.wrong_links_by_verdict(validated.withColumn("verdict", verdict))


def distance_limit_sweep(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count detected errors and false positives at each heading distance threshold, for tuning."""
    tables = InputCatalog(spark, inputs)
    labelled = quality.label_against_agency(
        links_to_check(tables), _load_agency_targets(tables)
    )
    return quality.sweep_thresholds(compare_headings(labelled))


def review_sample(
    spark: SparkSession, inputs: InputsOrFolder, *, per_stratum: int = 50
) -> DataFrame:
    """Draw a reproducible, weighted sample of links to review, stratified by report and verdict."""
    tables = InputCatalog(spark, inputs)
    validated = validation.validate_alignments(
        tables["decisions"], HEADING_RULES, repository=tables.inputs.repository
    )
    verdicts = validated.select(
        "seq", "report_file", "verdict", "source_id", "target_id"
    )
    verdicts = materialize(verdicts.dropna(subset="verdict"), "verdicts")
    return quality.draw_stratified_sample(verdicts, per_stratum).select(
        *verdicts.columns, "n_stratum", "weight"
    )


def _load_agency_targets(tables: InputCatalog) -> DataFrame:
    return truth.agency_targets(*tables.open("agency_links", "agency_trials"))
