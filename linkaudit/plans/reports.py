"""State, progress and consistency jobs that read only the matcher's current reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from linkaudit.functions.decisions import in_validation_scope
from linkaudit.operators import progress, reports
from linkaudit.plans.publishing import log, publishing
from linkaudit.sinks.tables import write_review_tables
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder


def decision_states(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return each decision with its instance, state and validation scope flag."""
    tables = InputCatalog(spark, inputs)
    in_scope = in_validation_scope(repository=tables.inputs.repository).alias(
        "in_scope"
    )
    classified = reports.classify_decisions(reports.tag_instance(tables["decisions"]))
    return classified.select(
        "seq", "instance", "source_id", "target_id", "state", in_scope
    )


def decision_counts(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count rows by instance, match status and decision label, to detect misspelt labels."""
    return progress.count_decisions(InputCatalog(spark, inputs)["decisions"])


def progress_report(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count matches and non-matches by decision method, plus pending entries, per instance."""
    tables = InputCatalog(spark, inputs)
    return progress.progress_table(*tables.open("decisions", "undecided"))


def non_match_review_list(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return manual and imported non-matches for review."""
    df = reports.non_matches_to_review(InputCatalog(spark, inputs)["decisions"])
    log.info("%d non-matches to review", df.count())
    return df.select(
        "seq", "report_file", "source_id", "source_heading", "decision", "reviewer"
    )


def preview_scope(
    spark: SparkSession, inputs: InputsOrFolder, *, n: int = 5
) -> DataFrame:
    """Return the first `n` rows in validation scope from each report."""
    tables = InputCatalog(spark, inputs)
    in_scope = tables["decisions"].filter(
        in_validation_scope(repository=tables.inputs.repository)
    )
    return reports.preview(in_scope, n).select(
        "report_file",
        "row_no",
        "seq",
        "source_id",
        "target_id",
        "source_heading",
        "target_heading",
    )


def report_quarantine(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Quarantine malformed or internally inconsistent rows and return them with their `faults`.

    Writes all rows and columns in one pass, partitioned as `intake=accepted` or
    `intake=quarantine`.
    """
    checked = reports.find_faults(InputCatalog(spark, inputs)["decisions"])
    intake = when(size("faults") > 0, "quarantine").otherwise("accepted")
    with publishing(spark, output, "report-intake") as edition_path:
        df = checked.withColumn("intake", intake)
        df = write_review_tables(df, f"{edition_path}/rows", file_format, by="intake")
    return df.filter(col("intake") == "quarantine").select(
        "seq", "report_file", "faults"
    )


def conflicting_decisions(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find sources that have conflicting decisions or are listed as both decided and pending."""
    tables = InputCatalog(spark, inputs)
    return reports.find_conflicts(*tables.open("decisions", "undecided"))


def shared_targets(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find sources that share a target, which suggests duplicates or an overly broad target."""
    return reports.find_shared_targets(InputCatalog(spark, inputs)["decisions"])
