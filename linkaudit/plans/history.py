"""Jobs that process archived exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkaudit.operators import history, sketches
from linkaudit.operators.progress import progress_by_export
from linkaudit.operators.rules import compare_headings
from linkaudit.operators.validation import filter_comparable_links
from linkaudit.plans.publishing import job_folder, log
from linkaudit.sinks.editions import save_table
from linkaudit.sinks.merged_table import MergedTable
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import run_concurrently


def decision_ledger_upsert(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    batches: int = 3
) -> DataFrame:
    """Upsert incoming exports into the stored ledger of each source's latest decision.

    Rows are split by arrival order into `batches` batches, each merged atomically. The ledger
    records each batch's checksum, so a restart skips completed batches. Late and duplicate
    deliveries are safe regardless. Rows with a null `source_id` go to `ledger-rejects`.
    """
    incoming = InputCatalog(spark, inputs)["past_decisions"]
    entries = history.to_ledger_entries(incoming)
    ledger = open_ledger(spark, output)
    rejects = MergedTable(
        spark,
        job_folder(spark, output, "ledger-rejects"),
        incoming.schema,
        DataFrame.distinct,
    )

    def merge_entries() -> None:
        for checksum, batch in history.split_into_batches(entries, batches).items():
            if ledger.has_merged(checksum):
                log.info("batch %s is in the ledger already", checksum)
            else:
                ledger.merge(batch, checksum)

    merge_rejects = partial(rejects.merge, incoming.filter(col("source_id").isNull()))
    run_concurrently(spark, [merge_entries, merge_rejects])
    return ledger.read()


def open_ledger(spark: SparkSession, output: str | None) -> MergedTable:
    """Open the ledger stored under `output`. It is safe to `read` even during a merge."""
    folder = job_folder(spark, output, "ledger")
    return MergedTable(
        spark, folder, history.LEDGER_SCHEMA, history.combine_ledger_entries
    )


def decision_history(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Save each source's decision versions with their validity periods (SCD Type 2)."""
    versions = history.decision_versions(InputCatalog(spark, inputs)["past_decisions"])
    return save_table(versions, job_folder(spark, output, "decision-history"))


def decision_changes(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return sources whose decision differs between the archive and the current reports."""
    tables = InputCatalog(spark, inputs)
    return history.compare_with_archive(*tables.open("past_decisions", "decisions"))


def progress_over_time(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count decided, newly decided and reopened sources by instance and export."""
    return progress_by_export(InputCatalog(spark, inputs)["past_decisions"])


def approx_coverage(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Estimate distinct source and target counts by instance and month, with subtotals."""
    return sketches.estimate_coverage(InputCatalog(spark, inputs)["past_decisions"])


def approx_distance_quantiles(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Estimate heading distance quantiles per archived report to detect matcher drift."""
    tables = InputCatalog(spark, inputs)
    links = filter_comparable_links(
        tables["past_decisions"], repository=tables.inputs.repository
    )
    return sketches.estimate_distance_quantiles(compare_headings(links))


def approx_heavy_targets(
    spark: SparkSession, inputs: InputsOrFolder, *, share: float = 0.01
) -> DataFrame:
    """Estimate heavy hitters: targets with at least `share` of an archived report's links."""
    return sketches.estimate_heavy_hitters(
        InputCatalog(spark, inputs)["past_decisions"], share
    )
