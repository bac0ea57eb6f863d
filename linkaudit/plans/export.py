"""Jobs that export manual decisions in the partner's import format."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkaudit.operators import export
from linkaudit.operators.history import get_latest_archived
from linkaudit.plans.publishing import publishing, report_summary
from linkaudit.sinks.partner_export import EXPORT_HEADERS, check_headers, write_export
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import materialize, run_concurrently


def export_manual(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    combined_name: str | None = None,
    headers: Sequence[str] = EXPORT_HEADERS,
) -> DataFrame:
    """Export manual decisions, including non-matches, using the partner's keys.

    If `combined_name` is set, all reports go into one TSV output of that name. Otherwise, each
    non-empty report is written to `reports/report=<report name>`. The `export_coverage` counts
    are written to `summary`. An export only replaces earlier exports with the same name.
    """
    check_headers(headers)
    decisions, crosswalk = InputCatalog(spark, inputs).open("decisions", "crosswalk")
    name = f"partner-export-{combined_name}" if combined_name else "partner-export"
    with publishing(spark, output, name) as edition:

        def write_rows() -> DataFrame:
            export_df = materialize(
                export.export_manual(decisions, crosswalk), "export"
            )
            path = f"{edition}/{combined_name or 'reports'}"
            write_export(export_df, path, headers, per_report=not combined_name)
            return export_df

        write_summary = partial(
            report_summary, export.count_exports(decisions, crosswalk), edition
        )
        exported, _ = run_concurrently(spark, [write_rows, write_summary])
    return exported


def export_manual_combined(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    combined_name: str = "manual-decisions",
    headers: Sequence[str] = EXPORT_HEADERS,
) -> DataFrame:
    """Run `export_manual` with all reports combined into one output."""
    exported = export_manual(
        spark, inputs, output, combined_name=combined_name, headers=headers
    )
    return exported.drop("report_file")


def export_coverage(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count each report's manual decisions and the rows exported after the crosswalk join."""
    return export.count_exports(
        *InputCatalog(spark, inputs).open("decisions", "crosswalk")
    )


def export_manual_delta(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    headers: Sequence[str] = EXPORT_HEADERS,
) -> DataFrame:
    """Export only the changes since the archived reports, as `additions` and `withdrawals`."""
    check_headers(headers)
    tables = InputCatalog(spark, inputs).require(
        "decisions", "past_decisions", "crosswalk"
    )
    archived = get_latest_archived(tables["past_decisions"], "target_id", "decision")
    changes = export.export_changes(tables["decisions"], archived, tables["crosswalk"])
    changes = materialize(changes, "export-changes")
    with publishing(spark, output, "partner-changes") as edition:

        def write(kind: str, name: str) -> None:
            write_export(
                changes.filter(col("change_kind") == kind), f"{edition}/{name}", headers
            )

        run_concurrently(
            spark,
            [
                partial(write, "add", "additions"),
                partial(write, "withdraw", "withdrawals"),
            ],
        )
    return changes
