"""Export decisions in the partner's TSV import format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, regexp_replace, xxhash64

from linkaudit.errors import InputError
from linkaudit.functions.identifiers import file_name
from linkaudit.sinks.tables import write_table

# Export columns: the partner key, the registry id and a type column that is left empty.
EXPORT_HEADERS = ("partner key", "target id", "type")


def check_headers(headers: Sequence[str]) -> None:
    if len(headers) != len(EXPORT_HEADERS):
        raise InputError(f"give one header for each of {EXPORT_HEADERS}")


def write_export(
    df: DataFrame,
    path: str,
    headers: Sequence[str] = EXPORT_HEADERS,
    per_report: bool = False,
) -> None:
    """Write the export as TSV; `per_report` adds a `report=<name>` partition per non-empty report."""
    exprs = (col("partner_key"), col("target_id"), lit(""))
    columns = [expr.alias(header) for expr, header in zip(exprs, headers, strict=True)]
    if per_report:
        write_table(
            df.select(*columns, _report_partition_value().alias("report")),
            path,
            "tsv",
            ["report"],
        )
    else:
        write_table(df.select(*columns), path, "tsv")


def _report_partition_value() -> Column:
    # Hash the full path so that same-named reports from different folders do not collide.
    stem = regexp_replace(file_name("report_file"), r"\.[^.]*$", "")
    sanitized_stem = regexp_replace(stem, r"(?U)[^\w.-]+", "_")
    return concat_ws("_", sanitized_stem, lower(F.hex(xxhash64("report_file"))))
