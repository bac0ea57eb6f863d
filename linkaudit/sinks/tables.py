"""Writers for result tables. They never overwrite a path; see `editions` for replacing output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join
from pyspark.sql.types import ArrayType

from linkaudit.errors import require_known
from linkaudit.functions.subfields import VALUE_SEPARATOR
from linkaudit.workspace import materialize, save_parquet

SEPARATORS = {"csv": ",", "tsv": "\t"}
FORMATS = ("parquet", *SEPARATORS)

# Preserve whitespace, use spreadsheet-compatible quoting and write nulls as empty fields.
TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_format(file_format: str) -> None:
    require_known("file format", [file_format], FORMATS)


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` as a directory of part files, optionally partitioned by `partition_by`."""
    check_format(file_format)
    if file_format == "parquet":
        df.write.partitionBy(*partition_by).parquet(path)
        return
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    flat_df = df.withColumns(
        {name: array_join(name, VALUE_SEPARATOR) for name in array_cols}
    )
    writer = flat_df.write.options(**TEXT_OPTIONS, extension=file_format).partitionBy(
        *partition_by
    )
    writer.csv(path, sep=SEPARATORS[file_format], encoding="UTF-8")


def write_review_tables(
    df: DataFrame, path: str, file_format: str = "parquet", by: str | None = None
) -> DataFrame:
    """Write `df`, optionally partitioned on the `by` column, and return it materialized.

    Downstream steps can use the returned DataFrame to avoid recomputation.
    """
    check_format(file_format)
    partition_by = [by] if by else []
    if file_format == "parquet":
        return save_parquet(df, path, partition_by)
    materialized_df = materialize(df, "result")
    write_table(materialized_df, path, file_format, partition_by)
    return materialized_df
