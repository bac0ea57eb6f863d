"""Jobs that validate raw input files and convert them to Parquet tables."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from linkaudit.errors import InputError
from linkaudit.functions.responses import classify_response
from linkaudit.operators.lookups import mark_latest
from linkaudit.operators.skew import lookup_join
from linkaudit.operators.tables import union_tables
from linkaudit.plans.publishing import log, publishing
from linkaudit.sources.catalog import INSPECTORS, InputCatalog, InputsOrFolder
from linkaudit.sources.delimited import OVERLONG_LINE_COLUMN, DelimitedFileSet
from linkaudit.sources.saved_lookups import read_lookup_lines
from linkaudit.sources.schemas import COLUMNS
from linkaudit.workspace import materialize, run_concurrently, save_parquet

_REPORT_TABLES = ("decisions", "past_decisions", "reviews", "undecided")


def load_tables(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Parse all raw input files once into Parquet tables that other jobs can reuse.

    The written edition can be the input `folder` of later jobs. Returns each table's row count.
    """
    tables = InputCatalog(spark, inputs)
    table_names = [name for name in COLUMNS if tables.is_delivered(name)]
    if not table_names:
        raise InputError("the settings list no delivered files")
    row_counts = []
    with publishing(spark, output, "tables") as edition:
        for name in table_names:
            saved = save_parquet(tables[name], f"{edition}/{name}.parquet")
            row_counts.append(
                saved.agg(lit(name).alias("table"), count("*").alias("n_rows"))
            )
    return union_tables(*row_counts)


def check_report_lines(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Find lines in the raw reports that have more fields than their header.

    Returns one row per invalid line and one per clean file, with per-file counts. Invalid lines
    go to `quarantine` intact, for repair. Valid lines are written as tables, so the edition can
    be the input `folder` of later jobs. If `strict`, the first invalid line fails the run instead.
    """
    inputs = InputCatalog(spark, inputs).inputs
    file_sets = {
        name: INSPECTORS[name](spark, inputs.files[name], options=inputs.read)
        for name in _REPORT_TABLES
        if name in inputs.files
    }
    if not file_sets:
        raise InputError(f"list the files of any of {_REPORT_TABLES}")
    with publishing(spark, output, "line-check") as edition:

        def check_table(table_name: str) -> DataFrame:
            lines = file_sets[table_name].read(keep_overlong=True)
            if strict and (
                line := lines.dropna(subset=OVERLONG_LINE_COLUMN).orderBy("seq").first()
            ):
                raise InputError(
                    f"line {line.line_no} of {line.report_file} has too many cells"
                )
            accepted = lines.filter(col(OVERLONG_LINE_COLUMN).isNull()).drop(
                OVERLONG_LINE_COLUMN
            )
            accepted.write.parquet(f"{edition}/{table_name}.parquet")
            return _check_lines(lines, file_sets[table_name], table_name)

        findings = union_tables(
            *run_concurrently(spark, [partial(check_table, n) for n in file_sets])
        )
        findings = save_parquet(findings, f"{edition}/findings")
        findings.dropna(subset="line_no").write.parquet(f"{edition}/quarantine")
    return findings


def load_saved_lookups(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Load saved lookups from JSON Lines, classify responses and flag the latest per target.

    Writes the table `registry_responses`, which validation reads, and the `rejected` lines.
    """
    paths = InputCatalog(spark, inputs).inputs.files.get("registry_responses")
    if not paths:
        raise InputError("give the saved lookups as registry_responses under `files`")
    lines = read_lookup_lines(spark, paths)
    rejected = lines.dropna(subset="rejected_line").select(
        "file_name", "line_no", "rejected_line"
    )
    responses = mark_latest(lines.filter(col("rejected_line").isNull())).select(
        "file_name",
        "line_no",
        *COLUMNS["registry_responses"],
        "is_latest",
        classify_response().alias("answer"),
    )
    with publishing(spark, output, "lookups") as edition:
        if n_rejected := save_parquet(rejected, f"{edition}/rejected").count():
            log.warning(
                "%d lines of saved lookups are unusable and were set aside", n_rejected
            )
        return save_parquet(responses, f"{edition}/registry_responses.parquet").drop(
            "seq"
        )


def _check_lines(
    lines: DataFrame, file_set: DelimitedFileSet, table_name: str
) -> DataFrame:
    column_counts = {file.input_name: len(file.columns) for file in file_set.files}
    file_metadata = {
        "report_file": pa.array(list(column_counts), pa.string()),
        "n_columns": pa.array(list(column_counts.values()), pa.int32()),
    }
    line_counts = lines.groupBy("report_file").agg(
        count_if(col(OVERLONG_LINE_COLUMN).isNull()).alias("n_accepted"),
        count(OVERLONG_LINE_COLUMN).alias("n_rejected"),
    )
    files = lines.sparkSession.createDataFrame(pa.table(file_metadata))
    files = materialize(
        files.join(line_counts, "report_file", "left").fillna(0), "files"
    )
    rejected = lines.dropna(subset=OVERLONG_LINE_COLUMN).select(
        "report_file", "line_no", f"{OVERLONG_LINE_COLUMN}.*"
    )
    valid_files = files.filter(col("n_rejected") == 0)
    findings = union_tables(
        lookup_join(rejected, files, "report_file", "inner"), valid_files
    )
    return findings.select(lit(table_name).alias("origin"), "*")
