"""Readers for input files from the matcher, the partner, the agency and the catalogue.

The `inspect_` functions read only headers and return file sets; call `read` to load the data.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linkaudit.errors import InputError
from linkaudit.filesystem import Location
from linkaudit.functions.marc import RECORD_SETS
from linkaudit.operators.records import LOCAL_KINDS
from linkaudit.sources import layouts
from linkaudit.sources.delimited import (
    DelimitedFile,
    DelimitedFileSet,
    FileLayout,
    Paths,
    ReadOptions,
    inspect_files,
    normalize_paths,
)

_AGENCY_LAYOUTS = {
    "agency_links": layouts.AGENCY_LINKS,
    "agency_trials": layouts.AGENCY_TRIALS,
}
_EXPORT_TIME_PATTERN = re.compile(r"(?<![0-9])[0-9]{8}(?:[0-9]{6})?(?![0-9])")

log = logging.getLogger("linkaudit")


def read_reports(
    spark: SparkSession, paths: Paths, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read the matcher's reports, which are tab-separated regardless of file extension."""
    return inspect_files(spark, paths, layouts.REPORT, options).read()


def canonicalize_report(report: DataFrame) -> DataFrame:
    """Rename the columns of an externally loaded report to the canonical names used by jobs."""
    return report.withColumnsRenamed(dict(layouts.REPORT.headers))


def read_partner_extracts(
    spark: SparkSession, paths: Paths, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read the partner's tab-separated Latin-1 extracts; spaces in headers become underscores."""
    return inspect_files(spark, paths, layouts.PARTNER_EXTRACT, options).read()


def read_csv_tables(
    spark: SparkSession, paths: Paths, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read arbitrary CSV files, such as earlier results, using their headers as column names."""
    return inspect_files(spark, paths, FileLayout(",", {}), options).read()


def read_agency_sets(
    spark: SparkSession, paths: Paths, options: ReadOptions = ReadOptions()
) -> dict[str, DataFrame]:
    """Read the agency's CSV files, detecting each file's layout from its header.

    Returns `agency_links` (sure and negative sets) and `agency_trials`, each only if present.
    """
    file_sets = inspect_agency_sets(spark, paths, options)
    return {table: file_set.read() for table, file_set in file_sets.items()}


def inspect_agency_sets(
    spark: SparkSession, paths: Paths, options: ReadOptions
) -> dict[str, DelimitedFileSet]:
    """Group the agency's files by table; raise if a file has an unknown layout."""
    combined_layout = FileLayout(
        ",", {**layouts.AGENCY_LINKS.headers, **layouts.AGENCY_TRIALS.headers}
    )
    by_table = defaultdict(list)
    for file in inspect_files(spark, paths, combined_layout, options).files:
        if "raw_key" in file.columns:
            set_name = "sure" if "target_id" in file.columns else "negative"
            by_table["agency_links"].append(
                _with_constant_column(file, "set_name", set_name)
            )
        elif {"source_id", "target_id"} <= set(file.columns):
            by_table["agency_trials"].append(file)
        else:
            raise InputError(
                f"{file.location.path} has no known agency layout: {file.columns}"
            )
    return {
        table: DelimitedFileSet(spark, files, _AGENCY_LAYOUTS[table], options)
        for table, files in by_table.items()
    }


def parse_export_time(name: str) -> datetime | None:
    """Parse a file name's first 8- or 14-digit timestamp; None if absent, invalid or pre-1970."""
    digits = _EXPORT_TIME_PATTERN.search(name.rpartition("/")[2])
    if not digits or digits[0] < "1970":
        return None
    try:
        return datetime(*map(int, re.findall("^....|..", digits[0])), tzinfo=UTC)
    except ValueError:
        return None


def inspect_dated_reports(
    spark: SparkSession, paths: Paths, options: ReadOptions
) -> DelimitedFileSet:
    """Inspect past exports, one per file, taking UTC times from file names; skip undated files."""
    dated_paths = {}
    for name, path in normalize_paths(paths):
        root = Location(spark, path)
        for file in root.data_files(recursive=True):
            input_name = (
                name if file is root else file.path.removeprefix(f"{root.qualified}/")
            )
            input_name = file.path if input_name in dated_paths else input_name
            if parse_export_time(input_name):
                dated_paths[input_name] = file.path
            else:
                log.warning(
                    "%s is set aside, since its name holds no usable date", input_name
                )
    file_set = inspect_files(spark, dated_paths, layouts.DATED_REPORT, options)
    files = [
        replace(file, exported_at=parse_export_time(file.input_name))
        for file in file_set.files
    ]
    return replace(file_set, files=files)


def inspect_local_records(
    spark: SparkSession, paths: Mapping[str, Paths], options: ReadOptions
) -> DelimitedFileSet:
    """Inspect local record files, keyed by kind. The mapping's order sets the load order."""
    if not isinstance(paths, Mapping) or not set(paths) <= set(LOCAL_KINDS):
        raise InputError(
            f"list the files of local records under their kinds: {LOCAL_KINDS}"
        )
    inputs = [
        (kind, path)
        for kind, files in paths.items()
        for _, path in normalize_paths(files)
    ]
    file_set = inspect_files(
        spark, [path for _, path in inputs], layouts.LOCAL_RECORDS, options
    )
    files = [
        _with_constant_column(file, "kind", inputs[file.input_no][0])
        for file in file_set.files
    ]
    return replace(file_set, files=files)


def inspect_registry_extracts(
    spark: SparkSession, paths: Paths, options: ReadOptions
) -> DelimitedFileSet:
    """Inspect flat registry extracts, inferring person or body records from each file's columns."""

    def with_record_set(file: DelimitedFile) -> DelimitedFile:
        if "record_set" in file.columns:
            return file
        matches = [
            name
            for name, fields in RECORD_SETS.items()
            if set(fields) & set(file.columns)
        ]
        if len(matches) != 1:
            path = file.location.path
            raise InputError(
                f"{path} needs person fields, body fields or a record_set column"
            )
        return _with_constant_column(file, "record_set", matches[0])

    file_set = inspect_files(spark, paths, layouts.REGISTRY_EXTRACT, options)
    return replace(file_set, files=[with_record_set(file) for file in file_set.files])


def _with_constant_column(
    file: DelimitedFile, column: str, value: str
) -> DelimitedFile:
    """Return the file with a constant column, suffixing any conflicting column name with `_`."""
    columns = tuple(
        f"{name}_" if name.lower() == column else name for name in file.columns
    )
    return replace(file, columns=columns, labels=((column, value),))
