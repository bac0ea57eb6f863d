"""Read delimited text files as string columns, resolved by header name."""

import csv
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    format_string,
    from_csv,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    struct,
    when,
)

from linkaudit.errors import InputError
from linkaudit.filesystem import Location
from linkaudit.operators.tables import union_tables
from linkaudit.sources.positions import (
    add_scan_order,
    add_row_numbers,
    split_metadata_columns,
)

# A single path, a sequence of paths, or a mapping of display name to path.
Paths = str | Sequence[str] | Mapping[str, str]

# Strings that spreadsheets and statistics packages write for a missing value.
NULL_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LINES_PER_INPUT = 10**12
OVERLONG_LINE_COLUMN = "overlong_line"
_MAX_CONCURRENT_HEADER_READS = 16


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading delimited files.

    Attributes:
        null_texts: Values to read as null, in addition to the empty string.
        headers: Additional mappings of file header to column name.
        multiline: Allow line breaks in quoted cells. This limits parallelism to one task per file.
    """

    null_texts: Sequence[str] = NULL_VALUES
    headers: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False


@dataclass(frozen=True)
class FileLayout:
    """The dialect, header mapping and required columns of a file format.

    If `dated` is set, each row gets its file's export timestamp as `exported_at`.
    """

    separator: str
    headers: Mapping[str, str]
    required: Sequence[str] = ()
    file_column: str = "file"
    encoding: str = "UTF-8"
    tidy_header: Callable[[str], str] = str
    dated: bool = False

    @property
    def added_columns(self) -> set[str]:
        return {
            "seq",
            "line_no",
            OVERLONG_LINE_COLUMN,
            self.file_column,
            *["exported_at"] * self.dated,
        }


@dataclass(frozen=True)
class DelimitedFile:
    """One physical file of a configured input; a directory input has one per part file.

    `labels` holds (name, value) pairs that are added to every row as constant columns.
    """

    input_no: int
    input_name: str
    location: Location
    columns: tuple[str, ...]
    labels: tuple[tuple[str, str], ...] = ()
    exported_at: datetime | None = None


@dataclass(frozen=True)
class DelimitedFileSet:
    """Files with only their headers read, so a job can validate them all before loading data."""

    spark: SparkSession
    files: Sequence[DelimitedFile]
    layout: FileLayout
    options: ReadOptions

    def require_columns(self, names: Collection[str]) -> None:
        for file in self.files:
            if missing := sorted(
                set(names) - set(file.columns) - self.layout.added_columns
            ):
                path = file.location.path
                raise InputError(
                    f"{path} lacks the columns {missing}; it has {file.columns}"
                )

    def read(self, keep_overlong: bool = False) -> DataFrame:
        """Read the files and union them by column name; column order and count may differ.

        Known headers are mapped to column names, others pass through, and missing columns are null.
        Each row also gets its source file, its `line_no` in that file, and its load order as `seq`.
        The files are parsed once, eagerly, and materialized in the shared directory.

        A line with more cells than its header fails the job unless `keep_overlong` is set. In that
        case the `overlong_line` struct holds its `n_cells` and `raw_line`, and is null otherwise.
        """
        file_column = self.layout.file_column
        expected = dict.fromkeys([file_column, *self.layout.headers.values()])
        if not self.files:
            columns = [
                "seq bigint",
                "line_no bigint",
                *(f"`{name}` string" for name in expected),
            ]
            columns += ["exported_at timestamp"] * self.layout.dated
            columns += [
                f"{OVERLONG_LINE_COLUMN} struct<n_cells: int, raw_line: string>"
            ] * keep_overlong
            return self.spark.createDataFrame([], ", ".join(columns))
        # A scan assigns columns by position, so each distinct header needs a separate scan.
        by_schema = defaultdict(list)
        for file in self.files:
            by_schema[file.columns, file.labels].append(file)
        df = union_tables(
            *(self._scan(files, keep_overlong) for files in by_schema.values())
        )
        numbered = add_row_numbers(df, "line_no", header_rows=1, files=self._listing())
        missing = [name for name in expected if name not in numbered.columns]
        return (
            numbered.withColumn("seq", col("_input") * LINES_PER_INPUT + col("line_no"))
            .withColumns(dict.fromkeys(missing, lit(None).cast("string")))
            .drop("_file", "_input")
        )

    def _listing(self) -> DataFrame:
        listing = {
            "_file": [file.location.uri for file in self.files],
            "_input": [file.input_no for file in self.files],
            "_part": range(len(self.files)),
            self.layout.file_column: [file.input_name for file in self.files],
        }
        if self.layout.dated:
            listing["exported_at"] = [file.exported_at for file in self.files]
        return self.spark.createDataFrame(pa.table(listing))

    def _scan(self, files: Sequence[DelimitedFile], keep_overlong: bool) -> DataFrame:
        def extract_cell(position: int, name: str) -> Column:
            cell = col(f"_cells.c{position}")
            return when(~cell.isin("", *self.options.null_texts), cell).alias(name)

        columns = files[0].columns
        labels = files[0].labels
        paths = list(dict.fromkeys(file.location.pattern for file in files))
        line = col("_line")
        n_cells = _count_cells(line, self.layout.separator)
        is_overlong = n_cells > len(columns)
        if keep_overlong:
            details = struct(n_cells.alias("n_cells"), line.alias("raw_line"))
            check_cols = [
                col("_file"),
                when(is_overlong, details).alias(OVERLONG_LINE_COLUMN),
            ]
        else:
            message = format_string(
                "%s has more cells than its header in: %.200s", "_file", line
            )
            file_or_error = when(is_overlong, raise_error(message)).otherwise(
                col("_file")
            )
            check_cols = [file_or_error.alias("_file")]
        return self._split_cells(paths, len(columns)).select(
            *check_cols,
            "_split",
            "_row",
            *(extract_cell(position, name) for position, name in enumerate(columns)),
            *(lit(value).alias(name) for name, value in labels),
        )

    def _split_cells(self, paths: list[str], width: int) -> DataFrame:
        """Parse the first `width` cells into `_cells`, with `_line` for at least overlong rows."""
        schema = ", ".join(f"c{position} string" for position in range(width))
        dialect = {"sep": self.layout.separator, "escape": '"'}
        encoding = self.layout.encoding
        if self.options.multiline:
            reader = self.spark.read.options(
                columnNameOfCorruptRecord="_line", encoding=encoding
            )
            df = reader.csv(paths, f"{schema}, _line string", multiLine=True, **dialect)
            return add_scan_order(
                df.select(
                    struct("*").alias("_cells"), "_line", *split_metadata_columns()
                )
            )
        # Read as text: the CSV source would skip a tab-only line, which is a row of empty cells.
        line = col("value")
        lines = (
            self.spark.read.text(paths)
            .filter(line != "")
            .select(line, *split_metadata_columns())
        )
        decoded = line if encoding == "UTF-8" else decode(line.cast("binary"), encoding)
        validated_line = _reject_unclosed_quote(decoded, self.layout.separator)
        lines = add_scan_order(lines).withColumn("_line", validated_line)
        return lines.withColumn("_cells", from_csv("_line", schema, dialect))


def _count_cells(line: Column, separator: str) -> Column:
    quoted_pattern = rf'(?<![^{separator}\n])"(?:[^"]++|"")*+"'
    stripped = when(
        line.contains('"'), regexp_replace(line, quoted_pattern, "")
    ).otherwise(line)
    return octet_length(stripped) - octet_length(replace(stripped, lit(separator))) + 1


def _reject_unclosed_quote(line: Column, separator: str) -> Column:
    """Return the line, raising on an unclosed quote that would silently split a row in two."""
    quoted = '"(?:[^"]++|"")*+'
    cell = f'(?:{quoted}"|(?!"))[^{separator}]*+'
    has_unclosed_quote = line.contains('"') & line.rlike(
        rf"\A(?:{cell}{separator})*+{quoted}\z"
    )
    message = format_string("a quoted cell in %s spans lines; set `multiline`", "_file")
    return when(has_unclosed_quote, raise_error(message)).otherwise(line)


def normalize_paths(paths: Paths) -> list[tuple[str, str]]:
    if isinstance(paths, Mapping):
        return list(paths.items())
    return [
        (str(path), str(path))
        for path in ([paths] if isinstance(paths, str) else paths)
    ]


def inspect_files(
    spark: SparkSession,
    paths: Paths,
    layout: FileLayout,
    options: ReadOptions = ReadOptions(),
) -> DelimitedFileSet:
    """Read the headers of files or part-file directories; raise on a missing file or column."""
    parts = [
        (input_no, input_name, location)
        for input_no, (input_name, path) in enumerate(normalize_paths(paths))
        for location in Location(spark, path).data_files()
    ]

    def inspect_file(
        input_no: int, input_name: str, location: Location
    ) -> DelimitedFile:
        columns = _resolve_column_names(
            location.first_line(layout.encoding), layout, options
        )
        return DelimitedFile(input_no, input_name, location, columns)

    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        files = list(pool.map(lambda part: inspect_file(*part), parts))
    file_set = DelimitedFileSet(spark, files, layout, options)
    file_set.require_columns(layout.required)
    return file_set


def _resolve_column_names(
    header: str, layout: FileLayout, options: ReadOptions
) -> tuple[str, ...]:
    header_mapping = {**layout.headers, **options.headers}
    used_names = layout.added_columns
    names = []
    for cell in map(
        layout.tidy_header, next(csv.reader([header], delimiter=layout.separator))
    ):
        name = header_mapping.get(cell, cell) or "unnamed"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return tuple(names)
