"""Helpers to build small test tables and compare results."""

import csv
import datetime
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkaudit.definitions import sql_definition
from linkaudit.sinks.editions import latest_edition
from linkaudit.sources.delimited import FileLayout
from linkaudit.sources.schemas import COLUMNS, TYPES

# Force salting and shuffles so that small test tables exercise the large-input code paths.
LARGE_INPUT_CONF = {
    "spark.linkaudit.skew.rowsPerSalt": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_REQUIRED_STRING_DEFAULTS = {
    "report_file": "input/AA-P1-established.tsv",
    "extract_file": "input/partner.txt",
    "file_name": "harvest/page1.xml",
}


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime.datetime:
    start = datetime.datetime(2023, 1, 1, tzinfo=datetime.UTC)
    return start + datetime.timedelta(days=day, hours=hour, minutes=minute)


def write_rows(path: Path, table: str, records: Iterable[Mapping]) -> None:
    """Write one Parquet file for an input table, with defaults for missing `seq` and file names."""
    fields = [
        (name, _ARROW_TYPES.get(TYPES.get(name), pa.string()))
        for name in COLUMNS[table]
    ]
    rows = [
        {"seq": seq, **_REQUIRED_STRING_DEFAULTS, **record}
        for seq, record in enumerate(records, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    for table, records in tables.items():
        write_rows(folder / f"{table}.parquet", table, records)
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_delimited(
    path: Path, rows: Iterable, separator="\t", encoding="utf-8"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=separator, lineterminator="\n").writerows(rows)
    return str(path)


def write_source_file(
    path: Path, layout: FileLayout, rows: Iterable[Mapping], exclude: Iterable = ()
) -> str:
    """Write rows as a delimited source file in the given layout, omitting the columns in `exclude`."""
    header_to_column = {
        header: name for header, name in layout.headers.items() if name not in exclude
    }
    sorted_rows = sorted(rows, key=lambda row: row.get("seq", 0))
    lines = [
        list(header_to_column),
        *([row.get(name) for name in header_to_column.values()] for row in sorted_rows),
    ]
    return write_delimited(path, lines, layout.separator, layout.encoding)


def decision(source: str | None, target: str | None, **overrides) -> dict:
    """Build a row for an automatic registry match, or an automatic non-match if there is no target."""
    defaults = {
        "n_candidates": "1" if target else "0",
        "decision": "auto",
        "target_repo": "registry",
    }
    return {"source_id": source, "target_id": target, **defaults, **overrides}


def read_delimited_output(folder: Path, separator: str = ",") -> list[dict]:
    """Read the rows of all part files in a folder, converting empty values to None."""
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with open(part_file, encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file, delimiter=separator)
            records += [
                {name: value or None for name, value in row.items()} for row in reader
            ]
    return records


def read_output_multiset(folder: Path, separator: str = ",") -> Counter:
    return to_multiset(row.values() for row in read_delimited_output(folder, separator))


def get_latest_output_path(spark: SparkSession, output_dir: Path, name: str) -> Path:
    return Path(latest_edition(spark, str(output_dir / name)))


def list_subfolders(folder: Path) -> set[str]:
    return {entry.name for entry in folder.iterdir() if entry.is_dir()}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of normalized tuples, comparable across Spark, DuckDB and Python."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9f}")
        if isinstance(value, datetime.datetime):
            return value.timestamp()
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in a folder and return its columns and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_glob = (
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            )
            connection.read_parquet(file_glob).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql_definition(result_df: DataFrame, name: str, folder: str) -> None:
    columns, expected = run_sql(folder, sql_definition(name))
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]
