"""Read saved responses of the registry's lookup service from JSON Lines files."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when

from linkaudit.filesystem import Location
from linkaudit.functions.responses import STRICT_JSON, is_one_json_value
from linkaudit.operators.tables import evaluate_once
from linkaudit.sources.delimited import LINES_PER_INPUT, Paths, normalize_paths
from linkaudit.sources.positions import (
    add_scan_order,
    add_row_numbers,
    split_metadata_columns,
)

_FILE_EXTENSIONS = (".jsonl", ".ndjson", ".json")
_LOOKUP_SCHEMA = "target_id string, fetched_at timestamp, status string, body string"
_FILE_LISTING_SCHEMA = pa.schema(
    {"_file": "string", "_input": "int64", "file_name": "string"}
)


def read_lookup_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the given files, and the JSON Lines files in given directories, as one row per line.

    Rows have the `registry_responses` columns plus `file_name` and `line_no`. Missing fields are
    null, and timestamps without a time zone are read as UTC. If a line is not a JSON object, or
    lacks `target_id` or `fetched_at`, its raw text is stored in `rejected_line`.
    """
    files = []
    for _, path in normalize_paths(paths):
        root = Location(spark, path)
        extensions = _FILE_EXTENSIONS if root.is_folder() else ""
        files += [
            f
            for f in root.data_files()
            if f.name.removesuffix(".gz").endswith(extensions)
        ]
    listing = [
        dict(zip(_FILE_LISTING_SCHEMA.names, (f.uri, input_no, f.name)))
        for input_no, f in enumerate(files)
    ]
    inputs = spark.createDataFrame(pa.Table.from_pylist(listing, _FILE_LISTING_SCHEMA))

    line = col("value")
    lines = spark.read.text([file.pattern for file in files]).select(
        line, *split_metadata_columns()
    )
    fields = from_json(line, _LOOKUP_SCHEMA, {**STRICT_JSON, "timeZone": "UTC"})
    parsed = evaluate_once(add_scan_order(lines), {"members": fields}).select(
        "*", "members.*"
    )
    has_required_fields = col("target_id").isNotNull() & col("fetched_at").isNotNull()
    responses = parsed.withColumns(
        {
            "status": col("status").try_cast("int"),
            "rejected_line": when(
                ~(has_required_fields & is_one_json_value(line)), line
            ),
        }
    ).drop("value", "members")
    numbered = add_row_numbers(
        responses, "line_no", files=inputs.withColumn("_part", lit(0))
    )
    seq = col("_input") * LINES_PER_INPUT + col("line_no")
    return numbered.withColumn("seq", seq).drop("_file", "_input")
