"""Read directories of MARCXML files.

Spark's XML source cannot split a file, supports one encoding per read, skips hidden files and stops
at the first malformed record. Instead, tasks extract records from byte ranges for Spark to parse.
"""

import math
import re
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright

from linkaudit.batches import Rows, map_rows
from linkaudit.errors import InputError
from linkaudit.filesystem import Location
from linkaudit.functions.marc import ID_PREFIX
from linkaudit.operators.harvest import explode_subfields, parse_records
from linkaudit.session import get_conf_bytes
from linkaudit.sources.positions import add_scan_order, add_row_numbers
from linkaudit.sources.xml_splits import XmlFile
from linkaudit.task_files import SharedFolder

_SPLIT_ARROW_SCHEMA = pa.schema(
    {
        "task": "int32",
        "number": "int64",
        "file_name": "string",
        "start": "int64",
        "stop": "int64",
    }
)
_SPLIT_SCHEMA = "task int, number long, file_name string, start long, stop long"
# Spark expresses file open cost as the bytes that could be scanned in the same time. Scans run at
# hundreds of MB/s, whereas XML parsing runs at only a few MB/s.
_SCANNED_PER_PARSED_BYTE = 64
_RECORD_BITS = 32
_DATESTAMP_PATTERN = re.compile(
    r"<!--.*?-->|<(?:[\w.-]+:)?(?:datestamp\s*>([^<]*)|\w+field\b)", re.DOTALL
)
_DEFAULT_DATESTAMP = datetime(1970, 1, 1, tzinfo=UTC)


def read_authority_xml(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Read every `.xml` file under `folder` as a harvest table, one row per record or envelope.

    Each file is decoded with its declared encoding, reported in `encoding`; an unknown encoding
    fails the job. `seq` orders rows by path, then by record. `changed_at` is the envelope's
    datestamp and defaults to the Unix epoch, so `seq` breaks ties between undated records. Large
    files are read in parallel. `max_files` limits the read to the first files, for trial runs.
    """
    location = Location(spark, folder)
    if not location.is_folder():
        raise InputError(f"no such folder: {folder}")
    return map_rows(
        _plan_splits(location, max_files),
        partial(_extract_records, uri=location.uri),
        "seq long, file_name string, changed_at timestamp, record_xml string, encoding string",
    )


def read_subfields(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Read `folder` like `read_authority_xml`, returning one row per subfield in document order.

    Records without field 001 are dropped, and `record_no` numbers the rest within each file.
    """
    records = parse_records(read_authority_xml(spark, folder, max_files), id_prefix)
    valid = records.dropna(subset="target_id").select(
        "seq", "file_name", "target_id", "datafields"
    )
    return explode_subfields(add_record_numbers(valid)).select(
        "file_name",
        "record_no",
        "field_no",
        "subfield_no",
        "target_id",
        "tag",
        "code",
        "content",
    )


def add_record_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based `record_no` per file to `read_authority_xml` rows. Call before any shuffle."""
    split_cols = {"_file": col("file_name"), "_split": shiftright("seq", _RECORD_BITS)}
    numbered = add_row_numbers(
        add_scan_order(records.withColumns(split_cols)), "record_no"
    )
    return numbered.withColumn("record_no", col("record_no").cast("int")).drop("_file")


def _plan_splits(folder: Location, max_files: int | None) -> DataFrame:
    """Return the files' byte ranges, partitioned by task, each with its initial scanner `state`."""
    spark = folder.spark
    max_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    sizes = SharedFolder(folder.uri).sizes()
    names = sorted(name for name in sizes if name.endswith(".xml"))[:max_files]
    ranges = [
        (n, pos, min(pos + max_bytes, sizes[n]))
        for n in names
        for pos in range(0, sizes[n], max_bytes)
    ]
    task_ids = _assign_tasks(
        spark, [stop - start for _, start, stop in ranges], max_bytes
    )
    rows = [
        dict(zip(_SPLIT_ARROW_SCHEMA.names, (task_ids[i], i, *split)))
        for i, split in enumerate(ranges)
    ]
    splits = spark.createDataFrame(pa.Table.from_pylist(rows, _SPLIT_ARROW_SCHEMA))

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(max(task_ids, default=0) + 1, "task")

    if all(sizes[name] <= max_bytes for name in names):
        return repartition_by_task(splits.withColumn("state", lit("")))
    transitions = map_rows(
        repartition_by_task(splits),
        partial(_find_state_transitions, uri=folder.uri),
        f"{_SPLIT_SCHEMA}, changes map<string, string>",
    )
    ordered = transitions.repartition("file_name").sortWithinPartitions("number")
    return repartition_by_task(
        map_rows(ordered, _resolve_start_states, f"{_SPLIT_SCHEMA}, state string")
    )


def _assign_tasks(
    spark: SparkSession, lengths: list[int], task_bytes: int
) -> list[int]:
    """Return each split's task id, targeting `task_bytes` per task, or less if cores would idle."""
    open_cost = (
        get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
        // _SCANNED_PER_PARSED_BYTE
    )
    *offsets, total = accumulate((length + open_cost for length in lengths), initial=0)
    n_tasks = max(math.ceil(total / task_bytes), spark.sparkContext.defaultParallelism)
    return [offset * min(n_tasks, len(lengths)) // total for offset in offsets]


def _find_state_transitions(splits: Rows, uri: str) -> Rows:
    folder = SharedFolder(uri)
    for task_id, split_no, name, start, stop in splits:
        with folder.open(name) as file:
            is_last = stop == file.size()
            transitions = (
                {} if is_last else XmlFile(file, name).state_changes(start, stop)
            )
        yield task_id, split_no, name, start, stop, list(transitions.items())


def _resolve_start_states(splits: Rows) -> Rows:
    state = ""
    for *split, transitions in splits:
        yield *split, state
        state = dict(transitions).get(state, "")


def _extract_records(splits: Rows, uri: str) -> Rows:
    folder = SharedFolder(uri)
    for _, split_no, name, start, stop, state in splits:
        with folder.open(name) as file:
            document = XmlFile(file, name)
            for seq, xml in enumerate(
                document.records(start, stop, state), split_no << _RECORD_BITS
            ):
                yield seq, name, _parse_datestamp(xml), xml, document.encoding


def _parse_datestamp(xml: str) -> datetime:
    """Parse the datestamp before the record's first field, assuming UTC if it has no time zone."""
    first_tag = next(
        (tag for tag in _DATESTAMP_PATTERN.finditer(xml) if tag[0][1] != "!"), None
    )
    try:
        timestamp = datetime.fromisoformat((first_tag and first_tag[1] or "").strip())
    except ValueError:
        return _DEFAULT_DATESTAMP
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
