"""Input configuration and the catalog that resolves a job's input tables."""

import logging
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from linkaudit.errors import InputError, require_known
from linkaudit.filesystem import Location
from linkaudit.functions.decisions import PLACEHOLDER_TARGET, REGISTRY
from linkaudit.functions.marc import ID_PREFIX
from linkaudit.functions.subfields import VALUE_SEPARATOR
from linkaudit.sources import layouts, readers
from linkaudit.sources.delimited import (
    DelimitedFileSet,
    Paths,
    ReadOptions,
    inspect_files,
)
from linkaudit.sources.marcxml import read_authority_xml
from linkaudit.sources.saved_lookups import read_lookup_lines
from linkaudit.sources.schemas import COLUMNS
from linkaudit.workspace import run_concurrently

INSPECTORS = {
    "decisions": partial(inspect_files, layout=layouts.REPORT),
    "past_decisions": readers.inspect_dated_reports,
    "reviews": partial(inspect_files, layout=layouts.REVIEW_REPORT),
    "undecided": partial(inspect_files, layout=layouts.PENDING_REPORT),
    "partner_links": partial(inspect_files, layout=layouts.PARTNER_EXTRACT),
    "crosswalk": partial(inspect_files, layout=layouts.CROSSWALK),
    "consensus": partial(inspect_files, layout=layouts.CONSENSUS),
    "bibliographic_records": partial(
        inspect_files, layout=layouts.BIBLIOGRAPHIC_RECORDS
    ),
    "local_records": readers.inspect_local_records,
    "registry_records": readers.inspect_registry_extracts,
}
FILE_INPUTS = (*INSPECTORS, "agency", "registry_harvest", "registry_responses")

log = logging.getLogger("linkaudit")


@dataclass(frozen=True)
class Inputs:
    """Input locations and data conventions for a job.

    Attributes:
        folder: Directory of Parquet tables named `<table>.parquet`.
        tables: Paths of Parquet tables stored elsewhere, keyed by table name.
        files: Raw input files, keyed by table name; they take precedence over Parquet. Agency
            files go under `agency`, `local_records` maps each kind to its files,
            `registry_harvest` is a MARCXML directory, and `registry_responses` is JSON Lines.
        read: Options for reading delimited files.
        max_harvest_files: Maximum number of MARCXML files to read, for trial runs.
        repository: The `target_repo` value that identifies the registry in reports.
        id_prefix: Prefix of the registry id in field 001.
        placeholder_target: Sentinel target meaning "local file" in reviewed decisions.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    files: Mapping[str, Paths | Mapping[str, Paths]] = field(default_factory=dict)
    read: ReadOptions = ReadOptions()
    max_harvest_files: int | None = None
    repository: str = REGISTRY
    id_prefix: str = ID_PREFIX
    placeholder_target: str = PLACEHOLDER_TARGET

    def __post_init__(self):
        require_known("file inputs", self.files, FILE_INPUTS)
        require_known("tables", self.tables, COLUMNS)


# Jobs accept either a full input config or the path to a directory of Parquet tables.
InputsOrFolder = Inputs | str


class InputCatalog:
    """Loads input tables by name, validating that they exist and have the required columns.

    The headers of all configured delimited files are validated before the first one is read.
    """

    def __init__(self, spark: SparkSession, inputs: InputsOrFolder):
        self.spark = spark
        self.inputs = (
            inputs if isinstance(inputs, Inputs) else Inputs(folder=str(inputs))
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        """Return whether the table is configured or exists in the input directory."""
        if self.is_delivered(name) or name in self.inputs.tables:
            return True
        return bool(self.inputs.folder) and self._in_folder(name).exists()

    def is_delivered(self, name: str) -> bool:
        """Return whether the table is read from raw input files rather than Parquet."""
        return name in self._deliveries or bool(self.inputs.files.get(name))

    def require(self, *names: str) -> Self:
        """Fail fast, before reading any rows, if a table or a required column is missing."""
        to_load = {
            name for name in names if not self.is_delivered(name)
        } - self._opened.keys()
        run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in sorted(to_load)]
        )
        return self

    def open(self, *names: str) -> list[DataFrame]:
        """Return the named tables, validating all of them before reading any."""
        self.require(*names)
        return [self[name] for name in names]

    def require_columns(self, name: str, columns: Collection[str]) -> None:
        """Raise if the table, or any of its files, is missing one of the given columns."""
        if name in self._deliveries:
            self._deliveries[name].require_columns(columns)
        else:
            require_known(f"columns of {name}", columns, self[name].columns)

    def has_agency_negatives(self) -> bool:
        """Return False if agency link files are configured and none contains non-matches."""
        file_set = self._deliveries.get("agency_links")
        return not file_set or any(
            ("set_name", "negative") in f.labels for f in file_set.files
        )

    def locate(self, name: str) -> Location:
        """Return the location of a table's Parquet file or directory."""
        if name in self.inputs.tables:
            location = Location(self.spark, self.inputs.tables[name])
        elif self.inputs.folder:
            location = self._in_folder(name)
        else:
            raise InputError(f"the settings give no {name}")
        if not location.exists():
            raise InputError(f"no {name} at {location.path}")
        return location

    def _in_folder(self, name: str) -> Location:
        return Location(self.spark, f"{self.inputs.folder.rstrip('/')}/{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        if self.is_delivered(name):
            return self._read_delivered(name)
        location = self.locate(name)
        df = self.spark.read.parquet(location.pattern)
        if "report_file" in COLUMNS[name] and "source_id" not in df.columns:
            df = readers.canonicalize_report(df)
        if missing := [column for column in COLUMNS[name] if column not in df.columns]:
            raise InputError(f"{location.path} lacks the columns {missing}")
        if "seq" in COLUMNS[name] or "line_no" in df.columns:
            return df
        # Joins need a row number as a salt to spread heavily duplicated rows across tasks.
        return df.withColumn("line_no", col("_metadata.row_index") + 1)

    def _read_delivered(self, name: str) -> DataFrame:
        files = self.inputs.files
        if name == "registry_harvest":
            return read_authority_xml(
                self.spark, files[name], self.inputs.max_harvest_files
            )
        if name == "registry_responses":
            lines = read_lookup_lines(self.spark, files[name])
            if n_rejected := lines.dropna(subset="rejected_line").count():
                log.warning(
                    "%d lines of saved lookups are unusable and were skipped",
                    n_rejected,
                )
            return lines.filter(col("rejected_line").isNull()).drop("rejected_line")
        df = self._deliveries[name].read()
        if "source_ids" in COLUMNS[name]:
            return df.withColumn(
                "source_ids", split("source_ids", re.escape(VALUE_SEPARATOR))
            )
        return df

    @cached_property
    def _deliveries(self) -> dict[str, DelimitedFileSet]:
        files = self.inputs.files
        options = self.inputs.read
        file_sets = {
            name: inspector(self.spark, files[name], options=options)
            for name, inspector in INSPECTORS.items()
            if files.get(name)
        }
        if files.get("agency"):
            file_sets |= readers.inspect_agency_sets(
                self.spark, files["agency"], options
            )
        return file_sets
