"""Read tables as file streams and run a job's streaming queries from their checkpoints."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from linkaudit.session import is_local
from linkaudit.sinks.appended_table import AppendedTable
from linkaudit.sources.catalog import InputCatalog
from linkaudit.sources.schemas import COLUMNS, get_table_schema
from linkaudit.streaming.downloads import Downloads

# By default, Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Late data is always accepted, so no watermark ever evicts state and it must be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for file streams.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; the rest wait for the next one.
        poll_seconds: Keep running and poll for files at this interval. By default the job stops
            after processing all available files, and the next run resumes from there.
        paused: Skip ingestion and only return the stored table, which another process may be
            updating.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None
    paused: bool = False


class StreamRunner:
    """Manages a job's ordered streaming queries; later ones may read the output of earlier ones.

    All checkpoints and tables are stored under the job's `folder`.
    """

    def __init__(self, tables: InputCatalog, folder: str, pace: Pace):
        self.tables = tables
        self.spark = tables.spark
        self.folder = folder
        self._pace = pace
        self._writers: list[DataStreamWriter] = []

    def arriving(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        if self.tables.is_delivered(table_name):
            return self.following(self.downloaded(table_name)).select(
                *COLUMNS[table_name]
            )
        location = self.tables.locate(table_name)
        path = location.pattern
        if not location.is_folder():
            # The file source requires a directory or a glob, so pass a single file as a glob.
            folder, slash, file_name = path.rpartition("/")
            path = f"{folder}{slash}{{{file_name}}}"
        return self._paced_reader().schema(get_table_schema(table_name)).parquet(path)

    def arrived(self, table_name: str) -> DataFrame:
        """Batch-read the Parquet files received so far; there may be none yet."""
        paths = (
            []
            if self.tables.is_delivered(table_name)
            else [self.tables.locate(table_name).pattern]
        )
        return self.spark.read.schema(get_table_schema(table_name)).parquet(*paths)

    def downloaded(self, table_name: str) -> AppendedTable:
        """Register the query that ingests a table's TSV downloads and return its output table."""
        downloads = Downloads(self.tables, table_name, f"{self.folder}/{table_name}")
        reader = self._paced_reader().option("recursiveFileLookup", True)
        paths_df = reader.load(
            downloads.source.pattern, "binaryFile", _BINARY_FILE_SCHEMA
        ).select("path")
        self.add(
            paths_df.writeStream.foreachBatch(downloads.load),
            f"{table_name}/checkpoint",
        )
        return downloads.rows

    def following(self, table: AppendedTable) -> DataFrame:
        """Stream the rows that an upstream query appends to `table`."""
        reader = self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
        )
        return reader.schema(table.schema).parquet(table.rows.pattern)

    def appending(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str
    ) -> AppendedTable:
        """Register a query that applies `transform` to each micro-batch and appends the result."""
        empty_df = self.spark.read.schema(df.schema).parquet()
        table = AppendedTable(self.spark, folder, transform(empty_df).schema)
        self.add(
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: table.append(transform(batch_df), batch_id)
            )
        )
        return table

    def add(self, writer: DataStreamWriter, checkpoint: str = "checkpoint") -> None:
        self._writers.append(
            writer.option("checkpointLocation", f"{self.folder}/{checkpoint}")
        )

    def run(self) -> None:
        """Run the queries sequentially, or concurrently when polling, and propagate any failure."""
        if self._pace.paused:
            return
        settings = dict(_ROCKSDB_STATE_STORE_CONF)
        if is_local(self.spark):
            # Stateful partitions are never coalesced, and 200 are too many for one machine.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        poll_seconds = self._pace.poll_seconds
        with _temporary_conf_defaults(self.spark, settings):
            if poll_seconds is None:
                for writer in self._writers:
                    _run_until_any_terminates([writer.trigger(availableNow=True)])
            else:
                polling_writers = [
                    w.trigger(processingTime=f"{poll_seconds} seconds")
                    for w in self._writers
                ]
                _run_until_any_terminates(polling_writers)

    def _paced_reader(self) -> DataStreamReader:
        max_files = self._pace.files_per_batch
        return self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=max_files
        )


def _run_until_any_terminates(writers: list[DataStreamWriter]) -> None:
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            continue


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
