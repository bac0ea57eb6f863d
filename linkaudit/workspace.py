"""Cluster utilities for tables in the shared checkpoint directory and concurrent actions."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linkaudit.errors import InputError
from linkaudit.filesystem import Location, escape_glob
from linkaudit.functions.text import literal_column
from linkaudit.session import is_local

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8

# Parquet options for multi-megabyte rows. Writers and readers buffer a whole row group, and by
# default its size is first checked after 100 rows. Statistics would keep two values per row group
# in memory until the file is closed.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkaudit-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/linkaudit-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `make_temp_path` and delete it when the context exits."""
    path = make_temp_path(spark, label)
    try:
        yield path
    finally:
        Location(spark, path).delete()


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write a new Parquet table and read it back, preserving column order."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return (
        stored_df.select(*map(literal_column, df.columns))
        if partition_by
        else stored_df
    )


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Compute `df` once for multiple consumers and truncate its lineage.

    Writing to a new table in the shared directory survives executor loss and preserves column
    pruning and size statistics. The table is deleted when the application exits.
    """
    path = make_temp_path(df.sparkSession, label)
    stored_df = save_parquet(df, path, partition_by, **options)
    Location(df.sparkSession, path).delete_on_exit()
    return stored_df


class ScratchStorage:
    """Stores an iterative algorithm's intermediate tables, deleting each once it is replaced."""

    def __init__(self, label: str):
        self._label = label
        self._current: Location | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Store `df`, then delete the previous table."""
        path = make_temp_path(df.sparkSession, self._label)
        stored_df = save_parquet(df, path)
        if self._current:
            self._current.delete()
        self._current = Location(df.sparkSession, path)
        self._current.delete_on_exit()
        return stored_df


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the PYTHONPATH of a local session's workers.

    On a cluster, the package must be installed on the executors or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parent.parent)
    if is_local(spark) and import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` until the context exits; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave executors idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
