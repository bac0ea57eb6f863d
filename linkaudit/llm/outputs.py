"""Helpers for output files that tasks write directly to a folder shared by all executors.

Each task attempt writes uniquely named files and returns the names in its rows. Spark keeps the
rows of only one attempt, so files from failed or duplicate attempts are never referenced.
"""

import uuid

from pyspark import TaskContext
from pyspark.sql import SparkSession

from linkaudit.errors import InputError
from linkaudit.filesystem import Location


def require_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the output location for `path`, raising `InputError` if it is not empty."""
    folder = Location(spark, path)
    if folder.children():
        raise InputError(f"the output folder is not empty: {path}")
    return folder


def unique_part_name() -> str:
    """Return a unique part file name, without an extension, that sorts by partition ID."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}"
