"""Path and size utilities for any file system Spark supports: local, HDFS or object storage.

PySpark has no Python API for these operations, so this is the only module that calls into the JVM.
"""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkaudit.errors import InputError

_HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, using Spark's existing file listing."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which Spark uses to pick a join strategy."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_parquet_scan(df: DataFrame) -> bool:
    """Check whether `df` is a Parquet scan with no transformations applied."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob(self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The URI as reported in a scan's `_metadata.file_path`."""
        return Location(self.spark, self.qualified)._path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list["Location"]:
        """Return directory entries sorted by name, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        paths = sorted(
            status.getPath().toString() for status in self._fs.listStatus(self._path)
        )
        return [Location(self.spark, path) for path in paths]

    def data_files(self, recursive: bool = False) -> list["Location"]:
        """List a directory's non-hidden files sorted by name, or just this path if it is a file."""
        if not self.exists():
            raise InputError(f"no such input: {self.path}")
        if self.is_folder():
            visible = (
                c for c in self.children() if not c.name.startswith(_HIDDEN_PREFIXES)
            )
            if recursive:
                return [
                    file for child in visible for file in child.data_files(recursive)
                ]
            return [child for child in visible if not child.is_folder()]
        if self.name.startswith(_HIDDEN_PREFIXES):
            raise InputError(
                f"Spark skips files whose name starts with _ or a dot: {self.path}"
            )
        return [self]

    def first_line(self, encoding: str) -> str:
        """Read the first non-empty line, decompressing if needed. Return '' if there is none."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(stream, encoding)
            lines = iter(self._java("java.io.BufferedReader")(reader).readLine, None)
            return next(
                filter(None, (line.removeprefix("\N{BOM}") for line in lines)), ""
            )
        finally:
            stream.close()

    def create(self) -> bool:
        """Create an empty file and its parent directories. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def write_line(self, line: str) -> None:
        """Write a single UTF-8 line to a new file."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(f"{line}\n".encode()))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, destination: "Location") -> None:
        """Move output written by this run to its final path, which must not already exist."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def delete(self) -> None:
        """Delete the path recursively. Use only for temporary data created by this run."""
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete the path on application exit. Use only for temporary data created by this run."""
        self._fs.deleteOnExit(self._path)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._configuration)

    @property
    def _configuration(self):
        return self.spark._jsc.hadoopConfiguration()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
