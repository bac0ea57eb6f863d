"""A persistent table with one row per key that supports batch upserts."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkaudit.filesystem import Location
from linkaudit.sinks.editions import latest_edition, new_edition

_MANIFEST = "_MANIFEST.json"
_MAX_RETAINED_LABELS = 10_000


class MergedTable:
    """A merge-on-read table on plain Parquet whose upsert cost scales with batch size.

    `combine` reduces rows to one per key. It must be commutative, associative and idempotent,
    like `max` or `max_by`, so that late and replayed batches are safe.

    Each batch creates an edition whose manifest lists the table's active parts. The newest parts
    are compacted into one when `fold_every` of them are of similar size. A large part is rewritten
    only once the later ones reach a comparable total size, so each row is rewritten a logarithmic
    number of times. Supports a single writer and any number of concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 8,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.schema = schema
        self.combine = combine
        self.fold_every = fold_every
        self._last_written: str | None = None

    def merge(self, batch_df: DataFrame, label: str | None = None) -> None:
        """Upsert `batch_df` atomically, recording `label` for `has_merged`."""
        sizes, labels = self._manifest()
        with new_edition(
            self.spark, self.folder.path, after=self._last_written
        ) as path:
            edition = Location(self.spark, path)
            sizes |= self._write(batch_df, f"{edition.name}/changes")
            if len(to_compact := _select_parts_to_compact(sizes)) >= self.fold_every:
                compacted = self._write(self._scan(to_compact), f"{edition.name}/rows")
                sizes = {
                    part: size for part, size in sizes.items() if part not in to_compact
                } | compacted
            labels = [*labels, *filter(None, [label])][-_MAX_RETAINED_LABELS:]
            (edition / _MANIFEST).write_line(
                json.dumps({"parts": sizes, "labels": labels})
            )
        self._last_written = path

    def has_merged(self, label: str) -> bool:
        """Return whether one of the last 10,000 labelled batches had this label."""
        return label in self._manifest()[1]

    def read(self) -> DataFrame:
        """Read the table as of its last committed merge."""
        parts, _ = self._manifest()
        return self.combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def _manifest(self) -> tuple[dict[str, int], list[str]]:
        """Return the sizes of the active parts, oldest first, and the merged batch labels."""
        edition_path = self._last_written or latest_edition(
            self.spark, self.folder.path
        )
        if not edition_path:
            return {}, []
        manifest = json.loads(
            (Location(self.spark, edition_path) / _MANIFEST).first_line("UTF-8")
        )
        return manifest["parts"], manifest["labels"]

    def _write(self, df: DataFrame, part: str) -> dict[str, int]:
        self.combine(df).write.parquet((self.folder / part).path)
        return {part: (self.folder / part).size()}

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        paths = ((self.folder / part).pattern for part in parts)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _select_parts_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select parts newest first, stopping before one over twice the total size of newer parts."""
    parts, total_size = [], 0
    for part, size in reversed(sizes.items()):
        if parts and size > 2 * total_size:
            break
        parts.append(part)
        total_size += size
    return parts
