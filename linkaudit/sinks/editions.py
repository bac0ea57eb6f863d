"""Versioned outputs with atomic commits.

Each run writes a new numbered version (an edition) to the output folder and commits it with a
completion marker. Readers use the latest committed edition. A rerun therefore replaces the output
atomically, an interrupted run has no effect, and no job has to delete or overwrite a file.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from linkaudit.filesystem import Location, escape_glob
from linkaudit.workspace import save_parquet

_EDITION = re.compile(r"edition-([0-9]+)")
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"


def _list_editions(spark: SparkSession, folder: str) -> dict[int, Location]:
    matches = (
        (_EDITION.fullmatch(c.name), c) for c in Location(spark, folder).children()
    )
    return {int(match[1]): child for match, child in matches if match}


def latest_edition(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed edition, or None if there is none."""
    editions = _list_editions(spark, folder)
    newest_first = (editions[version] for version in sorted(editions, reverse=True))
    return next(
        (f"{folder}/{e.name}" for e in newest_first if (e / _COMPLETE).exists()), None
    )


@contextmanager
def new_edition(
    spark: SparkSession, folder: str, after: str | None = None
) -> Iterator[str]:
    """Yield the path of a new edition and commit it if the block succeeds.

    Pass the writer's previous edition as `after`, if known, to avoid a directory listing.
    """
    existing = (
        map(int, _EDITION.findall(after)[-1:])
        if after
        else _list_editions(spark, folder)
    )
    versions = count(max(existing, default=0) + 1)
    candidates = (
        Location(spark, f"{folder}/edition-{version:06d}") for version in versions
    )
    edition = next(
        candidate for candidate in candidates if (candidate / _STARTED).create()
    )
    yield edition.path
    (edition / _COMPLETE).create()


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as a new edition of a Parquet table and return the saved DataFrame."""
    with new_edition(df.sparkSession, folder) as edition_path:
        return save_parquet(df, f"{edition_path}/rows")


def load_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the latest committed edition of a table, or return None if there is none."""
    edition_path = latest_edition(spark, folder)
    return (
        spark.read.parquet(escape_glob(f"{edition_path}/rows"))
        if edition_path
        else None
    )


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table if it has a committed edition; otherwise build and save it."""
    saved_df = load_table(spark, folder)
    return save_table(build(), folder) if saved_df is None else saved_df
