"""Helpers for publishing job output and logging run summaries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkaudit.sinks.editions import new_edition
from linkaudit.sinks.tables import write_review_tables
from linkaudit.workspace import make_temp_path

log = logging.getLogger("linkaudit")

_MAX_LOGGED_ROWS = 50


def job_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `<output>/<name>`, or a new temp path in the shared folder if `output` is unset."""
    return (
        f"{str(output).rstrip('/')}/{name}" if output else make_temp_path(spark, name)
    )


@contextmanager
def publishing(spark: SparkSession, output: str | None, name: str) -> Iterator[str]:
    """Yield this run's output folder (edition), which replaces the previous one on success."""
    with new_edition(spark, job_folder(spark, output, name)) as edition:
        yield edition
    log.info("%s written to %s", name, edition)


def report_summary(
    summary: DataFrame, edition: str, file_format: str = "csv"
) -> DataFrame:
    """Write all of a run's counts and rates to `summary` and log the first rows."""
    saved = write_review_tables(summary, f"{edition}/summary", file_format)
    if log.isEnabledFor(logging.INFO):
        for row in saved.take(_MAX_LOGGED_ROWS):
            log.info(
                ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            )
    return saved
