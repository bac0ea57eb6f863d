"""Null-safe predicates over matcher report columns. They never evaluate to null."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from linkaudit.functions.text import has_text

# Values that the matcher writes in its reports.
AUTO = "auto"
MANUAL = "manuel"
NO_CANDIDATES = "0"
REGISTRY = "registry"
# Placeholder target (quotes included) that a review assigns to records kept in the local file.
PLACEHOLDER_TARGET = '"local-auth-file"'

STATES = ("auto_match", "auto_no_match", "non_auto")


def is_auto() -> Column:
    return col("decision").eqNullSafe(AUTO)


def is_manual() -> Column:
    return col("decision").eqNullSafe(MANUAL)


def is_non_match() -> Column:
    """Check whether the candidate count is the string `0`. Null and `00` count as matches."""
    return col("n_candidates").eqNullSafe(NO_CANDIDATES)


def is_auto_match() -> Column:
    return is_auto() & ~is_non_match()


def decision_state() -> Column:
    """Classify the row as one of `STATES`. A null decision maps to `non_auto`."""
    return (
        when(~is_auto(), "non_auto")
        .when(is_non_match(), "auto_no_match")
        .otherwise("auto_match")
    )


def in_validation_scope(
    decisions: Sequence[str] = (AUTO,), repository: str = REGISTRY
) -> Column:
    """Match the rows to validate: those with one of `decisions` and a target in `repository`."""
    decision_in_scope = reduce(
        operator.or_, map(col("decision").eqNullSafe, decisions), lit(False)
    )
    return decision_in_scope & col("target_repo").eqNullSafe(repository)


def headings_present() -> Column:
    """Check whether the link has both headings, a precondition for every validation rule."""
    return has_text("source_heading") & has_text("target_heading")
