"""Similarity measures for terms and for the short term lists within a record pair."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    arrays_overlap,
    call_function,
    coalesce,
    exists,
    levenshtein,
    lit,
    regexp_extract,
    rint,
    substring_index,
    transform,
    try_divide,
    when,
)

from linkaudit.functions.text import ColumnOrName, as_column, strip

# Maximum edits per character of the source term for two terms to match.
DISTANCE_LIMIT = 0.15


def edits(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Return the Levenshtein distance in code points; null if either term is null or empty."""
    source = as_column(source)
    target = as_column(target)
    distance = when(source == target, 0).otherwise(levenshtein(source, target))
    return when((source != "") & (target != ""), distance)


def edit_ratio(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Return edit distance divided by source length. The ratio is asymmetric and can exceed 1."""
    return try_divide(edits(source, target), F.length(source))


def max_allowed_edits(length: Column, max_ratio: float) -> Column:
    """Return the largest edit count with `edits / length <= max_ratio`; null if `length` is 0."""
    # The floating-point product can fall just below an integer, so round it and check the ratio.
    rounded_edits = rint(length * max_ratio).cast("int")
    return rounded_edits - (try_divide(rounded_edits, length) > max_ratio).cast("int")


def bounded_levenshtein(
    source: ColumnOrName, target: ColumnOrName, max_edits: ColumnOrName
) -> Column:
    """Return the Levenshtein distance, exiting early with -1 if it exceeds `max_edits`."""
    return call_function("levenshtein", *map(as_column, (source, target, max_edits)))


def strip_qualifiers(terms: ColumnOrName) -> Column:
    """Truncate each term at its first comma to remove qualifiers such as the country."""
    return transform(terms, lambda term: strip(substring_index(term, ",", 1)))


def min_edit_ratio(sources: ColumnOrName, targets: ColumnOrName) -> Column:
    """Return the minimum pairwise edit ratio, ignoring qualifiers; null if there are no pairs."""

    def get_min_ratio(source: Column) -> Column:
        distances = transform(
            strip_qualifiers(targets), lambda term: levenshtein(source, term)
        )
        return try_divide(array_min(distances), F.length(source))

    source_terms = array_remove(strip_qualifiers(sources), "")
    has_exact_match = arrays_overlap(source_terms, strip_qualifiers(targets))
    return when(has_exact_match, 0.0).otherwise(
        array_min(transform(source_terms, get_min_ratio))
    )


def terms_overlap(
    sources: ColumnOrName, targets: ColumnOrName, max_ratio: float
) -> Column:
    """Check whether `min_edit_ratio` is at most `max_ratio` without computing every distance."""

    def has_close_target(source: Column) -> Column:
        max_edits = max_allowed_edits(F.length(source), max_ratio)
        has_match = exists(
            strip_qualifiers(targets),
            lambda t: bounded_levenshtein(source, t, max_edits) >= 0,
        )
        return (source != "") & has_match

    return coalesce(exists(strip_qualifiers(sources), has_close_target), lit(False))


def numbers_overlap(sources: ColumnOrName, targets: ColumnOrName) -> Column:
    """Check whether two arrays share an integer. `03` equals `3`; `IV` and `3e` are ignored."""
    return coalesce(
        arrays_overlap(_extract_integers(sources), _extract_integers(targets)),
        lit(False),
    )


def _extract_integers(terms: ColumnOrName) -> Column:
    # Keep the values as strings without leading zeros to avoid integer overflow.
    digits = transform(
        terms, lambda term: regexp_extract(strip(term), r"\A0*([0-9]+)\z", 1)
    )
    return array_remove(digits, "")
