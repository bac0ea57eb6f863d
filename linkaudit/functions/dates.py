"""Expressions for partial life dates (`1533-1614`, `19..-....`, `?-1948`) and UTC date parts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    regexp_extract,
    unix_seconds,
)

from linkaudit.functions.text import ColumnOrName, as_column, first_match

# Life dates in cataloguing notation. The capture groups are the birth and death years.
LIFE_DATES = r"(?:ca\.|fl\.)?([0-9.]{4}|\?)-?([0-9.]{4}|\?)?"

# Matches two concatenated four-character years that have different digits at the same position.
_DIFFERENT_DIGITS = r"\A(?=.{8}\z).{0,3}([0-9]).{3}(?!\1)[0-9]"

_SECONDS_PER_DAY = 86_400


def life_dates(*texts: ColumnOrName) -> Column:
    """Extract the first life dates verbatim, searching `texts` in order; null if none match."""
    return coalesce(*(first_match(text, LIFE_DATES) for text in texts))


def birth_year(dates: ColumnOrName) -> Column:
    return regexp_extract(dates, LIFE_DATES, 1)


def death_year(dates: ColumnOrName) -> Column:
    """Extract the death year, or an empty string if only a birth year is given."""
    return regexp_extract(dates, LIFE_DATES, 2)


def date_conflict(year: ColumnOrName, other_year: ColumnOrName) -> Column:
    """Check whether two partial years conflict. Dots, `?` and empty years act as wildcards."""
    return concat(year, other_year).rlike(_DIFFERENT_DIGITS)


def life_dates_conflict() -> Column:
    """Check whether the source and target years conflict; null unless both have dates."""
    return date_conflict("source_birth", "target_birth") | date_conflict(
        "source_death", "target_death"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(as_column(timestamp)) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as `YYYY-MM`."""
    return date_format(utc_date(timestamp), "yyyy-MM")
