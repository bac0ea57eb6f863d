"""Text cleaning helpers for identifiers, headings and record fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    get,
    lit,
    nullif,
    regexp_extract_all,
    translate,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters removed from headings before comparison: digits and date punctuation.
HEADING_NOISE = "0123456789,-.?()"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def literal_column(name: str) -> Column:
    """Reference a column by exact name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check that `text` is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first regex match, or null if there is none so that it never matches in a join."""
    # `regexp_substr` would evaluate the regex twice in filters and conditional expressions.
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def normalize_heading(heading: ColumnOrName) -> Column:
    """Remove dates and their punctuation, preserving case, accents and internal whitespace."""
    return strip(translate(heading, HEADING_NOISE, ""))


def labels_where(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true, in argument order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
