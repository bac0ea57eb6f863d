"""Extract terms from local records (`$$a Title $$n (3 : ...`) and flattened registry records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    rtrim,
    split,
)

from linkaudit.functions.text import WHITE_SPACE, ColumnOrName, first_match

VALUE_SEPARATOR = "|"

# Patterns that extract each term type from a local record.
PERSON_SUBFIELD = r"\$\${code} ([^$]+)"
MEETING_TERMS = {
    "title": r"\$\$a ([^$]+)",
    "place": r"\$\$c ([^$^)]+)",
    "number": r"\$\$n \(?([0-9]+)",
    "year": r"\$\$d \(?([0-9]+)",
}
CORPORATE_NAME = r"\$\$a ([^$]+)\$\$b ([^$]+)$"

# Registry fields for each term type.
REGISTRY_TERMS = {
    "title": ("f110a", "f110b", "f111a", "f411a"),
    "name": ("f110a", "f110b"),
    "place": ("f111c", "f411c"),
    "number": ("f111n", "f411n"),
    "year": ("f111d", "f411d"),
}


def person_subfield(subfields: ColumnOrName, code: str) -> Column:
    """Extract the first value for a subfield code, trimming trailing commas and whitespace."""
    value = first_match(subfields, PERSON_SUBFIELD.format(code=code), group=1)
    return rtrim(value, lit("," + WHITE_SPACE))


def meeting_subfields(subfields: ColumnOrName, term_type: str) -> Column:
    """Extract all titles, places, numbers or years of a meeting, in order of appearance."""
    return regexp_extract_all(subfields, lit(MEETING_TERMS[term_type]), 1)


def corporate_subfields(subfields: ColumnOrName) -> Column:
    """Extract a corporate name and subdivision; empty unless a single subdivision comes last."""
    pattern = lit(CORPORATE_NAME)
    return concat(*(regexp_extract_all(subfields, pattern, group) for group in (1, 2)))


def flatten_field_values(fields: Sequence[ColumnOrName]) -> Column:
    """Flatten multi-valued fields into one array, skipping null fields and empty values."""
    concatenated = concat_ws(VALUE_SEPARATOR, *fields)
    return array_remove(split(concatenated, "\\" + VALUE_SEPARATOR), "")


def registry_terms(term_type: str) -> Column:
    """Return all titles, names, places, numbers or years of a flattened registry record."""
    return flatten_field_values(REGISTRY_TERMS[term_type])
