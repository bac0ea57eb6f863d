"""Extract, clean and validate identifiers from the different source systems."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_like,
    regexp_replace,
    substring_index,
)

from linkaudit.functions.text import ColumnOrName, first_match, strip

# Identifier formats.
INSTANCE_NAME = r"(?U)\w+-\w+"
PARTNER_KEY = r"[0-9]+"
SOURCE_ID = r"[0-9]{18}"
TARGET_ID = r"[0-9]{8}[0-9X]"

# Copy-paste artifacts in ids: the Unicode general, supplemental and CJK punctuation blocks.
PASTED_PUNCTUATION = r"[\x{2000}-\x{206F}\x{2E00}-\x{2E7F}\x{3000}-\x{303F}]"


def file_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def extract_instance_name(path: ColumnOrName = "report_file") -> Column:
    """Extract a report's matching batch name: the first `word-word` in its file name."""
    return first_match(file_name(path), INSTANCE_NAME)


def partner_key(primary: ColumnOrName, fallback: ColumnOrName | None = None) -> Column:
    """Extract a partner id's digits with leading zeros. Use `fallback` only for a null primary."""
    return first_match(
        primary if fallback is None else coalesce(primary, fallback), PARTNER_KEY
    )


def extract_local_id(text: ColumnOrName) -> Column:
    """Extract the local id from a longer key."""
    return first_match(text, SOURCE_ID)


def clean_id(text: ColumnOrName) -> Column:
    """Remove copy-paste artifacts from an id. Return an empty string if nothing remains."""
    return strip(regexp_replace(text, PASTED_PUNCTUATION, ""))


def join_key(*ids: ColumnOrName) -> Column:
    """Build a null-safe composite join key. Two keys are equal if and only if all their ids are."""
    parts = (concat(octet_length(id_col), lit(":"), id_col) for id_col in ids)
    return concat(*(coalesce(part, lit("-")) for part in parts))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`; false for null input."""
    return coalesce(regexp_like(text, lit(rf"\A{pattern}\z")), lit(False))
