"""Classify stored registry lookup responses by their HTTP `status` and JSON `body`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from linkaudit.functions.text import ColumnOrName

HTTP_OK = 200
# MARC field that appears in work records but not in author records.
AUTHOR_TITLE_TAG = "240"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lookup_failed() -> Column:
    """Check whether the status is non-200 or null (for example, after a timeout)."""
    return ~col("status").eqNullSafe(HTTP_OK)


def lookup_finding() -> Column:
    """Return `error_lookup`, `author_title_target`, or null if the response has no finding."""
    is_author_title = response_has_tag("body")
    return when(lookup_failed(), "error_lookup").when(
        is_author_title, "author_title_target"
    )


def classify_response() -> Column:
    """Classify a response as `failed`, `unreadable`, `author_title` or `other`."""
    return (
        when(lookup_failed(), "failed")
        .when(~is_one_json_value("body"), "unreadable")
        .when(response_has_tag("body"), "author_title")
        .otherwise("other")
    )


def is_one_json_value(text: ColumnOrName) -> Column:
    """Check that `text` is exactly one valid JSON value, allowing duplicate keys; never null."""
    # The parsers ignore trailing content after the first value. To detect it, wrap the text in an
    # array with its hash as a sentinel, which must be the only element after the value.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    values = from_json(wrapped_json, "array<string>", STRICT_JSON)
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def response_has_tag(body: ColumnOrName, tag: str = AUTHOR_TITLE_TAG) -> Column:
    """Check whether `body` is valid JSON with a datafield tagged `tag` (as a number or string)."""
    fields = try_variant_get(
        try_parse_json(body), "$.record.datafield", "array<variant>"
    )
    variant_has_tag = exists(
        fields, lambda f: try_variant_get(f, "$.tag", "string").eqNullSafe(tag)
    )
    # Variants do not support duplicate keys, so fall back to `from_json`, which keeps the last one.
    raw_fields = from_json(body, "record struct<datafield: array<string>>")["record"][
        "datafield"
    ]
    fallback_has_tag = exists(
        raw_fields, lambda field: from_json(field, "tag string")["tag"] == tag
    )
    return coalesce(variant_has_tag, fallback_has_tag, lit(False)) & is_one_json_value(
        body
    )
