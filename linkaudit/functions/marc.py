"""Parse harvested MARCXML registry records and extract their fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    coalesce,
    flatten,
    from_xml,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

from linkaudit.functions.subfields import VALUE_SEPARATOR
from linkaudit.functions.text import ColumnOrName, as_column, non_empty, strip

# Columns of the flattened extract, each named `f` + MARC tag + subfield code.
PERSON_FIELDS = ("f100a", "f100b", "f100c", "f100d")
BODY_FIELDS = (
    "f110a",
    "f110b",
    "f110g",
    "f111a",
    "f111c",
    "f111d",
    "f111n",
    "f411a",
    "f411c",
    "f411d",
    "f411n",
)
RECORD_SETS = {"person": PERSON_FIELDS, "body": BODY_FIELDS}

ID_TAG = "001"
PERSON_TAG = "100"
NAME_TAGS = (PERSON_TAG, "110", "111")
ID_PREFIX = "(REG)"

_RECORD_FIELDS_DDL = (
    "controlfield: array<struct<_tag: string, _VALUE: string>>,"
    "datafield: array<struct<_tag: string, subfield: array<struct<_code: string, _VALUE: string>>>>"
)
_DOCUMENT_SCHEMA = (
    f"struct<{_RECORD_FIELDS_DDL}, header: struct<_status: string, identifier: string>,"
    f"metadata: struct<record: struct<{_RECORD_FIELDS_DDL}>>, malformed: string>"
)
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark's XML parser drops whitespace-only text, so a `/` sentinel is appended to every subfield
# before parsing and removed by `subfield_text`.
_SUBFIELD_END = r"</(?:\w++:)?subfield>"


def parse_document(plain_xml: ColumnOrName) -> Column:
    """Parse a record in plain XML form, with or without an envelope, ignoring namespaces."""
    return from_xml(
        regexp_replace(plain_xml, _SUBFIELD_END, "/$0"), _DOCUMENT_SCHEMA, _XML_OPTIONS
    )


def is_malformed(document: Column) -> Column:
    return document.isNull() | document["malformed"].isNotNull()


def get_fields(document: Column, element: str) -> Column:
    """Return the `controlfield` or `datafield` elements of a document's MARC record."""
    nested_record = document["metadata"]["record"]
    return when(nested_record.isNotNull(), nested_record[element]).otherwise(
        document[element]
    )


def record_id(controlfields: Column, prefix: str = ID_PREFIX) -> Column:
    """Extract the registry id (possibly empty) from the first 001 field; null if there is none."""
    field = get(filter_by_tag(controlfields, ID_TAG), 0)
    text = replace(coalesce(field["_VALUE"], lit("")), lit(prefix))
    return when(field.isNotNull(), strip(text))


def deleted_id(document: Column) -> Column:
    """Extract the id (possibly empty) from a deletion notice; null for any other document."""
    header = document["header"]
    identifier = substring_index(coalesce(header["identifier"], lit("")), ":", -1)
    return when(header["_status"] == "deleted", strip(identifier))


def has_tag(fields: ColumnOrName, tag: str) -> Column:
    return array_contains(as_column(fields)["_tag"], tag)


def filter_by_tag(fields: ColumnOrName, tag: str) -> Column:
    """Return the fields with the given MARC tag, in document order."""
    return F.filter(fields, lambda field: field["_tag"] == tag)


def subfield_text(subfield: Column) -> Column:
    """Return the decoded, untrimmed text of a parsed subfield, or null if it is empty."""
    with_sentinel = subfield["_VALUE"]
    return when(with_sentinel != "/", left(with_sentinel, length(with_sentinel) - 1))


def person_fields(datafields: ColumnOrName) -> dict[str, Column]:
    """Extract the first name, numeration, profession and dates values of the first 100 field."""
    subfields = get(filter_by_tag(datafields, PERSON_TAG), 0)["subfield"]
    return {
        name: subfield_text(get(_filter_by_code(subfields, name[-1]), 0))
        for name in PERSON_FIELDS
    }


def main_name(datafields: ColumnOrName) -> Column:
    """Return the first `a` subfield of the first personal, corporate or meeting name field."""
    name_fields = F.filter(datafields, lambda field: field["_tag"].isin(*NAME_TAGS))
    return subfield_text(get(_filter_by_code(get(name_fields, 0)["subfield"], "a"), 0))


def body_fields(datafields: ColumnOrName) -> dict[str, Column]:
    """Extract corporate and meeting fields, concatenating each one's values in document order."""

    def concat_values(tag: str, code: str) -> Column:
        subfields = flatten(array_compact(filter_by_tag(datafields, tag)["subfield"]))
        texts = transform(_filter_by_code(subfields, code), subfield_text)
        return non_empty(
            when(has_tag(datafields, tag), array_join(texts, VALUE_SEPARATOR))
        )

    return {name: concat_values(name[1:-1], name[-1]) for name in BODY_FIELDS}


def _filter_by_code(subfields: Column, code: str) -> Column:
    return F.filter(subfields, lambda subfield: subfield["_code"] == code)
