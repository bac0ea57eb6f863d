"""Normalize harvested records to a plain form: the XML subset that Spark parses correctly.

Spark's parser accepts some malformed documents, rejects some well-formed ones, and drops text next
to comments and child elements. Nearly all records are unaffected and stay in the JVM. The rest
go through a strict parser, which rewrites them in plain form or flags them as malformed.
"""

from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

_CARRIAGE_RETURN_ESCAPE = {"\r": "&#13;"}
_TEXT = r"[^<\x{FFFE}\x{FFFF}]*+"
_VALUE = r"""=(?:"[^"<>]*+"|'[^'<>]*+')"""
_ATTRIBUTE = rf"\s++(?:xmlns:)?\w++{_VALUE}"
_DECLARATION = r"""<\?xml version=["']1\.0["'](?: encoding=["'](?i:utf-8)["'])? ?\?>"""


def _element_pattern(name: str, content: str) -> str:
    return rf"<{name}(?:{_ATTRIBUTE})*+\s*+(?:/>|>{content}</{name}>)"


def _any_of_pattern(*elements: str) -> str:
    return rf"(?:{'|'.join(elements)}|\s++)*+"


def _marc_record_pattern(group: str) -> str:
    """Build a regex for a record whose elements all use no prefix or the one its root declares."""
    prefix, name = rf"\k<{group}>", f"{group}Name"
    declared_prefix = (
        rf"""(?<{name}>\w++):(?=record(?:{_ATTRIBUTE})*?\s++xmlns:\k<{name}>=.[^"'])"""
    )
    fields = _any_of_pattern(
        _element_pattern(
            f"{prefix}datafield",
            _any_of_pattern(_element_pattern(f"{prefix}subfield", _TEXT)),
        ),
        _element_pattern(f"{prefix}(?:controlfield|leader)", _TEXT),
    )
    return rf"(?=<(?<{group}>(?:{declared_prefix})?))" + _element_pattern(
        f"{prefix}record", fields
    )


_HEADER = _element_pattern("header", _any_of_pattern(_element_pattern(r"\w++", _TEXT)))
_METADATA = _element_pattern("metadata", rf"\s*+{_marc_record_pattern('inner')}\s*+")
_ENVELOPE = _element_pattern("record", rf"\s*+{_HEADER}\s*+(?:{_METADATA}\s*+)?+")
_PLAIN_XML_PATTERN = rf"\A(?:{_DECLARATION})?+\s*+(?:{_ENVELOPE}|{_marc_record_pattern('bare')})[ \t\r\n]*+\z"


def is_plain(xml: Column) -> Column:
    return xml.rlike(_PLAIN_XML_PATTERN)


def normalize_xml(xml: Column) -> Column:
    """Rewrite a record in plain form, or return null if it is not well-formed."""
    return arrow_udf(_normalize_batch, StringType())(xml)


def _normalize_batch(records: pa.Array) -> pa.Array:
    return pa.array(
        [_normalize_record(xml) if xml else None for xml in records.to_pylist()],
        pa.string(),
    )


def _normalize_record(xml: str) -> str | None:
    try:
        root = ElementTree.fromstring(xml)
    except (ElementTree.ParseError, ValueError):
        return None
    record = next(root.iterfind("{*}metadata/{*}record"), root)
    header = _serialize_children(root, "header", "status", ("identifier",))
    fields = _serialize_children(record, "datafield", "tag", ("subfield", "code"))
    return f"<record>{header}{_serialize_children(record, 'controlfield', 'tag')}{fields}</record>"


def _serialize_children(
    parent: ElementTree.Element, name: str, attribute: str = "", nested_spec: tuple = ()
) -> str:
    """Serialize `name` children with one attribute and their `nested_spec` elements or all text."""
    fragments = []
    for child in parent.iterfind(f"{{*}}{name}"):
        value = child.get(attribute)
        attribute_xml = "" if value is None else f" {attribute}={quoteattr(value)}"
        content = (
            _serialize_children(child, *nested_spec)
            if nested_spec
            else escape("".join(child.itertext()), _CARRIAGE_RETURN_ESCAPE)
        )
        fragments.append(f"<{name}{attribute_xml}>{content}</{name}>")
    return "".join(fragments)
