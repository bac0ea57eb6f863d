"""Helpers for normalizing and processing document text as UTF-8 bytes."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, to_json

from linkaudit.batches import get_columns_ddl, map_rows
from linkaudit.operators.skew import repartition_if_small

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def normalize_ascii(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII with spaces, preserving byte offsets."""
    return text.translate(_NORMALIZATION_TABLE)


def null_to_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return null_to_empty(col_name).cast("binary")


def group_key(*col_names: str) -> Column:
    """Build a null-safe string key that is unique to each combination of column values."""
    return to_json(array(*(col(name).cast("string") for name in col_names)))


def prepare_text_rows(documents: DataFrame, *kept: str) -> DataFrame:
    """Select `doc_id`, `kept` and binary `text`, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        documents.select("doc_id", *kept, utf8("text").alias("text")), "doc_id"
    )


def map_texts(
    documents: DataFrame,
    func: Callable[[bytes], Sequence],
    result_schema: str,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each text and return `doc_id`, `kept` and the `result_schema` columns."""
    return map_rows(
        prepare_text_rows(documents, *kept),
        lambda rows: ((*row[:-1], *func(row[-1])) for row in rows),
        f"{get_columns_ddl(documents, 'doc_id', *kept)}, {result_schema}",
    )
