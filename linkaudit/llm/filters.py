"""Document filters: each applies an operator and returns the rows that pass, with all columns.

Rows are identified by their position in their Parquet file, so rows with null or duplicate ids are
evaluated on their own content and no text is shuffled. Input not read directly from Parquet is
materialized first. Other columns pass through regardless of name, and empty input stays empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from linkaudit.llm.decontamination import measure_contamination
from linkaudit.llm.positional_index import build_index
from linkaudit.llm.quality import evaluate_quality
from linkaudit.llm.row_removal import addressable, row_address, drop_rows_by_address
from linkaudit.llm.simhash import group_near_duplicates
from linkaudit.workspace import scratch_folder


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Drop documents that fail `evaluate_quality`. Null and empty texts fail as too short."""
    scan = addressable(documents)
    quality = evaluate_quality(
        _select_with_doc_id(scan, row_address(scan), "lang", "source"), **options
    )
    return drop_rows_by_address(scan, quality.filter(~col("kept")).select("doc_id.*"))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep only the document with the smallest id in each `group_near_duplicates` group.

    Null ids sort last and ties are broken by row address, so one copy of a duplicated row is kept.
    Null and empty texts all belong to one group.
    """
    scan = addressable(documents)
    doc_id = col("doc_id")
    key = struct(
        doc_id.isNull().alias("no_id"), doc_id, row_address(scan).alias("address")
    )
    groups = group_near_duplicates(_select_with_doc_id(scan, key), **options)
    duplicates = groups.filter(doc_id != col("component_id"))
    return drop_rows_by_address(scan, duplicates.select("doc_id.address.*"))


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by `measure_contamination`. Null and empty texts are kept.

    The index is about as large as the texts, so it is deleted once the results are materialized.
    """
    scan = addressable(documents)
    with scratch_folder(scan.sparkSession, "postings") as folder:
        index = build_index(_select_with_doc_id(scan, row_address(scan)), folder)
        contamination = measure_contamination(index, items, **options)
        return drop_rows_by_address(
            scan, contamination.filter("contaminated").select("doc_id.*")
        )


def _select_with_doc_id(scan: DataFrame, key: Column, *extra_columns: str) -> DataFrame:
    return scan.select(key.alias("doc_id"), "text", *extra_columns)
