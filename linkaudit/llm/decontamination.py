"""Benchmark decontamination: find passages from test items in a training corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
)

from linkaudit.llm.positional_index import indexed_documents, search_index

WINDOW = 10

_ROW_KEY_COLUMNS = ["segment", "ordinal"]


def find_passages(
    index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return each matching passage: `doc_id`, `item_id`, and word offsets `start` and `stop`.

    `index` comes from `build_index`. See `search_index` for the matching rules.
    """
    passages = search_index(index, items, window, slop).join(
        indexed_documents(index), _ROW_KEY_COLUMNS
    )
    return passages.select("doc_id", "item_id", "start", "stop")


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0, **options
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each indexed row.

    A word is a hit if it is part of a match for `window` consecutive words of an item (`item_id`,
    `text`), or for an entire shorter item. `item_ids` lists the matched ids as sorted strings.

    Null and empty texts have no words, in both documents and items. Items that share an id count
    as one, and a null item id becomes the empty string. Each row is evaluated independently of its
    id. With no items all documents are clean, and with no documents the result is empty.
    """
    matches = search_index(index, items, window, slop, **options)
    preceding_rows = (
        Window.partitionBy(_ROW_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("stop").over(preceding_rows))
    hits = (
        matches.withColumn("n_new", greatest(col("stop") - uncovered_start, lit(0)))
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(
            F.sum("n_new").alias("n_hit"),
            array_sort(collect_set("item_id")).alias("items"),
        )
    )
    documents = indexed_documents(index).join(hits, _ROW_KEY_COLUMNS, "left")
    return documents.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array().cast("array<string>")).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )
