"""Determine which links are safe to load and apply them to the catalogue's citations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from linkaudit.functions.decisions import REGISTRY, is_auto_match
from linkaudit.functions.text import labels_where
from linkaudit.operators.reports import find_faults
from linkaudit.operators.skew import hot_keys, lookup_join


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest row per source, with `in_conflict` set if its rows differ in target."""
    target_struct = struct("target_id")
    per_source = (
        decisions.dropna(subset="source_id")
        .groupBy("source_id")
        .agg(
            max_by(struct(*decisions.columns), "seq").alias("last"),
            (F.min(target_struct) != F.max(target_struct)).alias("in_conflict"),
        )
    )
    return per_source.select("last.*", "in_conflict")


def add_objections(
    validated: DataFrame,
    reviews: DataFrame,
    deleted_ids: DataFrame,
    repository: str = REGISTRY,
) -> DataFrame:
    """Add `objections`, the reasons not to load a decision, to the validated latest decisions.

    `reviews` must already be split. They are aggregated to the min and max target per source,
    which shows whether they all confirm a link without joining to each individual review.
    """
    review_summary = reviews.groupBy("source_id").agg(
        bool_or(col("review_kind") == "no_match").alias("contested"),
        F.min("target_id").alias("lowest"),
        F.max("target_id").alias("highest"),
    )
    deleted_targets = deleted_ids.select("target_id", lit(True).alias("deleted"))
    target = col("target_id")
    is_confirmed = target.eqNullSafe(col("lowest")) & target.eqNullSafe(col("highest"))
    is_contradicted = col("lowest").isNotNull() & ~is_confirmed
    objections = labels_where(
        malformed=size("faults") > 0,
        conflict=col("in_conflict"),
        other_repository=target.isNotNull()
        & ~col("target_repo").eqNullSafe(repository),
        failed_validation=~col("verdict").startswith("ok_"),
        disputed=is_auto_match() & (col("contested") | is_contradicted),
        deleted_target=col("deleted"),
    )
    checked = lookup_join(find_faults(validated), deleted_targets, "target_id")
    return checked.join(review_summary, "source_id", "left").withColumn(
        "objections", objections
    )


def with_status(decided: DataFrame, undecided: DataFrame) -> DataFrame:
    """Return one row per decided or pending source, with its `status` and `objections`."""
    pending = undecided.select("source_id").dropna().distinct()
    status = (
        when(col("seq").isNull(), "pending")
        .when(size("objections") > 0, "held")
        .when(col("target_id").isNull(), "no_match")
        .otherwise("released")
    )
    return decided.join(pending, "source_id", "full").withColumns(
        {"status": status, "objections": _coalesce_to_empty_array(col("objections"))}
    )


def relink_records(bib_records: DataFrame, release: DataFrame) -> DataFrame:
    """Group the `source_ids` of each bibliographic record by release status.

    `bib_records` must have one row per `bib_id`. The join with the release excludes titles and
    salts frequently cited sources to spread them across tasks.
    """
    exploded_ids = posexplode(array_distinct(array_compact("source_ids")))
    citations = bib_records.select("bib_id", exploded_ids.alias("place", "source_id"))
    settled_sources = release.filter(col("status").isin("released", "no_match"))
    citations_with_status = lookup_join(
        citations,
        settled_sources.select("source_id", "status", "target_id"),
        "source_id",
        hot=hot_keys(citations, "source_id"),
    ).fillna({"status": "open"})
    sorted_citations = sort_array(
        collect_list(struct("place", "status", "source_id", "target_id"))
    )
    per_record = citations_with_status.groupBy("bib_id").agg(
        sorted_citations.alias("cited")
    )

    def extract_ids(status: str, field: str) -> Column:
        return _coalesce_to_empty_array(
            F.filter("cited", lambda citation: citation["status"] == status)[field]
        )

    released_ids = extract_ids("released", "target_id")
    open_ids = extract_ids("open", "source_id")
    state = (
        when(col("cited").isNull(), "no_citations")
        .when(size(open_ids) == 0, "settled")
        .when(size(open_ids) == size("cited"), "open")
        .otherwise("partial")
    )
    return bib_records.join(per_record, "bib_id", "left").select(
        "bib_id",
        "title",
        "publisher",
        array_distinct(released_ids).alias("target_ids"),
        extract_ids("no_match", "source_id").alias("local_ids"),
        open_ids.alias("open_ids"),
        size(released_ids).alias("n_released"),
        state.alias("state"),
    )


def _coalesce_to_empty_array(array_col: Column) -> Column:
    return coalesce(array_col, array().cast("array<string>"))
