"""Deduplicate full local and registry records by id and join them to links."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    struct,
    when,
)

from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS, RECORD_SETS
from linkaudit.functions.responses import lookup_finding
from linkaudit.functions.subfields import (
    MEETING_TERMS,
    REGISTRY_TERMS,
    corporate_subfields,
    meeting_subfields,
    person_subfield,
    registry_terms,
)
from linkaudit.operators.skew import keys_to_salt, lookup_join
from linkaudit.operators.tables import dedup_first, union_tables
from linkaudit.workspace import run_concurrently

BODY_KINDS = ("corporate", "meeting")
LOCAL_KINDS = ("person", *BODY_KINDS)


@dataclass(frozen=True)
class Records:
    """Lookup tables for link validation, with one row per source or target. Either may be None."""

    sources: DataFrame | None = None
    targets: DataFrame | None = None


def merge_local_records(
    local_records: DataFrame, columns: Sequence[str] = ("repo_id", "tag", "subfields")
) -> DataFrame:
    """Merge rows into one record per local id, taking the first non-null value of each column.

    If an id appears under several kinds, only rows of the kind loaded first are used.
    """
    per_kind = (
        local_records.dropna(subset="source_id")
        .groupBy("source_id", "kind")
        .agg(
            F.min("seq").alias("seq"),
            *(_first_non_null(col(name)).alias(name) for name in columns),
            count("*").alias("n_rows"),
        )
    )
    return dedup_first(per_kind, ["source_id"]).drop("seq")


def records_of_kind(local_records: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return `kind` and `subfields` for the merged records of the given kinds.

    Knowing the kinds up front avoids one of the two shuffles in `merge_local_records`.
    """
    kind = col("kind")
    first_by_kind = [
        _first_non_null(when(kind == name, col("subfields"))) for name in kinds
    ]
    records = (
        local_records.dropna(subset="source_id")
        .groupBy("source_id")
        .agg(
            min_by(kind, "seq").alias("kind"), array(*first_by_kind).alias("subfields")
        )
        .filter(kind.isin(*kinds))
    )
    position = array_position(lit(list(kinds)), kind).cast("int")
    return records.withColumn("subfields", get("subfields", position - 1))


def _first_non_null(value: Column) -> Column:
    return min_by(value, when(value.isNotNull(), col("seq")))


def local_persons(local_records: DataFrame) -> DataFrame:
    """Return one row per local person with name, numeration, profession and dates."""
    fields = (
        person_subfield("subfields", name[-1]).alias(name) for name in PERSON_FIELDS
    )
    return records_of_kind(local_records, ["person"]).select("source_id", *fields)


def deduplicate_registry_set(registry_records: DataFrame, record_set: str) -> DataFrame:
    """Keep the first record per registry id within the `person` or `body` record set."""
    records = registry_records.filter(col("record_set") == record_set).dropna(
        subset="target_id"
    )
    return dedup_first(
        records.select("target_id", "seq", *RECORD_SETS[record_set]), ["target_id"]
    )


def deduplicate_registry(registry_records: DataFrame) -> DataFrame:
    """Keep the first record per registry id across all record sets."""
    records = registry_records.select(
        "target_id", "seq", "record_set", *PERSON_FIELDS, *BODY_FIELDS
    )
    return dedup_first(records.dropna(subset="target_id"), ["target_id"])


def build_target_records(
    record_sets: Sequence[str],
    registry_records: DataFrame | None,
    registry_responses: DataFrame | None,
) -> DataFrame:
    """Build one row per registry id from its first record in each set and its latest saved lookup.

    A record's `seq` becomes `<set>_record`; a lookup adds `response_seq`, `status` and `finding`.
    The inputs are unioned and aggregated in a single shuffle, which excludes the response bodies.
    """
    tables, aggregations = [], {}
    for name in record_sets:
        record = struct(col("seq").alias(f"{name}_record"), *RECORD_SETS[name])
        set_records = registry_records.filter(col("record_set") == name)
        tables.append(set_records.select("target_id", record.alias(name)))
        aggregations[name] = F.min(name)
    if registry_responses is not None:
        response_seq = col("seq").alias("response_seq")
        finding = lookup_finding().alias("finding")
        response = struct(
            "fetched_at", struct(response_seq, "status", finding).alias("answer")
        )
        tables.append(
            registry_responses.select("target_id", response.alias("response"))
        )
        aggregations["response"] = F.max("response")["answer"]
    return (
        union_tables(*tables)
        .dropna(subset="target_id")
        .groupBy("target_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("target_id", *(f"{name}.*" for name in aggregations))
    )


def join_records(
    links: DataFrame, records: Records, skew_reference: DataFrame | None = None
) -> DataFrame:
    """Left join the source and target records to the links; missing records yield nulls.

    If `links` is expensive to compute, pass a table with the same hot keys as `skew_reference`
    to sample it instead.
    """
    lookups = {"source_id": records.sources, "target_id": records.targets}
    join_keys = [key for key, table in lookups.items() if table is not None]
    sample_source = links if skew_reference is None else skew_reference
    sampling_jobs = [
        partial(keys_to_salt, sample_source, lookups[key], key) for key in join_keys
    ]
    for key, hot_keys in zip(
        join_keys, run_concurrently(links.sparkSession, sampling_jobs)
    ):
        links = lookup_join(links, lookups[key], key, hot=hot_keys)
    return links


def explode_local_terms(local_records: DataFrame) -> DataFrame:
    """Explode local meetings and corporate bodies into one row per comparable term."""
    is_meeting = col("kind") == "meeting"
    terms = {
        role: when(is_meeting, meeting_subfields("subfields", role))
        for role in MEETING_TERMS
    }
    terms["name"] = when(~is_meeting, corporate_subfields("subfields"))
    return _explode_terms(
        records_of_kind(local_records, BODY_KINDS), "source_id", terms
    )


def explode_registry_terms(registry_records: DataFrame) -> DataFrame:
    """Explode registry bodies into one row per comparable term."""
    terms = {role: registry_terms(role) for role in REGISTRY_TERMS}
    return _explode_terms(
        deduplicate_registry_set(registry_records, "body"), "target_id", terms
    )


def _explode_terms(
    records: DataFrame, key: str, terms: Mapping[str, Column]
) -> DataFrame:
    terms_by_role = map_from_arrays(lit(list(terms)), array(*terms.values()))
    return (
        records.select(key, explode(terms_by_role).alias("role", "terms"))
        .select(key, "role", posexplode("terms").alias("position", "term"))
        .select(key, "role", (col("position") + 1).alias("term_no"), "term")
    )
