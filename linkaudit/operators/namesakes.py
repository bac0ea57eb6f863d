"""Find candidate matches between person records by name and life dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    when,
)

from linkaudit.functions.dates import (
    birth_year,
    death_year,
    life_dates,
    life_dates_conflict,
)
from linkaudit.functions.identifiers import is_full_match
from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.functions.text import has_text
from linkaudit.operators.similar_names import similar_names
from linkaudit.operators.skew import skew_join, materialize_for_sampling
from linkaudit.operators.tables import evaluate_once, union_tables
from linkaudit.workspace import materialize


def _select_names_and_dates(persons: DataFrame, id_col: str, prefix: str) -> DataFrame:
    parsed = evaluate_once(
        persons, {"name": col("f100a"), "dates": life_dates("f100d")}
    )
    return parsed.filter(has_text("name")).select(
        col(id_col).alias(f"{prefix}_id"),
        "name",
        birth_year("dates").alias(f"{prefix}_birth"),
        death_year("dates").alias(f"{prefix}_death"),
    )


def find_namesakes(local_persons: DataFrame, registry_persons: DataFrame) -> DataFrame:
    """Match local and registry persons with identical names and no conflicting life dates."""
    pairs = _join_compatible_persons(
        _select_names_and_dates(local_persons, "source_id", "source"),
        _select_names_and_dates(registry_persons, "target_id", "target"),
    )
    confirmed = col("source_birth").isNotNull() & col("target_birth").isNotNull()
    return pairs.select(
        "source_id", "target_id", "name", confirmed.alias("dates_confirmed")
    )


def find_name_candidates(
    local_persons: DataFrame, registry_persons: DataFrame, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Return all pairs of local and registry persons whose names are within the distance limit."""
    sources = materialize(
        _select_names_and_dates(local_persons, "source_id", "source").select(
            "source_id", "name"
        ),
        "sources",
    )
    targets = materialize(
        _select_names_and_dates(registry_persons, "target_id", "target").select(
            "target_id", "name"
        ),
        "targets",
    )
    name_pairs = materialize(similar_names(sources, targets, limit), "similar-names")
    source_matches = materialize_for_sampling(
        skew_join(sources, name_pairs, "name"), "sources"
    )
    return skew_join(
        source_matches, targets.withColumnRenamed("name", "other"), "other"
    ).select(
        "source_id",
        "target_id",
        col("name").alias("source_name"),
        col("other").alias("target_name"),
        "distance",
    )


def find_near_duplicates(
    local_persons: DataFrame, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Return all pairs of local persons with similar names and no conflicting life dates.

    The distance is normalized by the longer name's length, and `source_a` sorts before `source_b`.
    """
    persons = materialize(
        _select_names_and_dates(local_persons, "source_id", "source"), "persons"
    )
    duplicates = persons.groupBy("name").count().filter(col("count") > 1)
    exact = duplicates.select(
        "name", col("name").alias("other"), lit(0.0).alias("distance")
    )
    pairs = materialize(
        union_tables(exact, similar_names(persons, limit=limit)), "similar-names"
    )
    # Use each person's own name and every similar name as join keys.
    probes = (
        skew_join(persons, pairs, "name")
        .drop("name")
        .withColumnRenamed("other", "name")
    )
    probes = materialize_for_sampling(probes, "seekers")
    targets = persons.toDF(
        *(column.replace("source", "target") for column in persons.columns)
    )
    ids = ("source_id", "target_id")
    is_canonical_pair = (col("distance") > 0) | (col("source_id") < col("target_id"))
    return (
        _join_compatible_persons(probes, targets)
        .filter(is_canonical_pair)
        .select(
            least(*ids).alias("source_a"), greatest(*ids).alias("source_b"), "distance"
        )
    )


def _join_compatible_persons(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Join persons on `name`, excluding pairs with conflicting life dates.

    Two complete birth years are compatible only if equal, so the year is part of the blocking key.
    This avoids comparing all persons with a common name. Each pair appears in exactly one block.
    """

    def explode_block_keys(
        year: str, if_complete: list[Column], if_partial: list[Column]
    ) -> Column:
        complete, partial = (
            array(*(concat_ws(":", prefix, "name") for prefix in prefixes))
            for prefixes in (if_complete, if_partial)
        )
        return explode(
            when(is_full_match(year, "[0-9]{4}"), complete).otherwise(partial)
        )

    partial_source = lit("vague source")
    partial_target = lit("vague target")
    left = sources.withColumn(
        "block",
        explode_block_keys(
            "source_birth", [col("source_birth"), partial_target], [partial_source]
        ),
    )
    right = targets.withColumn(
        "block",
        explode_block_keys(
            "target_birth",
            [col("target_birth"), partial_source],
            [partial_target, partial_source],
        ),
    )
    pairs = skew_join(left, right.drop("name"), "block").drop("block")
    return pairs.filter(~life_dates_conflict().eqNullSafe(True))
