"""Validation rules. Each adds evidence columns to links already joined to their records.

The local record is in the `kind` and `subfields` columns, and the registry record is in flat
columns. Evidence is null when the values a rule compares are missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, try_divide, when

from linkaudit.functions.dates import (
    birth_year,
    death_year,
    life_dates,
    life_dates_conflict,
)
from linkaudit.functions.similarity import (
    DISTANCE_LIMIT,
    edit_ratio,
    edits,
    min_edit_ratio,
    numbers_overlap,
    terms_overlap,
)
from linkaudit.functions.subfields import (
    corporate_subfields,
    meeting_subfields,
    person_subfield,
    registry_terms,
)
from linkaudit.functions.text import non_empty, normalize_heading
from linkaudit.operators.tables import evaluate_once

MEETING_RULES = ("place", "number", "year", "title")
POINTS_PER_RULE = 10


def _local_person(subfield_code: str) -> Column:
    return when(col("kind") == "person", person_subfield("subfields", subfield_code))


def compare_headings(links: DataFrame, prefer_names: bool = False) -> DataFrame:
    """Add `source_term`, `target_term`, `edits` and `heading_distance`.

    The terms are the normalized headings. With `prefer_names`, each side uses the name from its
    person record instead, when available.
    """
    source = normalize_heading("source_heading")
    target = normalize_heading("target_heading")
    if prefer_names:
        source = coalesce(non_empty(_local_person("a")), source)
        target = coalesce(non_empty("f100a"), target)
    with_terms = links.withColumns({"source_term": source, "target_term": target})
    with_edits = evaluate_once(
        with_terms, {"edits": edits("source_term", "target_term")}
    )
    return with_edits.withColumn(
        "heading_distance", try_divide("edits", length("source_term"))
    )


def compare_professions(links: DataFrame) -> DataFrame:
    """Add `source_profession`, `target_profession` and `profession_distance`."""
    professions = {
        "source_profession": _local_person("c"),
        "target_profession": col("f100c"),
    }
    distance = edit_ratio("source_profession", "target_profession")
    return links.withColumns(professions).withColumn("profession_distance", distance)


def find_life_dates(links: DataFrame, from_records: bool = True) -> DataFrame:
    """Add source and target birth and death years from the records, falling back to headings."""
    source_cols = (
        [_local_person("d"), "source_heading"] if from_records else ["source_heading"]
    )
    target_cols = ["f100d", "target_heading"] if from_records else ["target_heading"]
    with_dates = links.withColumns(
        {"_source": life_dates(*source_cols), "_target": life_dates(*target_cols)}
    )
    years = {
        "source_birth": birth_year("_source"),
        "source_death": death_year("_source"),
        "target_birth": birth_year("_target"),
        "target_death": death_year("_target"),
    }
    return with_dates.withColumns(years).drop("_source", "_target")


def compare_life_dates(links: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add `dates_result` for extracted life dates: `conflict`, `confirmed`, or null if missing."""
    has_conflict = (
        life_dates_conflict()
        if condition is None
        else when(condition, life_dates_conflict())
    )
    result = when(col("_conflict"), "conflict").when(~col("_conflict"), "confirmed")
    compared = links.withColumn("_conflict", has_conflict)
    return compared.withColumn("dates_result", result).drop("_conflict")


def score_meeting(
    links: DataFrame,
    limit: float = DISTANCE_LIMIT,
    rules: Sequence[str] = MEETING_RULES,
) -> DataFrame:
    """For meetings, add `place_ok`, `number_ok`, `year_ok`, `title_ok` and their `score`.

    A rule passes if any source term matches any target term.
    """

    def evaluate_rule(rule: str) -> Column:
        if rule not in rules:
            return lit(False)
        source_terms = meeting_subfields("subfields", rule)
        target_terms = registry_terms(rule)
        if rule in ("number", "year"):
            return numbers_overlap(source_terms, target_terms)
        return terms_overlap(source_terms, target_terms, limit)

    is_meeting = col("kind") == "meeting"
    results = {
        f"{rule}_ok": when(is_meeting, evaluate_rule(rule)) for rule in MEETING_RULES
    }
    score = POINTS_PER_RULE * sum(col(name).cast("int") for name in results)
    return links.withColumns(results).withColumn("score", score)


def compare_corporate_names(links: DataFrame) -> DataFrame:
    """For corporate bodies, add `name_distance`, the minimum over all pairs of name parts."""
    distance = min_edit_ratio(corporate_subfields("subfields"), registry_terms("name"))
    return evaluate_once(
        links, {"name_distance": when(col("kind") == "corporate", distance)}
    )
