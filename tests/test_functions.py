"""Test column expressions against hand-computed cases. All names and IDs are synthetic."""

import itertools
import random

from pyspark.sql.functions import array, col

from linkaudit.functions import (
    dates,
    identifiers,
    responses,
    similarity,
    subfields,
    text,
)
from linkaudit.functions.rates import percent
from tests.support import edit_distance

A, B = "a", "b"
TEXT = "a string"
TEXTS = "a string, b string"
LISTS = "a array<string>, b array<string>"


def assert_cases(spark, schema: str, expression, cases: list[tuple]) -> None:
    """Check `expression` against cases of the form `(*inputs, expected)`."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [tuple(row) for row in input_df.select("*", expression).collect()] == cases


def test_partner_key_falls_back_only_on_null(spark):
    cases = [
        ("(NET)sys000022969", "A1", "000022969"),
        (None, "A003180228", "003180228"),
        ("none", "A1", None),
        ("A12-34", None, "12"),
    ]
    assert_cases(spark, TEXTS, identifiers.partner_key(A, B), cases)


def test_extract_local_id_returns_first_eighteen_digits(spark):
    cases = [
        (f"ec-{'7' * 18}-1", "7" * 18),
        ("0" * 18 + "99", "0" * 18),
        ("7" * 17, None),
    ]
    assert_cases(spark, TEXT, identifiers.extract_local_id(A), cases)


def test_clean_id_removes_copy_paste_artifacts(spark):
    cases = [("\t0123\u200eX\xa0", "0123X"), ("… 、", ""), ("a b", "a b"), (None, None)]
    assert_cases(spark, TEXT, identifiers.clean_id(A), cases)


def test_extract_instance_name_uses_only_file_name(spark):
    cases = [
        ("lot-un/NA-P1-done-2023.tsv", "NA-P1"),
        ("in/bilan Thèses-Été tout.tsv", "Thèses-Été"),
        ("lot-un/done.tsv", None),
    ]
    assert_cases(spark, TEXT, identifiers.extract_instance_name(A), cases)


def test_distinct_id_pairs_have_distinct_join_keys(spark):
    pairs = list(
        itertools.product([None, "", "-", "1:", "0:", "1", "11", "1:1"], repeat=2)
    )
    keys_df = spark.createDataFrame(pairs, TEXTS).select(identifiers.join_key(A, B))
    assert keys_df.dropna().distinct().count() == len(pairs)


def test_normalize_heading_removes_dates_and_punctuation(spark):
    cases = [
        ("Tavrel, Jean-Luc (1900-1980)", "Tavrel JeanLuc"),
        ("\xa0Él  Dor. ?\u3000", "Él  Dor"),
        ("(19..-)", ""),
    ]
    assert_cases(spark, TEXT, text.normalize_heading(A), cases)


def test_person_subfield(spark):
    cases = [
        ("$$a Tavrel, Jean, $$d 1900-1980", "Tavrel, Jean"),
        ("$$a  First,\xa0, $$a Second", " First"),
        ("$$a , $$c x", ""),
        ("$$aTavrel", None),
    ]
    assert_cases(spark, TEXT, subfields.person_subfield(A, "a"), cases)


def test_meeting_subfields(spark):
    terms = array(
        *(subfields.meeting_subfields(A, role) for role in subfields.MEETING_TERMS)
    )
    case = (
        "$$a Chimie $$n (3 : $$d 1990 : $$c Osk)",
        [["Chimie "], ["Osk"], ["3"], ["1990"]],
    )
    assert_cases(spark, TEXT, terms, [case])


def test_corporate_name_requires_exactly_one_subdivision(spark):
    cases = [
        ("$$a Osk $$b Port", ["Osk ", "Port"]),
        ("$$a Osk", []),
        ("$$a Osk $$b X $$b Y", []),
    ]
    assert_cases(spark, TEXT, subfields.corporate_subfields(A), cases)


def test_flatten_field_values_skips_nulls_and_empty_tokens(spark):
    cases = [("x||y", " z", ["x", "y", " z"]), (None, "x|", ["x"]), (None, None, [])]
    assert_cases(spark, TEXTS, subfields.flatten_field_values([A, B]), cases)


def test_life_dates_prefers_first_column(spark):
    life_dates = dates.life_dates(A, B)
    cases = [
        ("ca.1900", "1700-1750", ["1900", ""]),
        ("20e siècle", "Tavrel (19..-?)", ["19..", "?"]),
        (None, "Tavrel", [None, None]),
    ]
    assert_cases(
        spark,
        TEXTS,
        array(dates.birth_year(life_dates), dates.death_year(life_dates)),
        cases,
    )


def test_years_conflict_only_when_known_digits_differ(spark):
    def has_conflict(year: str, other: str) -> bool:
        return any(x.isdigit() and y.isdigit() and x != y for x, y in zip(year, other))

    years = ["", "?", *map("".join, itertools.product("01.", repeat=4))]
    cases = [
        (year, other, has_conflict(year, other)) for year in years for other in years
    ]
    assert_cases(spark, TEXTS, dates.date_conflict(A, B), cases)


def test_edit_ratio_normalizes_by_source_length_in_code_points(spark):
    cases = [
        ("ab", "abcdef", 2.0),
        ("abcdef", "ab", 4 / 6),
        ("Valère", "Valere", 1 / 6),
        ("𠮷田", "吉田", 0.5),
        ("", "x", None),
        ("x", None, None),
    ]
    assert_cases(spark, TEXTS, similarity.edit_ratio(A, B), cases)


def test_max_allowed_edits_matches_ratio_threshold_at_every_length(spark):
    thresholds = [0, 0.07, 0.15, 0.29, 1 / 3, 1.5]
    cases = [
        (
            n,
            [
                max(k for k in range(2 * n) if k / n <= threshold)
                for threshold in thresholds
            ],
        )
        for n in range(1, 301)
    ]
    max_edits = array(
        *(similarity.max_allowed_edits(col(A), threshold) for threshold in thresholds)
    )
    assert_cases(spark, "a int", max_edits, cases)


def test_term_lists_are_compared_pairwise(spark):
    rng = random.Random(3)

    def generate_terms() -> list[str]:
        lengths = rng.choices(range(9), k=rng.randrange(4))
        return ["".join(rng.choices("aaé𠮷 ,", k=length)) for length in lengths]

    def compute_min_ratio(sources: list[str], targets: list[str]) -> float | None:
        source_terms, target_terms = (
            [t.split(",")[0].strip() for t in terms] for terms in (sources, targets)
        )
        return min(
            (
                edit_distance(s, t) / len(s)
                for s in source_terms
                if s
                for t in target_terms
            ),
            default=None,
        )

    ratio_cases = [
        (*pair, compute_min_ratio(*pair))
        for pair in ((generate_terms(), generate_terms()) for _ in range(1500))
    ]
    assert_cases(spark, LISTS, similarity.min_edit_ratio(A, B), ratio_cases)
    overlap_cases = [
        (*pair, ratio is not None and ratio <= 0.5) for *pair, ratio in ratio_cases
    ]
    assert_cases(spark, LISTS, similarity.terms_overlap(A, B, 0.5), overlap_cases)


def test_numbers_compare_as_integers(spark):
    cases = [
        (["3"], ["IV", " 03"], True),
        (["0"], ["00"], True),
        (["3"], ["3e", "3.0", "30"], False),
        (["9" * 30], ["0" + "9" * 30], True),
        (["3"], None, False),
    ]
    assert_cases(spark, LISTS, similarity.numbers_overlap(A, B), cases)


def test_percent_rounds_half_to_even(spark):
    cases = [(1, 16, 6.2), (3, 16, 18.8), (1, 3, 33.3), (3, 2, 150.0), (1, 0, None)]
    assert_cases(spark, "a long, b long", percent(A, B), cases)


def test_author_title_detection_requires_valid_json_with_tag(spark):
    # Synthetic responses, most of them deliberately invalid.
    valid_json = '{"record": {"datafield": [{"tag": "035"}, {"tag": 240}]}}'
    cases = [
        (valid_json, True),
        (valid_json.replace("240", '"240"'), True),
        (valid_json[:-1], False),
        (f"{valid_json}, 1", False),
        (valid_json.replace('"tag": 240', '"content": 240'), False),
        (None, False),
    ]
    assert_cases(spark, TEXT, responses.response_has_tag(A), cases)
