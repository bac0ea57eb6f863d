"""Check jobs against hand-calculated results on small synthetic datasets."""

import hashlib

from linkaudit.plans import history, providers, quality
from tests.support import to_multiset, decision, make_timestamp, write_tables

ONE, TWO, THREE, FOUR = (digit * 18 for digit in "1234")
UNUSED_TABLES = (
    "reviews",
    "partner_links",
    "crosswalk",
    "agency_links",
    "agency_trials",
)
UNUSED_TABLES += ("local_records", "registry_records", "registry_responses")


def tables(input_dir, **rows_by_table) -> str:
    return write_tables(
        input_dir, **{**dict.fromkeys(UNUSED_TABLES, ()), **rows_by_table}
    )


def sure(source_id: str, target_id: str) -> dict:
    return {"set_name": "sure", "raw_key": f"lot_{source_id}", "target_id": target_id}


def make_exported_decision(
    day: int, source_id: str | None, target_id: str | None, **overrides
) -> dict:
    return decision(source_id, target_id, exported_at=make_timestamp(day), **overrides)


def make_link_with_edit_distance(source_id: str, target_id: str, n_edits: int) -> dict:
    """Build a link whose ten-character headings have an edit distance of `n_edits`."""
    source_heading = "abcdefghij"
    target_heading = "x" * n_edits + source_heading[n_edits:]
    return decision(
        source_id,
        target_id,
        source_heading=source_heading,
        target_heading=target_heading,
    )


def test_majority_links(spark, tmp_path):
    input_dir = tables(
        tmp_path,
        decisions=[decision(ONE, "B"), decision(TWO, "C"), *[decision(THREE, "E")] * 3],
        reviews=[decision(ONE, "B", decision="manuel")],
        agency_links=[sure(ONE, "A"), sure(TWO, "D")],
        agency_trials=[decision(ONE, "A"), decision(TWO, "D")],
    )
    voters = ["agency", "trials"]
    assert to_multiset(providers.majority_links(spark, input_dir)) == to_multiset(
        [(ONE, "A", 2, voters, 2, True), (TWO, "D", 2, voters, 2, False)]
    )


def test_provider_reliability(spark, tmp_path):
    input_dir = tables(
        tmp_path,
        decisions=[decision(ONE, "B"), decision(TWO, "claimed by nobody else")],
        agency_links=[sure(ONE, "A")],
        agency_trials=[decision(ONE, "A")] * 2,
    )
    # The minority claim's odds halve each iteration, giving probabilities 1/3, 1/5, ..., 1/1025.
    assert to_multiset(providers.provider_reliability(spark, input_dir)) == to_multiset(
        [
            ("matcher", 1, 1 / 1025),
            ("agency", 1, 1024 / 1025),
            ("trials", 1, 1024 / 1025),
        ]
    )


def test_matcher_trend(spark, tmp_path):
    later_rows = [
        make_exported_decision(9, ONE, "A"),
        make_exported_decision(9, TWO, "B"),
        make_exported_decision(9, THREE, "unjudged"),
    ]
    earlier_rows = [
        *[make_exported_decision(1, ONE, "A")] * 2,
        make_exported_decision(1, TWO, "wrong"),
    ]
    earlier_rows += [
        make_exported_decision(1, TWO, "B", decision="manuel"),
        make_exported_decision(1, ONE, None),
    ]
    agency_links = [sure(ONE, "A"), sure(TWO, "B")]
    input_dir = tables(
        tmp_path, past_decisions=later_rows + earlier_rows, agency_links=agency_links
    )
    assert to_multiset(quality.matcher_trend(spark, input_dir)) == to_multiset(
        [
            ("AA-P1", make_timestamp(1), 2, 1, 0.5, None),
            ("AA-P1", make_timestamp(9), 2, 2, 1.0, 0.5),
        ]
    )


def test_progress_over_time(spark, tmp_path):
    source_ids_by_day = {3: "ad", 1: "aab", 2: "bc"}
    rows = [
        make_exported_decision(day, source_id, "T")
        for day, source_ids in source_ids_by_day.items()
        for source_id in source_ids
    ]
    input_dir = tables(
        tmp_path, past_decisions=[*rows, make_exported_decision(2, None, "T")]
    )
    assert to_multiset(
        history.progress_over_time(spark, input_dir).drop("instance")
    ) == to_multiset(
        [
            (make_timestamp(1), 2, 2, 0, 2),
            (make_timestamp(2), 2, 1, 1, 3),
            (make_timestamp(3), 2, 1, 2, 4),
        ]
    )


def test_decision_changes(spark, tmp_path):
    old_links = {
        "same": "A",
        "removed": "A",
        "linked": None,
        "unlinked": "A",
        "relinked": "A",
    }
    new_links = {
        "same": "A",
        "added": "B",
        "linked": "B",
        "unlinked": None,
        "relinked": "B",
    }
    past_rows = [
        make_exported_decision(5, source_id, target_id)
        for source_id, target_id in old_links.items()
    ]
    past_rows += [
        make_exported_decision(1, "same", "older, but arrived later"),
        make_exported_decision(5, "redecided", None),
    ]
    current_rows = [
        decision("same", "overruled"),
        *(decision(*link) for link in new_links.items()),
    ]
    current_rows += [decision("redecided", None, decision="manuel")]
    input_dir = tables(tmp_path, past_decisions=past_rows, decisions=current_rows)
    change_types = ("added", "removed", "linked", "unlinked", "relinked", "redecided")
    changes_df = history.decision_changes(spark, input_dir).drop(
        "old_decision", "new_decision"
    )
    assert to_multiset(changes_df) == to_multiset(
        (change, change, old_links.get(change), new_links.get(change))
        for change in change_types
    )


def test_distance_limit_sweep(spark, tmp_path):
    input_dir = tables(
        tmp_path,
        decisions=[
            make_link_with_edit_distance(ONE, "A", 2),
            make_link_with_edit_distance(TWO, "wrong", 1),
            make_link_with_edit_distance(THREE, "wrong", 5),
        ],
        agency_links=[sure(source_id, "A") for source_id in (ONE, TWO, THREE)],
    )
    metrics_by_limit = {
        row[0]: row[1:]
        for row in quality.distance_limit_sweep(spark, input_dir).collect()
    }
    assert len(metrics_by_limit) == 101
    assert [metrics_by_limit[limit] for limit in (9, 10, 20, 50)] == [
        (3, 2, 0, 2 / 3, 1.0),
        (2, 1, 1, 0.5, 0.5),
        (1, 1, 1, 1.0, 0.5),
        (0, 0, 2, None, 0.0),
    ]


def test_review_sample(spark, tmp_path):
    input_dir = tables(
        tmp_path,
        decisions=[
            *[make_link_with_edit_distance(ONE, "A", 0)] * 5,
            make_link_with_edit_distance(TWO, "B", 9),
        ],
    )
    expected_seqs = sorted(
        range(1, 6), key=lambda seq: hashlib.sha256(b"%d" % seq).digest()
    )[:2]
    sample_df = quality.review_sample(spark, input_dir, per_stratum=2)
    assert to_multiset(
        sample_df.select("seq", "verdict", "n_stratum", "weight")
    ) == to_multiset(
        [
            *((seq, "ok_heading", 5, 2.5) for seq in expected_seqs),
            (6, "review_heading", 1, 1.0),
        ]
    )


def test_verdict_accuracy(spark, tmp_path):
    links = [
        make_link_with_edit_distance(ONE, "A", 1),
        make_link_with_edit_distance(TWO, "wrong", 0),
        make_link_with_edit_distance(THREE, "unjudged", 0),
    ]
    input_dir = tables(
        tmp_path,
        decisions=[
            *links,
            make_link_with_edit_distance(FOUR, "unjudged", 9),
            decision(ONE, "wrong"),
        ],
        local_records=[{"kind": "corporate", "source_id": FOUR}],
        agency_links=[sure(ONE, "A"), sure(TWO, "B")],
    )
    assert to_multiset(quality.verdict_accuracy(spark, input_dir)) == to_multiset(
        [
            ("person", "ok_heading", 3, 2, 1, 0.5),
            ("person", "error_missing_heading", 1, 1, 1, 1.0),
            ("body", "review_heading", 1, 0, 0, None),
        ]
    )
