"""Property-based tests for deduplication and benchmark outcome classification."""

from hypothesis import given, settings
from hypothesis import strategies as st

from linkaudit.operators.benchmark import (
    TruthSet,
    classify_outcomes,
    build_report_entries,
)
from linkaudit.operators.tables import dedup_first
from tests.support import to_multiset

LINKS_SCHEMA = "seq long, source_id string, target_id string"
IDS = st.sampled_from([None, "", "0", "00"])
COUNTS = st.sampled_from([None, "0", "00", "1"])
LABELS = st.sampled_from([None, "auto", "auto", "Auto", "manuel"])

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def numbered(*column_strategies):
    rows_strategy = st.lists(st.tuples(*column_strategies), max_size=25)
    return rows_strategy.map(lambda rows: [(seq, *row) for seq, row in enumerate(rows)])


@few_examples
@given(rows=numbered(IDS, IDS), partitions=st.integers(1, 5))
def test_dedup_keeps_first_row_regardless_of_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, LINKS_SCHEMA).repartition(partitions)
    deduped_df = dedup_first(df, ["source_id"])
    result_df = dedup_first(deduped_df.union(deduped_df), ["source_id"]).select(
        *df.columns
    )
    assert to_multiset(result_df) == to_multiset(
        {row[1]: row for row in reversed(rows)}.values()
    )


@few_examples
@given(links=numbered(IDS, IDS), decisions=numbered(IDS, IDS, COUNTS, LABELS))
def test_every_ground_truth_link_has_an_outcome(spark, links, decisions):
    truth = TruthSet("agency", spark.createDataFrame(links, LINKS_SCHEMA))
    report_df = spark.createDataFrame(
        decisions, f"{LINKS_SCHEMA}, n_candidates string, decision string"
    )
    outcomes = classify_outcomes([truth], build_report_entries(report_df)).collect()

    expected = []
    for seq, source, _ in links:
        match_seqs = [
            row[0] for row in decisions if source is not None and row[1] == source
        ]
        expected += [(seq, match_seq, False) for match_seq in match_seqs] or [
            (seq, None, True)
        ]
    actual = [
        (row.truth_seq, row.decision_seq, row.outcome == "leftover") for row in outcomes
    ]
    assert to_multiset(actual) == to_multiset(expected)
