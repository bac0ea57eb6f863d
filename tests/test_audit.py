"""Tests for the audit jobs and the lifecycle of a saved consensus. All IDs are synthetic."""

import pytest

from linkaudit import Inputs
from linkaudit.plans import audit
from linkaudit.sources import layouts
from tests.support import (
    to_multiset,
    get_latest_output_path,
    decision,
    write_source_file,
    read_delimited_output,
    list_subfolders,
    write_tables,
)

AGREED, DISPUTED, DENIED, MATCHER_ONLY = (f"{n:018d}" for n in range(4))
DECISIONS = [
    decision(source, "001X") for source in (AGREED, DISPUTED, DENIED, MATCHER_ONLY)
]
REVIEWS = [
    decision(f" {AGREED}", "\u200e001X", decision="manuel"),
    decision(DISPUTED, "002X", decision="externe"),
    decision(DENIED, None, decision="manuel"),
    decision(MATCHER_ONLY, "001X", decision="manuel"),
    decision(AGREED, '"local-auth-file"', decision="manuel"),
]
EXPECTED_CONSENSUS_OUTCOMES = to_multiset(
    [(AGREED, "confirmed"), (DISPUTED, "contradicted"), (DENIED, "contested_no_match")]
)


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        decisions=DECISIONS,
        reviews=REVIEWS,
        agency_links=[
            {"set_name": "sure", "raw_key": MATCHER_ONLY, "target_id": "009X"}
        ],
        agency_trials=DECISIONS,
    )


def findings(result_df):
    return to_multiset(result_df.select("source_id", "finding"))


def test_audit_of_source_files_partitions_output_by_finding(spark, tmp_path):
    files = {
        "decisions": write_source_file(
            tmp_path / "auto.tsv", layouts.REPORT, DECISIONS
        ),
        "reviews": write_source_file(tmp_path / "manual.tsv", layouts.REPORT, REVIEWS),
    }
    audit.audit_against_matcher(
        spark, Inputs(files=files), str(tmp_path), file_format="csv"
    )

    edition_dir = get_latest_output_path(spark, tmp_path, "audit-matcher")
    ids_by_partition = {
        name: sorted(
            row["source_id"]
            for row in read_delimited_output(edition_dir / "findings" / name)
        )
        for name in list_subfolders(edition_dir / "findings")
    }
    assert ids_by_partition == {
        "finding=confirmed": [AGREED, MATCHER_ONLY],
        "finding=contradicted": [DISPUTED],
        "finding=contested_no_match": [DENIED],
    }
    (summary,) = read_delimited_output(edition_dir / "summary")
    assert list(summary.values()) == "matcher 3 1 2 1 1 66.7 33.3 100.0".split()


def test_saved_consensus_skips_agency_comparison(spark, tables, tmp_path):
    output_dir = str(tmp_path / "output")
    audit.consensus_build(spark, tables, output_dir)
    reviews_only_dir = write_tables(tmp_path / "later", reviews=REVIEWS)
    assert (
        findings(audit.audit_against_consensus(spark, reviews_only_dir, output_dir))
        == EXPECTED_CONSENSUS_OUTCOMES
    )


def test_partially_written_consensus_is_rebuilt(spark, tables, tmp_path):
    output_dir = tmp_path / "output"
    partial_dir = output_dir / "consensus" / "edition-000001" / "rows"
    audit.consensus_build(spark, tables).limit(1).write.parquet(str(partial_dir))

    assert (
        findings(audit.audit_against_consensus(spark, tables, str(output_dir)))
        == EXPECTED_CONSENSUS_OUTCOMES
    )
    assert (
        get_latest_output_path(spark, output_dir, "consensus").name == "edition-000002"
    )


def test_external_consensus_is_used_unchanged(spark, tables, tmp_path):
    consensus_path = write_source_file(
        tmp_path / "consensus.csv", layouts.CONSENSUS, [decision(DISPUTED, "002X")]
    )
    result_df = audit.audit_against_consensus(
        spark, Inputs(tables, files={"consensus": consensus_path})
    )
    assert findings(result_df) == to_multiset([(DISPUTED, "confirmed")])


def test_clean_reviews_is_idempotent(spark, awkward_tables, tmp_path):
    cleaned_rows = audit.clean_reviews(spark, awkward_tables).collect()
    cleaned_dir = write_tables(tmp_path, reviews=[row.asDict() for row in cleaned_rows])
    assert to_multiset(audit.clean_reviews(spark, cleaned_dir)) == to_multiset(
        cleaned_rows
    )
