"""Tests for partner exports and the other work lists that jobs write. All IDs are synthetic."""

import pyarrow.parquet as pq
import pytest

from linkaudit import Inputs
from linkaudit.plans import export
from linkaudit.plans.providers import pending_resolutions
from linkaudit.plans.quality import matcher_regressions
from linkaudit.plans.reports import non_match_review_list, report_quarantine
from linkaudit.sources import layouts
from tests.support import (
    to_multiset,
    get_latest_output_path,
    decision,
    write_source_file,
    make_timestamp,
    read_rows,
    list_subfolders,
    write_tables,
    read_output_multiset,
)

CROSSWALK = [
    {"source_id": "1", "partner_id": "(NET)sys001", "partner_id_alt": "A9"},
    {"source_id": "2", "partner_id_alt": "A002"},
]


def manual(source: str, target: str | None, **overrides) -> dict:
    return decision(source, target, decision="manuel", **overrides)


@pytest.fixture
def inputs(tmp_path) -> Inputs:
    reports = {
        "one/AA-P1.tsv": [manual("1", "01X"), manual("2", None), manual("3", "03X")],
        "two/AA-P1.csv": [manual("1", "04X")],
        "AA-P2.tsv": [decision("1", "01X"), decision("2", "02X", decision="externe")],
    }
    report_paths = [
        write_source_file(tmp_path / name, layouts.REPORT, rows)
        for name, rows in reports.items()
    ]
    crosswalk_path = write_source_file(
        tmp_path / "crosswalk.csv", layouts.CROSSWALK, CROSSWALK
    )
    return Inputs(files={"decisions": report_paths, "crosswalk": crosswalk_path})


def test_export_writes_one_partition_per_non_empty_report(spark, inputs, tmp_path):
    export.export_manual(spark, inputs, str(tmp_path))

    edition_dir = get_latest_output_path(spark, tmp_path, "partner-export")
    partitions = list_subfolders(edition_dir / "reports")
    assert all(name.startswith("report=AA-P1_") for name in partitions)
    csv_rows, tsv_rows = sorted(
        (
            read_output_multiset(edition_dir / "reports" / name, "\t")
            for name in partitions
        ),
        key=len,
    )
    assert tsv_rows == to_multiset([("001", "01X", None), ("002", None, None)])
    assert csv_rows == to_multiset([("001", "04X", None)])
    counts = sorted(row[1:] for row in read_output_multiset(edition_dir / "summary"))
    assert counts == [("0", "0"), ("1", "1"), ("3", "2")]


def test_combined_export_is_idempotent(spark, inputs, tmp_path):
    for _ in range(2):
        export.export_manual(
            spark, inputs, str(tmp_path), combined_name="all", headers="ktx"
        )

    folder = get_latest_output_path(spark, tmp_path, "partner-export-all") / "all"
    parts = [part_file.read_text().splitlines() for part_file in folder.glob("part-*")]
    assert {lines[0] for lines in parts} == {"k\tt\tx"}
    rows = sorted(line for lines in parts for line in lines[1:])
    assert rows == ["001\t01X\t", "001\t04X\t", "002\t\t"]


def test_exports_with_different_names_are_versioned_independently(
    spark, inputs, tmp_path
):
    for name in (None, "autumn", "winter"):
        export.export_manual(spark, inputs, str(tmp_path), combined_name=name)
    assert "reports" in list_subfolders(
        get_latest_output_path(spark, tmp_path, "partner-export")
    )
    for name in ("autumn", "winter"):
        assert name in list_subfolders(
            get_latest_output_path(spark, tmp_path, f"partner-export-{name}")
        )


def test_delta_export_writes_additions_and_withdrawals_separately(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        crosswalk=CROSSWALK,
        past_decisions=[
            manual(source, "01X", exported_at=make_timestamp(0)) for source in "12"
        ],
        decisions=[manual("1", "01X"), manual("2", None)],
    )
    export.export_manual_delta(spark, folder, str(tmp_path))
    edition_dir = get_latest_output_path(spark, tmp_path, "partner-changes")
    assert read_output_multiset(edition_dir / "additions", "\t") == to_multiset(
        [("002", None, None)]
    )
    assert read_output_multiset(edition_dir / "withdrawals", "\t") == to_multiset(
        [("002", "01X", None)]
    )


def test_non_match_review_list_logs_row_count(spark, inputs, log_text):
    assert [
        row.source_id for row in non_match_review_list(spark, inputs).collect()
    ] == ["2"]
    assert "1 non-matches to review" in log_text()


def test_pending_resolutions_writes_import_file(spark, medium_tables, tmp_path):
    links = to_multiset(
        pending_resolutions(spark, medium_tables, str(tmp_path)).drop("providers")
    )
    output_rows = read_output_multiset(
        get_latest_output_path(spark, tmp_path, "pending-import") / "links", "\t"
    )
    assert links and output_rows == links


def test_matcher_regressions_writes_regressed_sources(spark, medium_tables, tmp_path):
    grade_counts = matcher_regressions(spark, medium_tables, str(tmp_path)).collect()
    n_regressions = sum(
        n for old, new, n in grade_counts if old == "right" and new != "right"
    )
    output_table = pq.read_table(
        get_latest_output_path(spark, tmp_path, "regressions") / "rows"
    )
    assert output_table.num_rows == n_regressions > 0


def test_union_of_quarantined_and_accepted_rows_equals_input(
    spark, awkward_tables, tmp_path
):
    invalid_df = report_quarantine(spark, awkward_tables, str(tmp_path))

    rows_dir = get_latest_output_path(spark, tmp_path, "report-intake") / "rows"
    input_rows = read_rows(awkward_tables, "decisions")
    output_rows = pq.read_table(rows_dir, columns=list(input_rows[0])).to_pylist()
    assert to_multiset(row.values() for row in output_rows) == to_multiset(
        row.values() for row in input_rows
    )
    quarantined_rows = pq.read_table(
        rows_dir / "intake=quarantine", columns=invalid_df.columns
    ).to_pylist()
    assert to_multiset(row.values() for row in quarantined_rows) == to_multiset(
        invalid_df
    )
