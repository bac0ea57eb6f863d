"""End-to-end benchmark tests, from source files to result sets. All names and IDs are synthetic."""

import pytest

from linkaudit import Inputs
from linkaudit.errors import InputError
from linkaudit.operators.benchmark import OUTCOME_SETS, in_outcome_sets
from linkaudit.plans import benchmark
from linkaudit.plans.intake import load_tables
from linkaudit.plans.reports import progress_report
from linkaudit.plans.truth import search_headings
from linkaudit.sinks.result_sets import OUTCOMES_BY_KIND, Results
from linkaudit.sources import layouts
from tests.support import (
    to_multiset,
    get_latest_output_path,
    decision,
    write_source_file,
    read_delimited_output,
    list_subfolders,
    read_output_multiset,
)

SOURCE_IDS = [f"{n:018d}" for n in range(10)]
SAME, OTHER, VOID, REFUSED, BY_HAND, OPEN, UNKNOWN, FORCED, NONE, OPEN_NONE = SOURCE_IDS


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("delivered")
    decisions = [
        decision(SAME, "01X", target_heading='Vik, "Ana"'),
        decision(OTHER, "02X"),
        decision(VOID, None, n_candidates=None),
        decision(REFUSED, None),
        decision(BY_HAND, "01X", decision="manuel"),
        decision(FORCED, "03X"),
        decision(NONE, None),
    ]
    pending = [
        {"source_id": source, "source_heading": "Osk"} for source in (OPEN, OPEN_NONE)
    ]
    positive_links = [
        {"raw_key": f"ec-{source}-1", "target_id": None if source == VOID else "01X"}
        for source in (SAME, OTHER, VOID, REFUSED, BY_HAND, OPEN, UNKNOWN)
    ]
    negative_links = [{"raw_key": source} for source in (FORCED, NONE, OPEN_NONE)]
    trials = [
        {"source_id": OTHER, "target_id": "02X", "bib_id": bib_id}
        for bib_id in ("B1", "B2")
    ]
    partner_links = [
        {"partner_id": "A007", "target_id": "01X", "author_heading": "Vík"}
    ]
    crosswalk = [
        {"source_id": SAME, "partner_id_alt": "(NET)007", "main_form": "Vik, A."}
    ]
    return {
        "decisions": write_source_file(
            folder / "AA-P1-done.tsv", layouts.REPORT, decisions
        ),
        "undecided": write_source_file(
            folder / "AA-P1-open.csv", layouts.REPORT, pending, ["decision"]
        ),
        "partner_links": write_source_file(
            folder / "partner.txt", layouts.PARTNER_EXTRACT, partner_links
        ),
        "crosswalk": write_source_file(
            folder / "crosswalk.csv", layouts.CROSSWALK, crosswalk
        ),
        "agency": [
            write_source_file(
                folder / "sure.csv", layouts.AGENCY_LINKS, positive_links
            ),
            write_source_file(
                folder / "negative.csv",
                layouts.AGENCY_LINKS,
                negative_links,
                ["target_id"],
            ),
            write_source_file(folder / "trials.csv", layouts.AGENCY_TRIALS, trials),
        ],
    }


@pytest.fixture(scope="module")
def tables(spark, files, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("loaded")
    row_counts = dict(
        load_tables(spark, Inputs(files=files), str(output_dir)).collect()
    )
    assert (
        row_counts["decisions"],
        row_counts["agency_links"],
        row_counts["agency_trials"],
    ) == (7, 10, 2)
    return str(get_latest_output_path(spark, output_dir, "tables"))


def test_each_outcome_is_written_to_its_result_set(spark, files, tmp_path, log_text):
    summary_df = benchmark.benchmark_run(spark, Inputs(files=files), str(tmp_path))

    assert to_multiset(summary_df) == to_multiset(
        [
            ("agency", 3, 2, 2, 1, 1, 1, 1, 1, 1, 1, 66.7, 66.7, 50.0, 50.0, 25.0),
            ("partner", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 100.0, 0.0, 0.0, None, None),
            ("trials", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 100.0, 0.0, 0.0, None, None),
        ]
    )
    edition_dir = get_latest_output_path(spark, tmp_path, "benchmark-all")
    rows_by_kind = {
        kind: read_delimited_output(edition_dir / f"{kind}-agency-all")
        for kind in OUTCOMES_BY_KIND
    }
    assert {
        kind: sorted(row["source_id"] for row in rows)
        for kind, rows in rows_by_kind.items()
    } == {
        "communs": [SAME, VOID],
        "communs-nonalignements": [NONE],
        "divergences": [OTHER, VOID, FORCED],
        "divergences-nonalignements": [REFUSED],
        "manquants": [OPEN, OPEN_NONE],
        "restes": [UNKNOWN],
    }
    assert rows_by_kind["communs-nonalignements"] == [{"source_id": NONE}]
    assert {row["source_heading"] for row in rows_by_kind["manquants"]} == {"Osk"}
    assert rows_by_kind["restes"][0]["raw_key"] == f"ec-{UNKNOWN}-1"
    assert read_output_multiset(edition_dir / "communs-partner-all") == to_multiset(
        [(SAME, "01X", 'Vik, "Ana"', "Vik, A.")]
    )
    assert len(read_delimited_output(edition_dir / "summary")) == 3
    assert not {
        "restes-trials-all",
        "communs-nonalignements-partner-all",
    } & list_subfolders(edition_dir)
    assert "1 links of agency are in none of the reports" in log_text()
    assert "no negative set" in log_text()
    assert "agree_pct=66.7" in log_text()


def test_outcome_sets_select_expected_sources(spark, tables):
    outcomes_df = benchmark.benchmark_agency(spark, tables)
    rows = outcomes_df.select(
        "source_id", *(in_outcome_sets(name).alias(name) for name in OUTCOME_SETS)
    ).collect()
    assert {
        name: sorted(row.source_id for row in rows if row[name])
        for name in OUTCOME_SETS
    } == {
        "source_overlap": [SAME, OTHER, VOID],
        "agreements": [SAME, VOID],
        "divergences": [OTHER, VOID],
        "false_non_matches": [REFUSED],
        "false_matches": [FORCED],
        "agreed_non_matches": [NONE],
        "missed_matches": [OPEN],
        "missed_non_matches": [OPEN_NONE],
        "ignored_overlap": [BY_HAND],
        "leftovers": [UNKNOWN],
    }


def test_rerun_with_new_settings_replaces_all_result_sets(spark, tables, tmp_path):
    benchmark.benchmark_run(spark, tables, str(tmp_path), providers=["trials"])
    result_config = Results(
        report_columns=["instance"],
        truth_columns={"partner": ["author_heading"]},
        kind_names={"communs": "shared"},
        file_format="tsv",
    )
    benchmark.benchmark_run(
        spark, tables, str(tmp_path), providers=["partner"], results=result_config
    )

    edition_dir = get_latest_output_path(spark, tmp_path, "benchmark-all")
    assert not [name for name in list_subfolders(edition_dir) if "trials" in name]
    shared_rows = read_output_multiset(edition_dir / "shared-partner-all", "\t")
    assert shared_rows == to_multiset([(SAME, "01X", "AA-P1", "Vík")])


def test_unconfigured_providers_and_negative_sets_are_skipped(spark, files, log_text):
    report_files = {name: files[name] for name in ("decisions", "undecided")}
    inputs = Inputs(files={**report_files, "agency": files["agency"][:1]})
    (row,) = benchmark.benchmark_run(spark, inputs).collect()
    assert (row.provider, row.n_agree, row.false_match_pct) == ("agency", 2, None)
    assert "no negative set is given for the agency" in log_text()


def test_merged_benchmark_writes_four_result_sets_and_summary(spark, tables, tmp_path):
    benchmark.benchmark_merged_agency(
        spark, tables, str(tmp_path), results=Results("2024")
    )
    edition_dir = get_latest_output_path(spark, tmp_path, "benchmark-merged-2024")
    kinds = set(OUTCOMES_BY_KIND) - {"manquants", "restes"}
    assert list_subfolders(edition_dir) == {
        "summary",
        *(f"{kind}-agency-2024" for kind in kinds),
    }
    (summary,) = read_delimited_output(edition_dir / "summary")
    assert (summary["n_diverge"], summary["false_match_pct"]) == ("2", "25.0")


@pytest.mark.parametrize(
    "changed_files, results, message",
    [
        ({"crosswalk": None}, Results(), "without a crosswalk"),
        ({"undecided": "/nowhere/open.tsv"}, Results(), "no such input"),
        ({"decisions": None}, Results(), "give no decisions"),
        ({}, Results(report_columns=["colour"]), "colour"),
        ({}, Results(truth_columns={"trials": ["colour"]}), "colour"),
    ],
)
def test_invalid_settings_fail_before_writing_output(
    spark, files, tmp_path, changed_files, results, message
):
    inputs = Inputs(files=files | changed_files)
    with pytest.raises(InputError, match=message):
        benchmark.benchmark_run(spark, inputs, str(tmp_path), results=results)
    assert not list_subfolders(tmp_path)


@pytest.mark.parametrize("wanted", [{"pattern": "^V.k"}, {"partner_key": "007"}])
def test_search_headings_finds_partner_and_crosswalk_records(spark, tables, wanted):
    matches_df = search_headings(spark, tables, **wanted).select("origin", "record_id")
    assert to_multiset(matches_df) == to_multiset(
        [("partner", "01X"), ("crosswalk", SAME)]
    )


def test_progress_report_from_source_files(spark, files):
    assert to_multiset(progress_report(spark, Inputs(files=files))) == to_multiset(
        [("AA-P1", 4, 1, 0, 2, 0, 0, 2)]
    )
