"""Check verdicts under different rule switches against hand-derived results. Data is synthetic."""

from dataclasses import replace

import pytest

from linkaudit import Inputs
from linkaudit.errors import InputError
from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from linkaudit.operators.rule_settings import ALL_RULES, Rules
from linkaudit.plans import validation
from linkaudit.sources import layouts
from tests.support import (
    get_latest_output_path,
    decision,
    write_source_file,
    make_timestamp,
    read_delimited_output,
    list_subfolders,
    write_tables,
)

PERSON_SUBFIELDS = "$$a Vik, Ana, $$c peintre, $$d 1900-1980"
MEETING_SUBFIELDS = "$$a Chimie $$n (3 : $$d 1990 : $$c Osk)"

# A link's name is its source and target ID. Links not in HEADINGS get dissimilar headings.
RECORDS = {
    "same dates": (
        "person",
        PERSON_SUBFIELDS,
        {"f100a": "Tavrel", "f100c": "peintre", "f100d": "19..-"},
    ),
    "namesake": (
        "person",
        PERSON_SUBFIELDS,
        {"f100a": "Vik, Ana", "f100c": "juriste", "f100d": "1700-"},
    ),
    "place and number": (
        "meeting",
        MEETING_SUBFIELDS,
        {"f411c": "Val|Osk, Tramor", "f111n": "IV|03"},
    ),
    "year only": ("meeting", MEETING_SUBFIELDS, {"f111d": "1990"}),
    "no meeting rule": ("meeting", MEETING_SUBFIELDS, {"f111a": "Optique"}),
    "subdivision": (
        "corporate",
        "$$a Osk. $$b Archives",
        {"f110a": "Val", "f110b": "Archives"},
    ),
}
HEADINGS = {
    "at the limit": ("a" * 20, "a" * 17 + "bbb"),
    "dated headings": ("Vik, 0850-0910", "Vik (0950-)"),
    "no heading": ("Vik", None),
}
LOOKUPS = {
    "work": (200, '{"record": {"datafield": [{"tag": 240}]}}'),
    "gone": (404, None),
}


def link(name: str, **others) -> dict:
    headings = zip(
        ("source_heading", "target_heading"), HEADINGS.get(name, ("abcd", "wxyz"))
    )
    return decision(name, name, **dict(headings), **others)


DECISIONS = [
    *map(link, [*RECORDS, *HEADINGS, *LOOKUPS]),
    link("by hand", decision="manuel"),
]
LOCAL_RECORDS = [
    {"source_id": name, "kind": kind, "subfields": subfields}
    for name, (kind, subfields, _) in RECORDS.items()
]
REGISTRY_RECORDS = [
    {
        "target_id": name,
        "record_set": "person" if kind == "person" else "body",
        **fields,
    }
    for name, (kind, _, fields) in RECORDS.items()
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("links"),
        decisions=DECISIONS,
        local_records=LOCAL_RECORDS,
        registry_records=REGISTRY_RECORDS,
        registry_responses=[
            {
                "target_id": name,
                "fetched_at": make_timestamp(0),
                "status": status,
                "body": body,
            }
            for name, (status, body) in LOOKUPS.items()
        ],
    )


def verdicts(result_df) -> dict[str, str]:
    rows = result_df.collect()
    assert len(rows) == len(DECISIONS)
    return {row.source_id: row.verdict for row in rows if row.verdict}


EXPECTED_WITH_ALL_RULES = {
    "same dates": "ok_dates",
    "namesake": "ok_heading",
    "place and number": "ok_meeting",
    "year only": "review_heading",
    "no meeting rule": "review_heading",
    "subdivision": "ok_heading",
    "at the limit": "ok_heading",
    "dated headings": "ok_heading",
    "work": "author_title_target",
    "gone": "error_lookup",
}
MEETING_CASES = ("place and number", "year only", "no meeting rule")
CASES = {
    "all": (ALL_RULES, EXPECTED_WITH_ALL_RULES),
    "none": (Rules([]), {}),
    "switches that need others": (
        Rules(["dates", "professions", "places", "years"]),
        {},
    ),
    "dates in headings": (
        Rules(["persons", "dates"]),
        {"dated headings": "review_dates"},
    ),
    "dates in records": (
        Rules(["records", "persons", "dates"], ["person"], ["person"]),
        {
            "same dates": "ok_dates",
            "namesake": "review_dates",
            "dated headings": "review_dates",
        },
    ),
    "professions": (
        Rules(["records", "professions"], ["person"], ["person"]),
        {"same dates": "ok_profession", "namesake": "review_profession"},
    ),
    "meeting rules": (
        Rules(["records", "places", "numbers", "years"], ["body"]),
        {"place and number": "ok_meeting", "no meeting rule": "review_meeting"},
    ),
    "places only": (
        Rules(["records", "places"]),
        dict.fromkeys(MEETING_CASES[1:], "review_meeting"),
    ),
    "lookups": (
        Rules(["author_title"]),
        {"work": "author_title_target", "gone": "error_lookup"},
    ),
    "stricter and wider": (
        replace(ALL_RULES, limit=0.14, decisions=["auto", "manuel"]),
        EXPECTED_WITH_ALL_RULES
        | dict.fromkeys(["at the limit", "by hand"], "review_heading"),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_switches_control_which_rules_apply(spark, tables, case):
    rules, expected = CASES[case]
    result_df = validation.validate_any_switches(spark, tables, rules=rules)
    assert verdicts(result_df) == expected | {"no heading": "error_missing_heading"}


def test_review_queues_include_date_conflicts_despite_matching_names(
    spark, tables, tmp_path
):
    validation.validate_any_switches(
        spark, tables, str(tmp_path), split=True, file_format="csv"
    )

    rows_dir = get_latest_output_path(spark, tmp_path, "validation") / "rows"
    queues = {
        name: read_delimited_output(rows_dir / name)
        for name in list_subfolders(rows_dir)
    }
    assert {
        name: {row["source_id"] for row in queue} for name, queue in queues.items()
    } == {
        "queue=dates": {"namesake", "dated headings"},
        "queue=forms": {"year only", "no meeting rule", "work", "gone"},
        "queue=types": {"work"},
        "queue=errors": {"gone", "no heading"},
    }
    assert set(layouts.REPORT.headers.values()) < set(queues["queue=types"][0])


def test_writes_annotated_report_from_source_files(spark, tables, tmp_path, log_text):
    def write_registry_extract(record_set: str, excluded_columns: tuple) -> str:
        rows = [row for row in REGISTRY_RECORDS if row["record_set"] == record_set]
        return write_source_file(
            tmp_path / f"{record_set}.csv",
            layouts.REGISTRY_EXTRACT,
            rows,
            excluded_columns,
        )

    def write_local_records(kind: str) -> str:
        rows = [row for row in LOCAL_RECORDS if row["kind"] == kind]
        return write_source_file(tmp_path / f"{kind}.tsv", layouts.LOCAL_RECORDS, rows)

    extra_columns = {"n. b.": "decision", "Score": "n_candidates"}
    extended_layout = replace(
        layouts.REPORT, headers={**layouts.REPORT.headers, **extra_columns}
    )
    files = {
        "decisions": write_source_file(
            tmp_path / "report.tsv", extended_layout, DECISIONS
        ),
        "local_records": {
            kind: write_local_records(kind)
            for kind in ("person", "corporate", "meeting")
        },
        "registry_records": [
            write_registry_extract("person", BODY_FIELDS),
            write_registry_extract("body", PERSON_FIELDS),
        ],
    }
    table_paths = {"registry_responses": f"{tables}/registry_responses.parquet"}
    inputs = Inputs(tables=table_paths, files=files)

    result_df = validation.validate_any_switches(
        spark, inputs, str(tmp_path), file_format="tsv"
    )

    assert verdicts(result_df) == EXPECTED_WITH_ALL_RULES | {
        "no heading": "error_missing_heading"
    }
    output_rows = read_delimited_output(
        get_latest_output_path(spark, tmp_path, "validation") / "rows", "\t"
    )
    report = {row["source_id"]: row for row in output_rows}
    assert (report["by hand"]["n. b."], report["by hand"]["verdict"]) == (
        "manuel",
        None,
    )
    assert (report["year only"]["report_Score"], report["year only"]["score"]) == (
        "1",
        "10",
    )
    assert report["at the limit"]["distance"] == "0.15"
    assert report["namesake"]["trace"] == (
        "dates 1900-1980 and 1700- | compared Vik, Ana with Vik, Ana | distance 0.0"
    )
    assert report["place and number"]["trace"].startswith(
        "matched on place, number | compared"
    )
    assert "4 of 10 checked links needed a registry lookup" in log_text()


def test_missing_heading_column_fails_fast(spark, tmp_path):
    report_path = write_source_file(
        tmp_path / "report.tsv", layouts.REPORT, DECISIONS, ["target_heading"]
    )
    with pytest.raises(InputError, match="target_heading"):
        validation.validate_headings_only(
            spark, Inputs(files={"decisions": report_path}), str(tmp_path)
        )
    assert not list_subfolders(tmp_path)


def test_missing_records_table_raises_only_when_rules_require_it(spark, tmp_path):
    decisions_only_dir = write_tables(tmp_path, decisions=DECISIONS)
    with pytest.raises(InputError, match="no local_records"):
        validation.validate_body_links(spark, decisions_only_dir)
    verdicts_by_source = verdicts(
        validation.validate_headings_only(spark, decisions_only_dir)
    )
    assert verdicts_by_source["at the limit"] == "ok_heading"


@pytest.mark.parametrize(
    "settings",
    [
        {"switches": ["spelling"]},
        {"record_sets": []},
        {"decisions": "auto"},
        {"limit": -1},
    ],
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(InputError):
        Rules(**settings)
