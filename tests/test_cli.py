"""Tests for running jobs from a settings file and reporting configuration errors."""

from pathlib import Path

import pytest

from linkaudit.cli import discover_jobs, load_settings, main
from linkaudit.sources import layouts
from tests.support import (
    get_latest_output_path,
    decision,
    write_source_file,
    read_delimited_output,
    write_tables,
)

ROOT = Path(__file__).parent.parent
EXAMPLES = sorted(ROOT.glob("examples/*.toml"))


def run(tmp_path: Path, job: str, settings: str, *options: str) -> int:
    path = tmp_path / "settings.toml"
    path.write_text(settings, encoding="utf-8")
    return main([job, str(path), *options])


def test_job_runs_from_settings_file_and_saves_result(spark, tmp_path, capsys):
    # A synthetic non-match and a synthetic book that references its source record.
    folder = write_tables(
        tmp_path / "tables",
        decisions=[decision("1", None, decision="manuel", source_heading="Vik, Ana")],
        agency_trials=[decision("1", "7X", candidate_name="Vic, Anna", bib_id="B1")],
    )
    books = [{"bib_id": "B1", "title": "Tides of Osk", "publisher": "Tramor"}]
    books_path = write_source_file(
        tmp_path / "books.csv", layouts.BIBLIOGRAPHIC_RECORDS, books
    )
    settings = f"""
        output = "{tmp_path}"
        [inputs]
        folder = "{folder}"
        files.bibliographic_records = "{books_path}"
    """

    assert (
        run(tmp_path, "non_match_bibliographic_check", settings, "--save", "csv") == 0
    )

    assert "Tides of Osk" in capsys.readouterr().out
    result_dir = (
        get_latest_output_path(spark, tmp_path, "non_match_bibliographic_check-result")
        / "rows"
    )
    (row,) = read_delimited_output(result_dir)
    assert (row["finding"], row["publisher"]) == ("suggested", "Tramor")


@pytest.mark.parametrize(
    "job, settings, message",
    [
        ("guess_links", "", "unknown job"),
        ("progress_report", "= broken", "cannot read"),
        ("progress_report", "", "no [inputs]"),
        ("progress_report", "limit = 1\n[inputs]", "unknown settings ['limit']"),
        ("progress_report", "[inputs]\nfloder = 'x'", "floder"),
        ("progress_report", "[inputs]\nfolder = '/nowhere'", "no decisions at"),
        (
            "validate_any_switches",
            "[inputs]\n[rules]\nswitches = ['all']",
            "unknown switches",
        ),
    ],
)
def test_config_errors_are_reported_without_traceback(
    spark, tmp_path, capsys, job, settings, message
):
    assert run(tmp_path, job, settings) == 2
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda path: path.stem)
def test_example_settings_are_valid_for_their_job(example):
    assert load_settings(str(example), discover_jobs()[example.stem])["inputs"]


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
