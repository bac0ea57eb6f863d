"""Check that every job with a SQL definition matches it exactly and has a scalable query plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkaudit.cli import discover_jobs
from linkaudit.definitions import has_definition, sql_definition
from linkaudit.plans.validation import explain_verdicts, validate_any_switches
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    run_sql,
    session_settings,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def finished_runs(request, spark, variant):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    folder, settings = variant

    def run_job(name: str):
        result_df = JOBS[name](spark, folder)
        return result_df, to_multiset(result_df)

    selected_tests = (
        item for item in request.session.items if "finished_runs" in item.fixturenames
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(finished_runs, variant, name, capsys):
    result_df, rows = finished_runs[name].result()
    columns, expected = run_sql(variant[0], sql_definition(name))
    assert result_df.columns == columns
    assert rows == to_multiset(expected)
    result_df.explain()
    assert not re.search("Cartesian|NestedLoop|Python", capsys.readouterr().out)


def test_explain_verdicts_includes_evidence(spark, any_tables):
    explanations_df = explain_verdicts(spark, any_tables)
    assert_matches_sql_definition(
        explanations_df.drop("trace"), "verdict_evidence", any_tables
    )


def test_validate_any_switches_applies_rules_by_link_kind(spark, any_tables):
    columns = ("seq", "verdict", "distance", "score")
    query = f"SELECT {', '.join(columns)} FROM ({sql_definition('verdicts_by_kind')})"
    _, expected = run_sql(any_tables, query)
    assert to_multiset(
        validate_any_switches(spark, any_tables).select(*columns)
    ) == to_multiset(expected)
