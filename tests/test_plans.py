"""Test physical plans for column pruning, predicate pushdown and row reduction before shuffles."""

import re

import pytest

from linkaudit.cli import discover_jobs
from linkaudit.operators.harvest import extract_fields, parse_records
from linkaudit.operators.rule_settings import ALL_RULES
from linkaudit.operators.validation import validate_alignments
from linkaudit.plans.validation import load_records
from linkaudit.sources.catalog import InputCatalog
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(spark, conf):
        yield explain


def count_shuffles(plan: str) -> int:
    """Count planner-required shuffles, excluding explicit repartitioning of small inputs."""
    return plan.count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize(
    "name, most",
    [
        ("decision_states", 0),
        ("heading_distance", 0),
        ("agency_truth_merged", 1),
        ("local_person_fields", 1),
        ("approx_heavy_targets", 1),
        ("decision_changes", 2),
        ("check_person_name", 4),
        ("explain_verdicts", 4),
        ("audit_summary", 4),
    ],
)
def test_shuffle_count_within_limit(spark, small_tables, plan_of, name, most):
    plan = plan_of(discover_jobs()[name](spark, small_tables))
    assert count_shuffles(plan) <= most
    assert "Broadcast" not in plan


def test_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(discover_jobs()["heading_distance"](spark, small_tables))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "(decision,auto)" in pushed_filters
        and "(target_repo,registry)" in pushed_filters
    )
    assert "report_file" not in read_schema and "source_id" not in read_schema


@pytest.mark.parametrize(
    "name", ["preview_scope", "pending_priorities", "review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_tables, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(discover_jobs()[name](spark, small_tables)),
    )


def test_all_rules_shuffle_links_twice_without_python_udfs(
    spark, small_tables, plan_of
):
    catalog = InputCatalog(spark, small_tables)
    records = load_records(catalog, ALL_RULES)
    plan = plan_of(validate_alignments(catalog["decisions"], ALL_RULES, records))
    link_shuffles = 2
    local_record_shuffles = 1
    registry_shuffles = 1
    assert (
        count_shuffles(plan)
        == link_shuffles + local_record_shuffles + registry_shuffles
    )
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_filter_does_not_duplicate_xml_parsing(spark, small_tables, plan_of):
    records_df = parse_records(InputCatalog(spark, small_tables)["registry_harvest"])
    extract_df = extract_fields(records_df, ["person", "body"]).dropna(
        subset="target_id"
    )
    assert plan_of(extract_df).count("from_xml(") == 1
