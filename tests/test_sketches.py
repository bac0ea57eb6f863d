"""Test that approximate aggregations stay within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from linkaudit.definitions import sql_definition
from linkaudit.plans.history import (
    approx_coverage,
    approx_distance_quantiles,
    approx_heavy_targets,
)
from tests.support import decision, make_timestamp, read_rows, run_sql, write_tables

EXACT_COVERAGE_SQL = f"""
    SELECT ['instance_month', 'instance', 'month', 'total'][grouping(instance, month) + 1],
           instance, month, count(*), count(DISTINCT source_id), count(DISTINCT target_id)
    FROM (SELECT *, strftime(make_timestamp(epoch_us(exported_at)), '%Y-%m') AS month
          FROM past_decisions)
    JOIN ({sql_definition("report_instances")}) USING (report_file)
    GROUP BY CUBE (instance, month) HAVING count(*) > 0
"""
EXACT_DISTANCES_SQL = f"""
    WITH decisions AS (FROM past_decisions)
    SELECT report_file, distance
    FROM ({sql_definition("heading_distance")}) JOIN past_decisions USING (seq)
    WHERE distance IS NOT NULL
"""


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write an archive whose ID cardinality far exceeds the capacity of the sketches."""
    rng, n = random.Random(7), 150_000
    targets = (
        ["catch-all"] * (n // 3) + ["at 1%"] * (n // 100) + ["under 0.5%"] * (n // 201)
    )
    targets += map(str, range(n - len(targets)))
    rng.shuffle(targets)
    rows = [
        decision(
            str(rng.randrange(n)),
            target,
            exported_at=make_timestamp(40 * rng.randrange(2)),
            source_heading="a" * rng.randrange(1, 20),
            target_heading="a" * rng.randrange(1, 20),
        )
        for target in targets
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(folder, past_decisions=rows, decisions=[], undecided=[])


@pytest.fixture(
    params=["medium_tables", "awkward_tables", "empty_tables", "crowded_tables"]
)
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bounds(spark, archive):
    exact = {row[:3]: row[3:] for row in run_sql(archive, EXACT_COVERAGE_SQL)[1]}
    estimated = {row[:3]: row[3:] for row in approx_coverage(spark, archive).collect()}
    assert estimated.keys() == exact.keys()
    for group, (n_rows, *distinct_counts) in exact.items():
        assert estimated[group][0] == n_rows
        assert list(estimated[group][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_approx_quantiles_within_error_bounds(spark, archive):
    distances = defaultdict(list)
    for report, distance in run_sql(archive, EXACT_DISTANCES_SQL)[1]:
        distances[report].append(distance)

    rows = approx_distance_quantiles(spark, archive).collect()

    assert {r.report_file: r.n_links for r in rows} == {
        r: len(d) for r, d in distances.items()
    }
    for report, n_links, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in distances[report]
            assert (
                sum(d < value for d in distances[report]) / n_links <= quantile + 0.005
            )
            assert (
                sum(d <= value for d in distances[report]) / n_links >= quantile - 0.005
            )


def test_approx_heavy_hitters_within_error_bounds(spark, archive):
    links = [
        row
        for row in read_rows(archive, "past_decisions")
        if row["target_id"] is not None
    ]
    totals = Counter(row["report_file"] for row in links)
    counts = Counter((row["report_file"], row["target_id"]) for row in links)

    rows = approx_heavy_targets(spark, archive).collect()

    assert {row[:2] for row in rows} >= {
        k for k, n in counts.items() if 100 * n >= totals[k[0]]
    }
    for report, target, n_estimate, n_report in rows:
        assert n_report == totals[report]
        assert 200 * counts[report, target] >= n_report
        assert 200 * abs(n_estimate - counts[report, target]) <= n_report
