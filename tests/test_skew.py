"""Test that salting preserves join results and distributes hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from linkaudit.operators import benchmark
from linkaudit.operators.export import export_manual
from linkaudit.operators.skew import skew_join, hot_keys, lookup_join, salted_join
from linkaudit.plans import audit, export, quality, records, truth
from linkaudit.plans.benchmark import leftovers
from linkaudit.session import get_conf_bytes
from linkaudit.sources.catalog import InputCatalog
from tests.support import (
    LARGE_INPUT_CONF,
    to_multiset,
    decision,
    session_settings,
    write_tables,
)

HOT_KEY = "7" * 18


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        yield


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_keyed_df(spark, keys: list, index_col: str):
    return spark.createDataFrame(list(enumerate(keys)), f"{index_col} long, key string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = make_keyed_df(
        spark, [*"a" * 40, *"bbc", *"d" * 30, *"e" * 20, *[None] * 20, "f"], "left_seq"
    )
    right_df = make_keyed_df(
        spark, [*"aa", *"b" * 40, "c", *"d" * 30, *[None] * 20, "g"], "right_seq"
    )
    expected = to_multiset(left_df.join(right_df, "key", how))

    assert to_multiset(skew_join(left_df, right_df, "key", how)) == expected
    # Cover keys with more salt buckets than rows, and keys that are not skewed.
    left_hot = {"c": 5, "f": 3, "z": 2, None: 4}
    right_hot = {"a": 9, "c": 7, "g": 2, None: 3}
    assert (
        to_multiset(salted_join(left_df, right_df, "key", how, left_hot, right_hot))
        == expected
    )


def test_overestimated_left_skew_does_not_replicate_hot_right_rows(
    spark, many_tasks, capsys
):
    raw_df, right_df = (
        make_keyed_df(spark, ["a"] * 100, name) for name in ("left_seq", "right_seq")
    )
    joined_df = skew_join(
        raw_df.groupBy("key").count(), right_df, "key", left_like=raw_df
    )
    joined_df.explain()
    assert "_left_salt" not in capsys.readouterr().out
    assert joined_df.count() == 100


def test_salt_bucket_count_is_proportional_to_key_frequency(spark, many_tasks):
    df = make_keyed_df(spark, [*"a" * 80, *[None] * 17, *"b" * 8, "c"], "seq")
    assert hot_keys(df, "key") == {"a": 10, None: 3}


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("70b", 70), ("2k", 2048), ("3MB", 3 * 2**20)]
)
def test_parses_broadcast_threshold_size_units(spark, text, size):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    with session_settings(spark, {conf_key: text}):
        assert get_conf_bytes(spark, conf_key) == size


def test_unmatched_null_keys_do_not_skew_partitions(spark, many_tasks):
    df = make_keyed_df(spark, [None] * 2000 + ["a"], "seq")
    assert (
        max_partition_fraction(
            lookup_join(df, make_keyed_df(spark, ["a"], "record"), "key")
        )
        < 0.2
    )


def test_hot_target_id_does_not_skew_partitions(spark, many_tasks, tmp_path):
    folder = write_tables(
        tmp_path,
        decisions=[decision(str(n), "T") for n in range(2000)],
        local_records=[{"kind": "person", "source_id": "1"}],
        registry_records=[{"record_set": "body", "target_id": "T"}] * 50,
    )
    assert max_partition_fraction(records.attach_records(spark, folder)) < 0.2


def test_duplicate_crosswalk_rows_do_not_skew_partitions(spark, many_tasks, tmp_path):
    manual_rows = [decision(HOT_KEY, "T", decision="manuel")]
    duplicates = [{"source_id": HOT_KEY, "partner_id": "A1"}] * 2000
    catalog = InputCatalog(
        spark, write_tables(tmp_path, decisions=manual_rows, crosswalk=duplicates)
    )
    assert (
        max_partition_fraction(
            export_manual(catalog["decisions"], catalog["crosswalk"])
        )
        < 0.2
    )


def test_crosswalk_join_fanout_does_not_skew_partitions(spark, many_tasks, tmp_path):
    folder = write_tables(
        tmp_path,
        partner_links=[{"partner_id": "A1", "target_id": "T"}],
        crosswalk=[{"source_id": HOT_KEY, "partner_id": "A1"}] * 2000,
        decisions=[decision("1", "T")],
        undecided=[],
    )
    assert max_partition_fraction(leftovers(spark, folder)) < 0.2


def test_partner_key_variants_do_not_skew_partitions(spark, many_tasks, tmp_path):
    folder = write_tables(
        tmp_path,
        partner_links=[
            {"partner_id": f"A1-{n}", "target_id": "T"} for n in range(4000)
        ],
        crosswalk=[{"source_id": HOT_KEY, "partner_id": "A1"}],
        decisions=[decision("1", "T")],
        undecided=[],
    )
    assert max_partition_fraction(leftovers(spark, folder)) < 0.2


def test_duplicate_pending_entries_do_not_skew_partitions(spark, many_tasks, tmp_path):
    link = {"source_id": HOT_KEY, "target_id": "T"}
    folder = write_tables(
        tmp_path, decisions=[], undecided=[link] * 2000, agency_trials=[link]
    )
    catalog = InputCatalog(spark, folder)
    entries = benchmark.build_report_entries(catalog["decisions"], catalog["undecided"])
    trials = benchmark.TruthSet("trials", catalog["agency_trials"])
    assert max_partition_fraction(benchmark.classify_outcomes([trials], entries)) < 0.2


def test_summaries_count_ten_billion_pairs_without_materializing_them(spark, tmp_path):
    n = 100_000
    folder = write_tables(
        tmp_path,
        decisions=[decision(HOT_KEY, "T")] * n
        + [decision(HOT_KEY, "T", decision="manuel")] * n,
        reviews=[decision(HOT_KEY, "U", reviewer="ab12")] * n,
        agency_links=[{"set_name": "sure", "raw_key": HOT_KEY, "target_id": "T"}] * n,
        crosswalk=[{"source_id": HOT_KEY, "partner_id": "A1"}] * n,
        partner_links=[{"partner_id": f"A1-{suffix}"} for suffix in range(n)],
        agency_trials=[],
        undecided=[],
    )
    assert {
        row.n_contradicted for row in audit.audit_summary(spark, folder).collect()
    } == {n * n}
    assert audit.reviewer_scorecard(spark, folder).first().n_contradicted == n
    assert quality.benchmark_by_instance(spark, folder).first().n_agree == n * n
    assert export.export_coverage(spark, folder).first().n_exported == n * n
    assert dict(truth.set_sizes(spark, folder).collect())["partner_truth"] == n * n
