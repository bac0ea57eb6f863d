"""Stored outputs stay correct after interruptions, reruns and out-of-order deliveries."""

import random
from functools import partial
from types import SimpleNamespace

import pytest

from linkaudit.errors import InputError
from linkaudit.operators.tables import dedup_last
from linkaudit.plans.history import (
    decision_history,
    decision_ledger_upsert,
    open_ledger,
)
from linkaudit.sinks.editions import load_table, new_edition, save_table
from linkaudit.sinks.merged_table import MergedTable
from linkaudit.workspace import materialize, shared_folder
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    read_rows,
    write_tables,
)


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table_dir = str(tmp_path / "a [b]")
    assert load_table(spark, table_dir) is None
    save_table(spark.range(1), table_dir)
    with pytest.raises(KeyboardInterrupt), new_edition(spark, table_dir) as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/rows")
        raise KeyboardInterrupt
    assert load_table(spark, table_dir).count() == 1
    save_table(spark.range(3), table_dir)
    assert load_table(spark, table_dir).count() == 3


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert files and all(shared_dir in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_preserves_merged_table_contents(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, seq long")

    deduplicate = partial(dedup_last, keys=["key"])
    table = MergedTable(
        spark, str(tmp_path), make_batch().schema, deduplicate, fold_every=2
    )
    expected = {}
    for key, seq in [("a", 5), ("b", 1), ("a", 2), ("b", 7), ("b", 7)]:
        table.merge(make_batch((key, seq)))
        expected[key] = max(seq, expected.get(key, 0))
        assert to_multiset(table.read()) == to_multiset(expected.items())


def test_small_merges_do_not_rewrite_large_base(spark, tmp_path):
    deduplicate = partial(dedup_last, keys=["key"])
    base_df = spark.range(100_000).selectExpr("md5(string(id)) AS key", "id AS seq")
    MergedTable(spark, str(tmp_path), base_df.schema, deduplicate).merge(base_df)
    table = MergedTable(spark, str(tmp_path), base_df.schema, deduplicate)
    for seq in range(24):
        table.merge(spark.sql(f"SELECT 'new' AS key, {seq}L AS seq"))
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() < 100_050
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 8
    assert table.read().count() == 100_001


def test_ledger_upsert_is_idempotent_regardless_of_batching(
    spark, awkward_tables, tmp_path
):
    rows = read_rows(awkward_tables, "past_decisions")
    random.Random(0).shuffle(rows)
    for index, delivery in enumerate([rows[400:], rows[:500], rows[400:]]):
        input_dir = write_tables(tmp_path / str(index), past_decisions=delivery)
        ledger_df = decision_ledger_upsert(
            spark, input_dir, str(tmp_path), batches=index + 1
        )

    assert_matches_sql_definition(ledger_df, "decision_ledger_upsert", awkward_tables)
    rejected_df = spark.read.parquet(
        str(tmp_path / "ledger-rejects"), recursiveFileLookup=True
    )
    null_source_seqs = {row["seq"] for row in rows if row["source_id"] is None}
    assert {row.seq for row in rejected_df.collect()} == null_source_seqs


def test_ledger_upsert_resumes_from_last_committed_batch(
    spark, small_tables, tmp_path, monkeypatch, log_text
):
    original_merge = MergedTable.merge
    merged_labels = []

    def fail_on_third_batch(table, batch, label=None):
        if label and len(merged_labels) == 2:
            raise TimeoutError
        original_merge(table, batch, label)
        merged_labels.extend(filter(None, [label]))

    with monkeypatch.context() as patcher, pytest.raises(TimeoutError):
        patcher.setattr(MergedTable, "merge", fail_on_third_batch)
        decision_ledger_upsert(spark, small_tables, str(tmp_path))
    n_before_restart = open_ledger(spark, str(tmp_path)).read().count()
    ledger_df = decision_ledger_upsert(spark, small_tables, str(tmp_path))

    assert 0 < n_before_restart < ledger_df.count()
    assert log_text().count("in the ledger already") == 2
    assert_matches_sql_definition(ledger_df, "decision_ledger_upsert", small_tables)


def test_decision_history_writes_output_table(spark, small_tables, tmp_path):
    decision_history(spark, small_tables, str(tmp_path))
    history_df = load_table(spark, str(tmp_path / "decision-history"))
    assert_matches_sql_definition(history_df, "decision_history", small_tables)
