"""Tests that shards are balanced and stratified, and that ranking splits groups across tasks."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, spark_partition_id

from linkaudit.llm.queries import document_shards
from linkaudit.llm.ranking import rank_rows, unit_hash
from linkaudit.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import LARGE_INPUT_CONF, to_multiset, read_rows, session_settings

SOURCE_COUNTS = {"hot": 1000, "mid": 333, None: 100, "null": 45, "rare": 3}


def make_mixed_source_rows() -> list[tuple]:
    return [
        (n, "text", "en", source)
        for n, source in enumerate(Counter(SOURCE_COUNTS).elements())
    ]


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_preserves_source_distribution_in_each_shard_and_half_shard(spark, as_if_large):
    assignments = assign_shards(documents(spark, make_mixed_source_rows()), 7).collect()
    assert_shards_balanced_and_contiguous(assignments, 7)
    half_counts = Counter(
        (row.source, row.shard, row.slot < 106) for row in assignments
    )
    for source, n in SOURCE_COUNTS.items():
        for shard in range(7):
            first_half = half_counts[source, shard, True]
            second_half = half_counts[source, shard, False]
            assert (
                abs(first_half + second_half - n / 7) < 2.5
                and abs(first_half - n / 14) < 2.5
            )


def test_assignments_depend_on_seed_not_partitioning(spark):
    def get_assignments(df, seed: int):
        return to_multiset(assign_shards(df, 4, seed).select("doc_id", "shard", "slot"))

    docs_df = documents(spark, make_mixed_source_rows())
    with session_settings(spark, LARGE_INPUT_CONF):
        repartitioned_assignments = get_assignments(docs_df.repartition(5), 1)
    assert (
        get_assignments(docs_df, 1)
        == repartitioned_assignments
        != get_assignments(docs_df, 2)
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [*make_edge_case_rows(), *[(1, "copy")] * 30])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert_shards_balanced_and_contiguous(written_df.collect(), 3)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == sorted(slots)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_shards_balanced_and_contiguous(
        assign_shards(documents(spark, [(None, None)] * 3), 16).collect(), 16
    )
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_ranks_skewed_group_exactly_across_partitions(spark):
    df = spark.range(5000).select(
        "id", lit("all").alias("group"), unit_hash("id").alias("u")
    )
    with session_settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        ranked = rank_rows(df, ["group"], "u", ["id"]).withColumn(
            "task", spark_partition_id()
        )
        ranked = sorted(ranked.collect(), key=lambda row: row.u)
    assert [(row.rank, row.group_size) for row in ranked] == [
        (n, 5000) for n in range(5000)
    ]
    assert max(Counter(row.task for row in ranked).values()) < 1000


def test_shards_sample_corpus(spark, small_tables):
    assignments = document_shards(spark, small_tables).collect()
    assert_shards_balanced_and_contiguous(assignments, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(expected)
