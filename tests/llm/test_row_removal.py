"""Tests that removal by row address drops exactly the given rows without shuffling the table."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkaudit.llm.row_removal import addressable, row_address, drop_rows_by_address
from tests.support import to_multiset, session_settings


def test_drops_rows_across_files_and_splits_with_arbitrary_schema(spark, tmp_path):
    source_df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "id",
        "string(id) AS _metadata",
        "map('a', array(id)) AS `odd.name`",
        "timestamp_micros(id) AS values",
        "if(id % 2 = 0, NULL, id * 0.5) AS address",
    )
    source_df.write.option("parquet.block.size", 2000).parquet(str(tmp_path / "rows"))
    scan_df = spark.read.parquet(str(tmp_path / "rows"))
    drop_condition = (col("id") % 7 == 0) & (col("id") < 2000)

    retained_df = drop_rows_by_address(
        scan_df,
        scan_df.filter(drop_condition)
        .select(row_address(scan_df).alias("a"))
        .select("a.*"),
    )

    # Force different file splits, as happens when executors are added or removed.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        assert to_multiset(retained_df.selectExpr("to_json(struct(*))")) == to_multiset(
            source_df.filter(~drop_condition).selectExpr("to_json(struct(*))")
        )
    assert addressable(scan_df) is scan_df and retained_df.schema == scan_df.schema


def test_drops_single_duplicate_without_shuffle(spark, capsys):
    scan_df = addressable(spark.range(5).selectExpr("'copy' AS text"))
    retained_df = drop_rows_by_address(
        scan_df, scan_df.agg(F.min(row_address(scan_df)).alias("a")).select("a.*")
    )
    retained_df.explain()
    assert retained_df.count() == 4 and "Exchange" not in capsys.readouterr().out


def test_handles_bucket_with_many_row_groups_and_regions(spark):
    scan_df = addressable(spark.range(0, 2_400_000, numPartitions=2))
    addresses_df = (
        scan_df.filter("id % 3 > 0")
        .select(row_address(scan_df).alias("a"))
        .select("a.*")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        retained_df = drop_rows_by_address(scan_df, addresses_df)
    assert tuple(retained_df.selectExpr("count(*)", "max(id % 3)").first()) == (
        800_000,
        0,
    )
