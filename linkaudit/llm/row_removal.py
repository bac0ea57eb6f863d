"""Remove any number of rows from a Parquet table without shuffling it.

An anti join would either broadcast all the keys or shuffle all the text. Instead, each row is
addressed by its position in its file. The addresses to remove are bucketed by file region, and
each scan task reads only the addresses for its own regions.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, struct, xxhash64

from linkaudit.batches import slice_batches
from linkaudit.filesystem import Location, is_parquet_scan
from linkaudit.task_files import SharedFolder
from linkaudit.workspace import make_temp_path, materialize, add_package_to_worker_path

_REGION_BITS = 20
_ROW_GROUP_BYTES = 1 << 20


def addressable(df: DataFrame) -> DataFrame:
    """Return `df` as a plain Parquet scan, materializing it first if necessary."""
    return df if is_parquet_scan(df) else materialize(df, "addressable")


def row_address(df: DataFrame) -> Column:
    """Return a unique address for each row of an `addressable` table, even for exact duplicates."""
    metadata = df.metadataColumn("_metadata")
    row_index = metadata["row_index"]
    region = xxhash64(metadata["file_path"], shiftright(row_index, _REGION_BITS))
    return struct(region.alias("region"), row_index.alias("row"))


def drop_rows_by_address(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return an `addressable` table without the rows at `addresses` (`region`, `row`)."""
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = Location(spark, make_temp_path(spark, "removed-rows"))
    bucketed = addresses.select(
        "region", "row", pmod("region", lit(n_buckets)).alias("bucket")
    )
    sorted_df = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "region", "row"
    )
    writer = sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("bucket").parquet(folder.path)
    folder.delete_on_exit()

    rows = df.select(struct("*").alias("values"), row_address(df).alias("address"))
    filter_batches = partial(_filter_batches, uri=folder.uri, n_buckets=n_buckets)
    return rows.mapInArrow(filter_batches, rows.select("values").schema).select(
        "values.*"
    )


def _filter_batches(
    batches: Iterator[pa.RecordBatch], uri: str, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(uri)

    @lru_cache(4)
    def load_removed_indices(region: int) -> np.ndarray:
        chunks = [np.empty(0, np.int64)]
        for name in folder.sizes(f"bucket={region % n_buckets}"):
            if name.endswith(".parquet"):
                with folder.open(name) as file:
                    chunks.extend(_read_region_rows(pq.ParquetFile(file), region))
        return np.concatenate(chunks)

    for batch in slice_batches(batches):
        regions, row_indices = map(np.asarray, batch["address"].flatten())
        keep_mask = np.ones(len(batch), bool)
        for region in np.unique(regions).tolist():
            keep_mask &= (regions != region) | ~np.isin(
                row_indices, load_removed_indices(region)
            )
        yield batch.select(["values"]).filter(keep_mask)


def _read_region_rows(
    address_file: pq.ParquetFile, region: int
) -> Iterator[np.ndarray]:
    """Yield the row indices for `region`, pruning row groups by their min/max statistics.

    Each bucket is sorted by region, so only a few row groups are read regardless of its size.
    """
    for row_group in range(address_file.num_row_groups):
        stats = address_file.metadata.row_group(row_group).column(0).statistics
        if stats is None or not stats.has_min_max or stats.min <= region <= stats.max:
            regions, row_indices = map(
                np.asarray, address_file.read_row_group(row_group).columns
            )
            yield row_indices[regions == region]
