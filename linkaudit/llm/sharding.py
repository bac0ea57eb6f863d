"""Build shards with the same source distribution using proportional stratified interleaving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from linkaudit.errors import InputError
from linkaudit.llm.ranking import estimate_num_partitions, rank_rows, unit_hash
from linkaudit.llm.texts import group_key
from linkaudit.operators.skew import lookup_join
from linkaudit.workspace import materialize, save_parquet


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, identity: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and contiguous.

    The n rows of each `source` are ordered by a seeded hash of their `identity` columns. The row
    with rank r gets the fraction (r + u) / n, where the per-source random offset u keeps small
    sources from clustering in the middle. All rows are then sorted by fraction and split into
    shards whose sizes differ by at most one. Every shard, and every contiguous range within it,
    therefore preserves the source proportions.

    Null is treated as its own source. Rows with null or duplicate IDs are all assigned; ties on
    source and identity get adjacent ranks in arbitrary order. Empty input returns no rows.
    Input columns other than `shard` and `slot` are passed through. They are shuffled twice, so
    drop text columns first or use `write_shards`.
    """
    if n_shards < 1:
        raise InputError(f"there must be at least one shard, not {n_shards}")
    shuffled = df.drop("shard", "slot").select(
        group_key("source").alias("stratum"),
        unit_hash(lit(seed), *identity).alias("place"),
        struct("*").alias("row"),
    )
    tiebreakers = [col("row")[name] for name in identity]
    source_ranks = rank_rows(
        materialize(shuffled, "shuffled"), ["stratum"], "place", tiebreakers
    )
    fraction = (col("rank") + unit_hash(lit(seed), "stratum")) / col("group_size")
    fractions = source_ranks.select("stratum", fraction.alias("fraction"), "row")
    interleaved = rank_rows(
        materialize(fractions, "fractions"), [], "fraction", ["stratum"]
    )
    return interleaved.withColumn(
        "shard", expr(f"rank * {n_shards} div group_size")
    ).selectExpr(
        "row.*",
        "int(shard) AS shard",
        f"rank - (shard * group_size + {n_shards - 1}) div {n_shards} AS slot",
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write all rows, with their `slot`, to a new Parquet table partitioned by `shard`.

    Each file is about `file_bytes`, and a shard's files hold consecutive slots in file name order.
    Assignments come from `assign_shards`, which receives only IDs, sources and row hashes.
    """
    df = documents.drop("shard", "slot")
    row_struct = struct("*")
    join_key = struct("doc_id", xxhash64(to_json(row_struct)).alias("content"))
    df = df.select(to_json(join_key).alias("key"), "source", row_struct.alias("row"))
    assignments = assign_shards(
        df.select("key", "source"), n_shards, seed, identity=["key"]
    )
    # Duplicate rows are interchangeable, so keep one per key and join it to all of their slots.
    deduplicated = df.drop("source").dropDuplicates(["key"])
    sorted_df = (
        lookup_join(materialize(assignments, "places"), deduplicated, "key")
        .select("row.*", "shard", "slot")
        .repartitionByRange(
            estimate_num_partitions(documents, file_bytes), "shard", "slot"
        )
        .sortWithinPartitions("shard", "slot")
    )
    return save_parquet(sorted_df, folder, partition_by=["shard"])
