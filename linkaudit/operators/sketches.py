"""Approximate statistics over the full archive, each using a single pass and fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from linkaudit.functions.dates import utc_month
from linkaudit.functions.identifiers import extract_instance_name
from linkaudit.operators.tables import with_subtotals

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14
# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.001
# A frequent-items sketch of this size has an error below 0.1% of the row count.
_MAX_TRACKED_TARGETS = 3_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_coverage(past_decisions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sources and targets by instance and month, with subtotals.

    HyperLogLog sketches are built once per export and merged for each coarser grouping.
    """
    id_cols = {"n_sources": "source_id", "n_targets": "target_id"}
    # Hash the ids first: the sketch skips empty strings, which must count like any other id.
    hashes = {
        metric: when(col(name).isNotNull(), xxhash64(name))
        for metric, name in id_cols.items()
    }
    sketches = (
        past_decisions.groupBy("report_file", "exported_at")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(id_hash, _LOG_REGISTERS).alias(metric)
                for metric, id_hash in hashes.items()
            ),
        )
        .withColumns(
            {
                "instance": extract_instance_name(),
                "export_month": utc_month("exported_at"),
            }
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols
    ]
    return with_subtotals(
        sketches,
        {"instance": "instance", "month": "export_month"},
        [F.sum("n_rows").alias("n_rows"), *estimates],
    )


def estimate_distance_quantiles(links: DataFrame) -> DataFrame:
    """Compute the count and approximate `QUANTILES` of heading distances per report."""
    quantiles = percentile_approx(
        "heading_distance", [*QUANTILES.values()], int(1 / _RANK_ERROR)
    )
    per_report = (
        links.dropna(subset="heading_distance")
        .groupBy("report_file")
        .agg(count("*").alias("n_links"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return per_report.select("report_file", "n_links", *quantile_cols)


def estimate_heavy_hitters(
    past_decisions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return all targets with at least `min_share` of a report's links, and none below half that."""
    if not 0.005 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.005 to 1")
    cutoff = 0.75 * min_share
    top_targets = call_function(
        "approx_top_k",
        col("target_id"),
        lit(int(2 / min_share) + 1),
        lit(_MAX_TRACKED_TARGETS),
    )
    return (
        past_decisions.dropna(subset="target_id")
        .groupBy("report_file")
        .agg(top_targets.alias("heaviest"), count("*").alias("n_report"))
        .select(
            "report_file",
            inline("heaviest").alias("target_id", "n_estimate"),
            "n_report",
        )
        .filter(col("n_estimate") >= cutoff * col("n_report"))
    )
