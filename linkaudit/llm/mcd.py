"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

The estimate is the mean and covariance of the `support` fraction of vectors whose covariance has
the smallest determinant. It is computed with concentration steps, or C-steps (Rousseeuw and
Van Driessen, 1999): select the vectors closest to the current estimate, then refit on them.

Vectors are hash-partitioned into blocks of bounded size, and each block is fitted independently. A
multi-block stratum is initialized from its best block fit and refined by C-steps over all blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, pmod, sqrt, struct, xxhash64

from linkaudit.batches import Rows, map_rows
from linkaudit.operators.skew import lookup_join
from linkaudit.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize,
    add_package_to_worker_path,
)

_ESTIMATE_SCHEMA = "center array<double>, scatter array<double>, log_det double"
_MAX_ITERATIONS = 50
_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class McdSettings:
    """Configuration for the MCD estimator.

    `floors` holds one standard deviation per dimension, used to regularize every covariance (as in
    Boudt et al., 2020) so that a mostly zero feature cannot make it singular. Iteration stops when
    the log-determinant decreases by less than `tolerance`.
    """

    floors: Sequence[float]
    support: float = 0.6
    block_rows: int = 20_000
    tolerance: float = 0.01

    @cached_property
    def consistency(self) -> float:
        """Consistency factor that corrects the covariance of normal data for trimming bias."""
        n_dims = len(self.floors)
        cutoff = chi_square_quantile(self.support, n_dims)
        return self.support / chi_square_cdf(cutoff, n_dims + 2)

    def estimate(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute the center, scatter and log-determinant from a moment matrix.

        `moments` is the sum of (1, x)(1, x)' over the selected vectors.
        """
        means = moments / moments[0, 0]
        center = means[0, 1:]
        covariance = means[1:, 1:] - np.outer(center, center)
        scatter = self.consistency * covariance + np.diag(np.square(self.floors))
        return center, scatter, float(np.linalg.slogdet(scatter)[1])


def fit_mcd(points: DataFrame, settings: McdSettings, min_rows: int) -> DataFrame:
    """Fit an MCD estimate for each `stratum` with at least `min_rows` distinct vectors.

    Returns `n_vectors`, `center` and the flattened `precision` matrix per stratum. `vector` values
    are deduplicated first so that duplicates cannot dominate the estimate.
    """
    add_package_to_worker_path(points.sparkSession)
    points = materialize(points.select("stratum", "vector").distinct(), "vectors")
    stratum_sizes = points.groupBy("stratum").agg(F.count("*").alias("n_vectors"))
    stratum_sizes = materialize(
        stratum_sizes.filter(col("n_vectors") >= min_rows), "strata"
    )
    block_id = pmod(xxhash64("vector"), ceil(col("n_vectors") / settings.block_rows))

    def fit_block(block: pa.Table) -> pa.Table:
        return _fit_block(block, settings)

    blocks = (
        lookup_join(points, stratum_sizes, "stratum", "inner")
        .withColumn("block", block_id)
        .groupBy("stratum", "block")
        .applyInArrow(
            fit_block,
            f"stratum string, n_vectors long, {_ESTIMATE_SCHEMA}, vectors binary",
        )
    )
    blocks = materialize(blocks, "blocks", **LARGE_ROW_PARQUET_OPTIONS)
    is_multi_block = col("n_vectors") > settings.block_rows
    estimates = [blocks.filter(~is_multi_block).drop("vectors")]
    estimates += _run_distributed_c_steps(blocks.filter(is_multi_block), settings)
    return map_rows(
        reduce(DataFrame.unionByName, estimates),
        _invert_scatter,
        "stratum string, n_vectors long, center array<double>, precision array<double>",
    )


def mahalanobis(
    vector_col: str, center_col: str, precision_col: str, n_dims: int
) -> Column:
    """Return the Mahalanobis distance from the fitted center, or null if there is no fit."""
    centered = [col(vector_col)[i] - col(center_col)[i] for i in range(n_dims)]
    terms = (
        a * sum(col(precision_col)[i * n_dims + j] * b for j, b in enumerate(centered))
        for i, a in enumerate(centered)
    )
    return sqrt(F.abs(sum(terms)))


def chi_square_cdf(x: float, dof: int) -> float:
    shape, half_x = dof / 2, x / 2
    term = total = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    for n in count(1):
        term *= half_x / (shape + n)
        total += term
        if term <= total * 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _run_distributed_c_steps(
    blocks: DataFrame, settings: McdSettings
) -> list[DataFrame]:
    """Run C-steps across all blocks of each stratum until that stratum converges.

    Each block pre-aggregates its moments into narrow distance bins, so only those sums are
    shuffled. The next estimate is computed from the nearest bins.
    """
    best_fit = F.min(struct("log_det", "center", "scatter")).alias("best")
    active_estimates = (
        blocks.groupBy("stratum").agg(best_fit).select("stratum", "best.*")
    )
    vectors = blocks.select("stratum", "n_vectors", "vectors")
    moment_indices = range((len(settings.floors) + 1) ** 2)
    moment_sums = array(*(F.sum(col("moments")[i]) for i in moment_indices))
    key_schema = "stratum string, n_vectors long"
    results = []
    has_active_strata = not blocks.isEmpty()
    while has_active_strata:
        bins = map_rows(
            vectors.join(active_estimates, "stratum"),
            _moments_by_distance,
            f"{key_schema}, log_det double, bin long, moments array<double>",
        )
        bins = bins.groupBy("stratum", "n_vectors", "log_det", "bin").agg(moment_sums)
        updated = map_rows(
            bins.repartition("stratum").sortWithinPartitions("stratum", "bin"),
            partial(
                _update_estimates,
                settings=settings,
                is_last=len(results) + 1 == _MAX_ITERATIONS,
            ),
            f"{key_schema}, {_ESTIMATE_SCHEMA}, converged boolean",
        )
        updated = materialize(updated, "estimates")
        results.append(updated.filter("converged").drop("converged"))
        active_estimates = updated.filter(~col("converged")).select(
            *active_estimates.columns
        )
        has_active_strata = not active_estimates.isEmpty()
    return results


def _fit_block(block: pa.Table, settings: McdSettings) -> pa.Table:
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    vectors = vectors[np.lexsort(vectors.T)]
    median = np.median(vectors, axis=0)
    deviation = np.median(np.abs(vectors - median), axis=0) + settings.floors
    initial_fits = [
        (median, np.diag(np.square(deviation))),
        settings.estimate(_moments(vectors))[:2],
    ]
    rng = np.random.default_rng(0)
    for _ in range(4):
        subset = rng.choice(vectors, vectors.shape[1] + 1)
        initial_fits.append(settings.estimate(_moments(subset))[:2])
    fits = (
        _run_local_c_steps(vectors, center, scatter, settings)
        for center, scatter in initial_fits
    )
    center, scatter, log_det = min(fits, key=itemgetter(2))
    stratum = block.select(["stratum", "n_vectors"]).slice(0, 1).to_pylist()[0]
    estimate = {"center": center, "scatter": scatter.ravel(), "log_det": log_det}
    return pa.Table.from_pylist([{**stratum, **estimate, "vectors": vectors.tobytes()}])


def _run_local_c_steps(
    vectors: np.ndarray, center: np.ndarray, scatter: np.ndarray, settings: McdSettings
) -> tuple[np.ndarray, np.ndarray, float]:
    n_support = math.ceil(settings.support * len(vectors))
    prev_log_det = math.inf
    for _ in range(_MAX_ITERATIONS):
        nearest = np.argpartition(
            _squared_distances(vectors, center, scatter), n_support - 1
        )[:n_support]
        center, scatter, log_det = settings.estimate(_moments(vectors[nearest]))
        if prev_log_det - log_det < settings.tolerance:
            break
        prev_log_det = log_det
    return center, scatter, log_det


def _moments_by_distance(blocks: Rows) -> Rows:
    for stratum, n_vectors, vector_bytes, log_det, center, scatter in blocks:
        vectors = np.frombuffer(vector_bytes).reshape(-1, len(center))
        distances = _squared_distances(
            vectors, np.array(center), _to_square_matrix(scatter)
        )
        bins = (np.log2(distances + 1e-9) * _BINS_PER_DOUBLING // 1).astype(int)
        for bin_id in np.unique(bins).tolist():
            yield stratum, n_vectors, log_det, bin_id, _moments(
                vectors[bins == bin_id]
            ).ravel()


def _update_estimates(ranges: Rows, settings: McdSettings, is_last: bool) -> Rows:
    for (stratum, n_vectors, prev_log_det), rows in groupby(
        ranges, itemgetter(0, 1, 2)
    ):
        moments = np.array([row[-1] for row in rows])
        bin_sizes = moments[:, 0]
        # Weight the boundary bin by the fraction of it needed to reach the support size.
        remaining = math.ceil(settings.support * n_vectors) - (
            np.cumsum(bin_sizes) - bin_sizes
        )
        weights = np.clip(remaining / bin_sizes, 0, 1)
        center, scatter, log_det = settings.estimate(
            _to_square_matrix(weights @ moments)
        )
        converged = is_last or abs(prev_log_det - log_det) < settings.tolerance
        yield stratum, n_vectors, center, scatter.ravel(), log_det, converged


def _invert_scatter(estimates: Rows) -> Rows:
    for stratum, n_vectors, center, scatter, _ in estimates:
        yield stratum, n_vectors, center, np.linalg.inv(
            _to_square_matrix(scatter)
        ).ravel()


def _squared_distances(
    vectors: np.ndarray, center: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    centered = vectors - center
    return np.abs(np.einsum("ij,ij->i", centered @ np.linalg.inv(scatter), centered))


def _moments(vectors: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return augmented.T @ augmented


def _to_square_matrix(values: Sequence[float]) -> np.ndarray:
    return np.reshape(values, (math.isqrt(len(values)), -1))
