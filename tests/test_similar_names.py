"""Test that the name similarity join returns the same pairs as a brute-force comparison."""

import random
import string

import pyarrow.parquet as pq
import pytest

from linkaudit.operators import similar_names as search
from linkaudit.operators.similar_names import (
    LARGE_BUCKET_THRESHOLD,
    candidate_pairs,
    similar_names,
)
from tests.support import to_multiset, edit_distance


def generate_names(seed: int, n: int, lengths: range) -> list[str]:
    """Generate variants of a few stems over a small alphabet, so many pairs are near the threshold."""
    rng, alphabet = random.Random(seed), "abé𠮷 "
    stems = [rng.choices(alphabet, k=rng.choice(lengths)) for _ in range(n // 12)]
    names = []
    for stem in rng.choices(stems, k=n):
        chars = list(stem)
        for _ in range(rng.randrange(2 + len(stem) // 6)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        names.append("".join(chars) or "a")
    return names


def brute_force_similar_pairs(
    left_names, right_names, max_distance: float
) -> list[tuple]:
    pairs = ((a, b) for a in set(left_names) for b in set(right_names))
    candidates = (
        (a, b) for a, b in pairs if abs(len(a) - len(b)) / len(a) <= max_distance
    )
    scored_pairs = ((a, b, edit_distance(a, b) / len(a)) for a, b in candidates)
    return [pair for pair in scored_pairs if pair[2] <= max_distance]


def table(spark, names: list[str]):
    return spark.createDataFrame([(name,) for name in names], "name string")


CASES = {
    "short names": (range(1, 40), 300, 0.15, LARGE_BUCKET_THRESHOLD),
    "crowded buckets": (range(5, 30), 300, 0.15, 2),
    "long names": (range(50, 90), 72, 0.15, LARGE_BUCKET_THRESHOLD),
    "wide limit": (range(1, 30), 150, 0.4, LARGE_BUCKET_THRESHOLD),
    "equal names only": (range(1, 10), 60, 0.0, LARGE_BUCKET_THRESHOLD),
}


@pytest.mark.parametrize("case", CASES)
def test_two_table_join_matches_brute_force(spark, case):
    lengths, n, max_distance, bucket_threshold = CASES[case]
    names = generate_names(1, n, lengths)
    left, right = names[::2], names[1::2]
    expected = brute_force_similar_pairs(left, right, max_distance)
    actual_df = similar_names(
        table(spark, left), table(spark, right), max_distance, bucket_threshold
    )
    assert expected and to_multiset(actual_df) == to_multiset(expected)


def test_join_with_long_shared_forename_matches_brute_force(spark):
    rng = random.Random(4)
    surnames = (
        "".join(rng.choices("aeibklmnrst", k=rng.randrange(5, 10))) for _ in range(150)
    )
    names = [f"{surname}, Jean-Baptiste" for surname in surnames]
    expected = brute_force_similar_pairs(names[:50], names[50:], 0.15)
    actual_df = similar_names(
        table(spark, names[:50]), table(spark, names[50:]), crowded_bucket=4
    )
    assert expected and to_multiset(actual_df) == to_multiset(expected)


def test_blocking_prunes_candidates_with_shared_forename(spark):
    rng, n = random.Random(5), 20_000
    surnames = ("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(n))
    names = [f"{surname}, Jean-Baptiste" for surname in surnames]
    assert candidate_pairs(table(spark, names)).count() < 0.07 * n * (n - 1) / 2


@pytest.mark.parametrize("case", ["short names", "crowded buckets", "long names"])
def test_self_join_matches_brute_force(spark, case):
    lengths, n, max_distance, bucket_threshold = CASES[case]
    names = generate_names(2, n * 2 // 3, lengths)
    pairs = brute_force_similar_pairs(names, names, max_distance)
    expected = [
        (a, b, distance) for a, b, distance in pairs if (-len(a), a) < (-len(b), b)
    ]
    actual_df = similar_names(table(spark, names), None, max_distance, bucket_threshold)
    assert expected and to_multiset(actual_df) == to_multiset(expected)


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    rng = random.Random(6)
    monkeypatch.setattr(search, "_ENTRIES_PER_TASK", 1_000, raising=False)
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=21))
        for _ in range(150 * parallelism)
    ]
    n_partitions_small, n_partitions_large = (
        candidate_pairs(
            table(spark, input_names), crowded_bucket=4
        ).rdd.getNumPartitions()
        for input_names in (names[::3], names)
    )
    assert n_partitions_large >= 2 * n_partitions_small > 2 * parallelism


def test_oversized_buckets_preserve_all_pairs(spark):
    # These synthetic names differ in one position, so splitting the bucket cannot separate them.
    names = [f"Martin, {chr(0x4E00 + n)}" for n in range(100)]
    expected = brute_force_similar_pairs(names, names, 0.15)
    actual_df = similar_names(
        table(spark, names), table(spark, names), crowded_bucket=1
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_splitting_large_bucket_adds_no_shuffles(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    n = 3 * LARGE_BUCKET_THRESHOLD
    surnames = ("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(n))
    names_df = table(spark, [f"{surname}, Jean-Baptiste" for surname in surnames])

    def measure_costs(bucket_threshold: int) -> tuple[int, int, int]:
        scratch_dir = tmp_path / str(bucket_threshold)
        monkeypatch.setattr(
            "linkaudit.workspace.shared_folder", lambda _: str(scratch_dir)
        )
        pairs_df = candidate_pairs(names_df, crowded_bucket=bucket_threshold)
        n_shuffles = (
            pairs_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        n_stored = sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.glob("*/part-*")
        )
        return pairs_df.count(), n_shuffles, n_stored

    (split_pairs, split_shuffles, split_stored), (base_pairs, base_shuffles, _) = (
        measure_costs(LARGE_BUCKET_THRESHOLD),
        measure_costs(n),
    )
    assert (
        split_pairs < base_pairs / 10
        and split_shuffles == base_shuffles
        and split_stored < 2 * n
    )
