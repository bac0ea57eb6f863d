"""Tests that SimHash near-duplicate groups match a brute-force pairwise fingerprint comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from linkaudit.llm.gray_index import find_close_pairs, gray_rank, link_fingerprints
from linkaudit.llm.queries import near_duplicate_groups
from linkaudit.llm.simhash import group_near_duplicates
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import LARGE_INPUT_CONF, to_multiset, read_rows, session_settings


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, max_distance: int = 3) -> dict[int, frozenset]:
    nodes = set(fingerprints)
    pairs = ((a, b) for a in nodes for b in nodes)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_connected_components(nodes, edges)


def expected_rows(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    groups = reference_clusters(fingerprint for _, fingerprint in doc_fingerprints)

    def get_min_doc_id(group: frozenset) -> int | None:
        return min(
            (
                i
                for i, fingerprint in doc_fingerprints
                if fingerprint in group and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_random_walk_fingerprints(seed: int) -> set[int]:
    """Generate random walks that flip a few bits per step, so many pairs hit the Hamming threshold."""
    rng, fingerprints = random.Random(seed), set()
    for fingerprint in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(9))]:
        for _ in range(50):
            fingerprints.add(to_signed_int64(fingerprint))
            for _ in range(rng.randint(1, 5)):
                fingerprint ^= 1 << rng.choice([rng.randrange(64), rng.randrange(12)])
    return fingerprints


@pytest.mark.parametrize(
    "max_distance, segment_rows", [(3, 10_000), (3, 7), (4, 40), (0, 40)]
)
def test_index_matches_reference_clusters_across_segment_sizes(
    spark, as_if_large, max_distance, segment_rows
):
    fingerprints = generate_random_walk_fingerprints(segment_rows)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, segment_rows).collect()
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, max_distance
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(2**11).toDF("fingerprint")
    assert 2**11 - 1 <= link_fingerprints(cluster_df, 3, 10_000).count() <= 4 * 2**11


def test_tree_search_matches_brute_force():
    left, right = np.random.default_rng(0).integers(0, 2**12, (2, 301), dtype=np.uint64)
    actual = {
        pair for a, b in find_close_pairs(left, right[:77], 2, 16) for pair in zip(a, b)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right[:77]) <= 2))
    )


def test_gray_rank_inverts_gray_code(spark):
    rank = xxhash64("id")
    gray_code = rank.bitwiseXOR(shiftrightunsigned(rank, 1))
    assert spark.range(100).filter(gray_rank(gray_code) != rank).isEmpty()


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF], ids=["plain", "salted"])
def test_groups_edge_case_rows_and_transitive_near_duplicates(spark, settings):
    words = generate_text(1, 900).split()
    chain = [(60 - n, " ".join(["new"] * n + words[2 * n :])) for n in range(30)]
    rows = [
        *make_edge_case_rows(),
        *chain,
        *((n, chain[0][1].upper()) for n in range(300, 400)),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), group)
        for doc_id, fingerprint, group in expected_rows(rows)
    ]
    with session_settings(spark, settings):
        assert to_multiset(
            group_near_duplicates(documents(spark, rows))
        ) == to_multiset(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_reference_on_sample_corpus(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_rows(rows)
    ]
    assert to_multiset(near_duplicate_groups(spark, small_tables)) == to_multiset(
        expected
    )
