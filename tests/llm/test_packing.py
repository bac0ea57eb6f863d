"""Tests that sequence packing places every token exactly once and minimizes slack per window."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkaudit.errors import InputError
from linkaudit.llm.bin_slack import find_min_slack_window, plan_windows
from linkaudit.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from linkaudit.llm.queries import packed_pieces
from linkaudit.llm.tokens import pack_ids
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, read_rows


def validate_and_group_sequences(pieces, capacity: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@given(st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_min_slack_window_matches_brute_force(lengths):
    *other_lengths, longest = sorted(lengths)
    subset_sums = (
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(other_lengths, n)
    )
    selected_counts = find_min_slack_window(sorted(set(lengths)), Counter(lengths), 30)
    assert selected_counts <= Counter(lengths)
    assert sum(selected_counts.elements()) == max(
        total for total in subset_sums if total <= 30
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_covers_all_pieces_with_bounded_pattern_count(histogram):
    patterns = list(plan_windows(histogram, 64))
    placed_counts = Counter()
    for counts, repeats in patterns:
        assert sum(length * n for length, n in counts.items()) <= 64
        placed_counts.update({length: n * repeats for length, n in counts.items()})
    assert placed_counts == histogram and len(patterns) <= 64 * 8


def test_plan_uses_fewer_windows_than_first_fit_decreasing():
    patterns = plan_windows(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert sum(repeats for _, repeats in patterns) == 2


def test_packing_round_trips_edge_case_and_duplicate_rows(
    spark, as_if_large, vocabulary, library_ids
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n % 40, n % 40)) for n in range(200, 500)),
    ]
    rows += [(3, "a b")] * 200
    placed_df = place_pieces(
        split_into_pieces(documents(spark, rows), vocabulary, 2, 100), 100
    )
    sequences = validate_and_group_sequences(placed_df.collect(), 100)
    assembled = {
        row.sequence_id: row for row in assemble_sequences(placed_df, 9, 100).collect()
    }

    expected = []
    for doc_id, text, *_ in rows:
        ids = [*library_ids(text), 2]
        piece_starts = range(0, len(ids), 100)
        expected += [
            (doc_id, start, len(ids), pack_ids(ids[start : start + 100]))
            for start in piece_starts
        ]
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            bytes(assembled[n].ids[4 * p.offset :][: 4 * p.length]),
        )
        for n, pieces in enumerate(sequences)
        for p in pieces
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(row.n_tokens for row in assembled.values()) > 0.99 * 100 * len(sequences)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (0, 1, 2, pack_ids([6, 7])),
        (0, 0, 1, pack_ids([5])),
        (1, 0, 4, pack_ids([1] * 4)),
    ]
    placed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert to_multiset(
        assemble_sequences(placed_df, pad_id=9, capacity=8)
    ) == to_multiset(
        [
            (0, 3, [0, 1], pack_ids([5, 6, 7, 9, 9, 9, 9, 9])),
            (1, 4, [0], pack_ids([1] * 4)),
        ]
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark, vocabulary):
    assert (
        place_pieces(split_into_pieces(documents(spark, []), vocabulary, 2)).collect()
        == []
    )
    with pytest.raises(InputError, match="1 pieces"):
        place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )


def test_packs_sample_corpus(spark, medium_tables, library_ids):
    rows = read_rows(medium_tables, "documents")
    ids_by_doc = {row["doc_id"]: [*library_ids(row["text"]), 2] for row in rows}
    pieces = packed_pieces(spark, medium_tables).collect()
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_ids(expected_ids))
    assert len(validate_and_group_sequences(pieces, 4096)) <= 1.01 * n_tokens / 4096 + 1
