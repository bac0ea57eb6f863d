"""Generate candidate pairs of names that share a bucket within one Spark partition.

Each entry has a `bucket`, a `name`, a `budget` (maximum edit distance), letter bitmasks, and a
`gap`: the probe's length minus the length of the names it searches for, or null for an indexed
name. Throughout this module, `probes` and `indexed` are arrays of row indices into the entries.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

PAIRS_SCHEMA = "name string, budget int, other string"
OCCURRENCE_FIELDS = ("once", "twice", "thrice")
# Segmentation weight of a position where all names have the same character.
MIN_WEIGHT = 0.01

IndexArrayPair = tuple[np.ndarray, np.ndarray]

_PAIR_BATCH_SIZE = 1 << 16
_HASH_FACTOR = 0x9E3779B97F4A7C15


def pair_entries(
    batches: Iterable[pa.RecordBatch], crowded_bucket: int, screened: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's pairs as `PAIRS_SCHEMA`, prefiltered by letter counts if `screened`."""
    batches = list(batches)
    if not batches:
        return
    entries = pa.concat_batches(batches)
    batches.clear()
    names = entries["name"]
    buckets = np.asarray(entries["bucket"])
    budgets = np.asarray(entries["budget"])
    is_probe = np.asarray(entries["gap"].is_valid())
    gaps = np.asarray(entries["gap"].fill_null(0))
    letter_masks = [
        np.asarray(entries[field]).view(np.uint64) for field in OCCURRENCE_FIELDS
    ]
    probes = np.flatnonzero(is_probe)
    indexed = np.flatnonzero(~is_probe)
    groups = _group_by_key(probes, buckets[probes], indexed, buckets[indexed])
    groups = _split_large_groups(groups, names, budgets, crowded_bucket)

    # A substitution flips at most two signature bits; an insertion or deletion flips at most one.
    once, twice, thrice = letter_masks
    signatures = once ^ (twice << 32 | twice >> 32) ^ (thrice << 16 | thrice >> 48)
    max_hamming = (
        2 * budgets - abs(gaps) if screened else np.full(len(gaps), 64)
    ).astype(np.uint8)
    n_letters = sum(map(np.bitwise_count, letter_masks))
    for left, right in _batch_pairs(
        _filter_by_hamming_distance(groups, signatures, max_hamming)
    ):
        if screened:
            # Each unmatched letter requires one edit.
            n_shared = sum(
                np.bitwise_count(masks[left] & masks[right]) for masks in letter_masks
            )
            in_budget = (
                np.maximum(n_letters[left], n_letters[right]) - n_shared
                <= budgets[left]
            )
            left, right = left[in_budget], right[in_budget]
        yield pa.record_batch(
            {
                "name": names.take(left),
                "budget": budgets[left],
                "other": names.take(right),
            }
        )


def _group_by_key(
    probes: np.ndarray,
    probe_keys: np.ndarray,
    indexed: np.ndarray,
    index_keys: np.ndarray,
) -> Iterator[IndexArrayPair]:
    """Yield the probe rows and indexed rows for each key present on both sides."""
    probe_order = np.argsort(probe_keys)
    index_order = np.argsort(index_keys)
    probes, probe_keys, indexed = (
        probes[probe_order],
        probe_keys[probe_order],
        indexed[index_order],
    )
    keys, offsets, sizes = np.unique(
        index_keys[index_order], return_index=True, return_counts=True
    )
    starts, stops = (
        np.searchsorted(probe_keys, keys, side) for side in ("left", "right")
    )
    bounds = np.column_stack([starts, stops, offsets, offsets + sizes])[starts < stops]
    for probe_start, probe_stop, index_start, index_stop in bounds.tolist():
        yield probes[probe_start:probe_stop], indexed[index_start:index_stop]


def _split_large_groups(
    groups: Iterable[IndexArrayPair],
    names: pa.Array,
    budgets: np.ndarray,
    crowded_bucket: int,
) -> Iterator[IndexArrayPair]:
    """Recursively split oversized groups while each split at least halves the candidate pairs."""
    for probes, indexed in groups:
        if len(indexed) > crowded_bucket:
            subgroups = _split_by_segment(
                probes, indexed, names, int(budgets[probes].max())
            )
            if 2 * sum(len(a) * len(b) for a, b in subgroups) <= len(probes) * len(
                indexed
            ):
                yield from _split_large_groups(
                    subgroups, names, budgets, crowded_bucket
                )
                continue
        yield probes, indexed


def _split_by_segment(
    probes: np.ndarray, indexed: np.ndarray, names: pa.Array, budget: int
) -> list[IndexArrayPair]:
    """Split names into `budget` + 1 equally selective segments and group by matching segment."""
    (probe_chars, probe_lengths), (index_chars, index_lengths) = _code_points(
        names, probes
    ), _code_points(names, indexed)
    if np.ptp(index_lengths):
        # Indexed names of different lengths share a group only after a bucket hash collision.
        return [(probes, indexed)]
    char_counts = (np.unique(column, return_counts=True)[1] for column in index_chars.T)
    weights = MIN_WEIGHT - np.log(
        [np.square(n / len(indexed)).sum() for n in char_counts]
    )
    cumulative_weights = (np.cumsum(weights) - weights / 2) / weights.sum()
    boundaries = np.searchsorted(
        cumulative_weights * (budget + 1), np.arange(budget + 2)
    )

    gaps = probe_lengths - index_lengths[0]
    probe_rows = []
    probe_keys = []
    index_keys = []
    for segment, (start, end) in enumerate(pairwise(boundaries)):
        factors = np.cumprod(np.full(end - start, _HASH_FACTOR, np.uint64))
        index_keys.append(index_chars[:, start:end] @ factors + segment)
        # Pigeonhole principle: some unedited segment has no more edits than segments on each side.
        for shift in range(
            -min(segment, start), min(segment, probe_chars.shape[1] - end) + 1
        ):
            valid = (abs(gaps - shift) <= budget - segment) & (
                end + shift <= probe_lengths
            )
            probe_rows.append(probes[valid])
            probe_keys.append(
                probe_chars[valid, start + shift : end + shift] @ factors + segment
            )
    return list(
        _group_by_key(
            *map(
                np.concatenate,
                (probe_rows, probe_keys, [indexed] * len(index_keys), index_keys),
            )
        )
    )


def _code_points(names: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded code point matrix with one row per selected name, and their lengths."""
    texts = names.take(rows).to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64)
    return (
        np.array(texts, f"U{lengths.max()}").view(np.uint32).reshape(len(texts), -1),
        lengths,
    )


def _filter_by_hamming_distance(
    groups: Iterable[IndexArrayPair], signatures: np.ndarray, max_hamming: np.ndarray
) -> Iterator[IndexArrayPair]:
    """Yield each group's pairs whose signatures are within the probe's Hamming distance limit."""
    for probes, indexed in groups:
        index_signatures = signatures[indexed]
        chunk_size = max(1, _PAIR_BATCH_SIZE // len(indexed))
        for offset in range(0, len(probes), chunk_size):
            chunk = probes[offset : offset + chunk_size]
            within_limit = (
                np.bitwise_count(signatures[chunk][:, None] ^ index_signatures)
                <= max_hamming[chunk][:, None]
            )
            rows, columns = np.divmod(np.flatnonzero(within_limit), len(indexed))
            if len(rows):
                yield chunk[rows], indexed[columns]


def _batch_pairs(pairs: Iterable[IndexArrayPair]) -> Iterator[IndexArrayPair]:
    """Concatenate small chunks of pairs into larger batches."""
    buffer, n_buffered = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
