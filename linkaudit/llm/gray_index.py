"""An exact Hamming self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Neighbors in Gray order share most of their bits. The bits that two neighbors share are factored
into a parent node as a mask and a pattern, recursively up the tree. If two nodes differ at a bit
covered by both masks, so do all their members, so a node pair is pruned as soon as those
differences exceed the distance threshold (based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Fingerprints within distance k match on at least one of k + 1 bit blocks. The index is therefore
built k + 1 times, each with a different block rotated to the front as an exact-match prefix.
Matching fingerprints then sort close together, so each task needs only its own range partition.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    shiftrightunsigned,
)

from linkaudit.batches import Rows, map_rows
from linkaudit.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize,
    add_package_to_worker_path,
)

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_BITS = 64
_NODE_PAIR_BATCH_SIZE = 1 << 16
_SEGMENT_KEYS = ("rotation", "lead", "first", "mask")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_rows: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all close pairs.

    `fingerprints` must contain distinct `fingerprint` values. The sorted codes are split into
    segments of at most `segment_rows`, even if more share a prefix. Segments are the index's root
    nodes: each is searched against itself and against any segment that the masks cannot prune.
    Each search returns a spanning forest, so a dense cluster yields no more edges than members.
    """
    add_package_to_worker_path(fingerprints.sparkSession)
    width = _BITS // (max_distance + 1)
    rotations = lit([block * width for block in range(max_distance + 1)])
    rotated = fingerprints.select(
        explode(rotations).alias("rotation"), "fingerprint"
    ).selectExpr(
        "rotation",
        f"(fingerprint << rotation) | (fingerprint >>> ({_BITS} - rotation)) AS code",
    )
    sorted_codes = (
        rotated.withColumn("rank", gray_rank(col("code")))
        .repartitionByRange("rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
    )
    segments = sorted_codes.select("rotation", "code").mapInArrow(
        partial(_split_into_segments, width=width, segment_rows=segment_rows),
        ", ".join(f"{name} long" for name in _SEGMENT_KEYS) + ", codes binary",
    )
    segments = materialize(segments, "segments", **LARGE_ROW_PARQUET_OPTIONS)
    self_pairs = segments.select(
        "rotation", "codes", lit(None).cast("binary").alias("other_codes")
    )
    forests = map_rows(
        self_pairs.unionByName(_find_close_segment_pairs(segments, max_distance)),
        partial(_search_segments, width=width, max_distance=max_distance),
        "node array<long>, other array<long>",
    )
    return forests.select(inline(arrays_zip("node", "other")))


def gray_rank(code: Column) -> Column:
    """Return the position of a bit pattern in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def find_component_roots(
    n_nodes: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    for a, b in pairs:
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, width: int
) -> Pairs:
    """Yield index pairs of Gray-sorted codes within `max_distance` that share a `width`-bit prefix.

    Both trees are traversed together. If `left` is `right`, each pair is yielded only once.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = left_levels if left is right else _build_tree_levels(right, height)
    prefix_mask = np.uint64(2**_BITS - 2 ** (_BITS - width))
    root = np.zeros(1, np.int64)
    stack = [(height, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, a, b, counted_mask, distance = stack.pop()
        (left_masks, left_bits), (right_masks, right_bits) = (
            left_levels[level],
            right_levels[level],
        )
        shared_mask = left_masks[a] & right_masks[b]
        diff_bits = (left_bits[a] ^ right_bits[b]) & shared_mask & ~counted_mask
        distance = distance + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distance <= max_distance) & (diff_bits & prefix_mask == 0)
        )
        if level == 0:
            yield a[candidates], b[candidates]
            continue
        a = (2 * a[candidates, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[candidates, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (a < len(left_levels[level - 1][0])) & (
            b < len(right_levels[level - 1][0])
        )
        children = np.flatnonzero(in_bounds & (a <= b) if left is right else in_bounds)
        for start in range(0, len(children), _NODE_PAIR_BATCH_SIZE):
            batch = children[start : start + _NODE_PAIR_BATCH_SIZE]
            parents = candidates[batch // 4]
            stack.append(
                (level - 1, a[batch], b[batch], shared_mask[parents], distance[parents])
            )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's masks and patterns, leaves first. Node i has children 2i and 2i + 1."""
    levels = [(~np.zeros_like(codes), codes)]
    for _ in range(height):
        masks, bits = levels[-1]
        even = np.arange(0, len(masks), 2)
        odd = np.minimum(even + 1, len(masks) - 1)
        shared_mask = masks[even] & masks[odd] & ~(bits[even] ^ bits[odd])
        levels.append((shared_mask, bits[even] & shared_mask))
    return levels


def _find_close_segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return the codes of same-prefix segment pairs whose masked bits are within `max_distance`."""
    other_segments = segments.withColumnsRenamed(
        {n: f"other_{n}" for n in ("first", "mask", "codes")}
    )
    pairs = (
        segments.drop("codes")
        .join(other_segments.drop("other_codes"), ["rotation", "lead"])
        .filter("first < other_first")
        .filter(
            f"bit_count((first ^ other_first) & mask & other_mask) <= {max_distance}"
        )
        .select("rotation", "first", "other_first")
    )
    return (
        pairs.join(segments, ["rotation", "first"])
        .join(other_segments, ["rotation", "other_first"])
        .select("rotation", "codes", "other_codes")
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int, segment_rows: int
) -> Iterator[pa.RecordBatch]:
    for rotation, codes in _batch_by_rotation(batches, segment_rows):
        prefixes = codes >> (_BITS - width)
        # Only a batch's first and last prefixes can continue in another batch. Give them their
        # own segments, so that the codes in between need no cross-segment comparison.
        boundaries = np.flatnonzero(prefixes[1:] != prefixes[:-1]) + 1
        for members in np.split(codes, sorted({*boundaries[:1], *boundaries[-1:]})):
            first = members[0]
            mask = ~np.bitwise_or.reduce(members ^ first)
            keys = zip(
                _SEGMENT_KEYS,
                map(int, (rotation, first >> (_BITS - width), first, mask)),
            )
            yield pa.RecordBatch.from_pylist(
                [{**dict(keys), "codes": members.tobytes()}]
            )


def _batch_by_rotation(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batches of up to `max_rows` consecutive codes with the same rotation."""
    current_rotation = None
    buffer = np.empty(0, np.int64)
    for batch in batches:
        rotations, codes = (column.to_numpy() for column in batch.columns)
        for rotation in np.unique(rotations):
            if rotation != current_rotation and len(buffer):
                yield current_rotation, buffer
                buffer = buffer[:0]
            current_rotation = rotation
            buffer = np.concatenate([buffer, codes[rotations == rotation]])
            while len(buffer) >= max_rows:
                yield current_rotation, buffer[:max_rows]
                buffer = buffer[max_rows:]
    if len(buffer):
        yield current_rotation, buffer


def _search_segments(searches: Rows, width: int, max_distance: int) -> Rows:
    for rotation, codes, other_codes in searches:
        left = right = members = np.frombuffer(codes, np.uint64)
        if other_codes is not None:
            right = np.frombuffer(other_codes, np.uint64)
            members = np.concatenate([left, right])
        right_offset = len(members) - len(right)
        pairs = find_close_pairs(left, right, max_distance, width)
        roots = find_component_roots(
            len(members), ((a, right_offset + b) for a, b in pairs)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        fingerprints = (
            members >> rotation | members << (_BITS - rotation) % _BITS
        ).view(np.int64)
        yield fingerprints[non_roots], fingerprints[roots[non_roots]]
