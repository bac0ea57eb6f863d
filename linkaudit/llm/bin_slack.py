"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of chunk lengths.

The plan depends only on the number of chunks of each length, so its size and computation time
are bounded by the window capacity, regardless of corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Chunk counts by length for one window, and the number of windows that use this pattern."""

    counts: Mapping[int, int]
    repeats: int


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover every chunk exactly once.

    Each is the fullest window containing the longest remaining chunk (Fleszar and Hindi, 2002),
    repeated while enough chunks remain. The count for one of its lengths then drops below
    `capacity` and is at least halved, so there are O(capacity * log(capacity)) patterns.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        counts = find_min_slack_window(lengths, remaining, capacity)
        repeats = min(remaining[length] // n for length, n in counts.items())
        for length, n in counts.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(counts, repeats)


def find_min_slack_window(
    lengths: Sequence[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Return chunk counts for the minimum-slack window that contains the longest chunk.

    `lengths` must be sorted ascending. Solves subset sum with a bitset, where bit s is set if some
    chunks sum to s. Long chunks are tried first to save short ones for harder-to-fill windows.
    """
    counts = Counter({lengths[-1]: 1})
    free_capacity = capacity - lengths[-1]
    capacity_mask = (2 << free_capacity) - 1
    reachable_sums, steps = 1, []
    for index in reversed(range(bisect_right(lengths, free_capacity))):
        length = lengths[index]
        for n in _binary_split(
            min(remaining[length] - counts[length], free_capacity // length)
        ):
            steps.append((length, n, reachable_sums))
            reachable_sums |= (reachable_sums << length * n) & capacity_mask
        if reachable_sums >> free_capacity:
            break
    total = reachable_sums.bit_length() - 1
    for length, n, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            counts[length] += n
            total -= length * n
    return counts


def _binary_split(count: int) -> Iterator[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to `count`."""
    group_size = 1
    while count > 0:
        yield min(group_size, count)
        count -= group_size
        group_size *= 2
