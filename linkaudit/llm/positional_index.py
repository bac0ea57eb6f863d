"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each row is a segment holding the postings for a few
megabytes of documents. Even the most frequent term's posting list is therefore distributed, and
neither indexing nor searching shuffles postings. Words are runs of letters, digits and non-ASCII
characters, with A-Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    monotonically_increasing_id,
    posexplode,
)

from linkaudit.batches import batch_by_size, map_rows
from linkaudit.errors import InputError
from linkaudit.llm.texts import normalize_ascii, null_to_empty, prepare_text_rows, utf8
from linkaudit.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize,
    save_parquet,
    add_package_to_worker_path,
)

_MATCH_SCHEMA = "segment long, ordinal int, item_id string, start long, stop long"
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 19


class Phrases(NamedTuple):
    """A compiled block of query items.

    `windows` holds one pair per window width: a matrix of term IDs and the item index of each row.
    """

    item_ids: pa.Array
    terms: pa.Array
    windows: list[tuple[np.ndarray, np.ndarray]]


def build_index(
    documents: DataFrame, folder: str | None = None, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Index every word of each `text` and write the result to a new `folder` or temporary storage.

    Each `segment` row holds its `doc_ids` with their `n_words`, its `terms` with their `counts`,
    and `gaps`, the delta-encoded positions in term order. Documents are never split across
    segments, and null text has no words.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    segments = map_rows(
        prepare_text_rows(documents),
        lambda rows: map(_index_segment, batch_by_size(rows, segment_bytes)),
        f"doc_ids array<{id_type}>, n_words array<long>, terms binary, counts binary, gaps binary",
    ).withColumn("segment", monotonically_increasing_id())
    if folder:
        return save_parquet(segments, folder, **LARGE_ROW_PARQUET_OPTIONS)
    return materialize(segments, "postings", **LARGE_ROW_PARQUET_OPTIONS)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for each indexed document, keyed by `segment` and `ordinal`."""
    exploded_docs = posexplode(arrays_zip("doc_ids", "n_words")).alias(
        "ordinal", "document"
    )
    return index.select("segment", exploded_docs).select(
        "segment",
        "ordinal",
        col("document.doc_ids").alias("doc_id"),
        "document.n_words",
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find document spans matching any `window` consecutive words of an item (`item_id`, `text`).

    An item shorter than `window` forms a single window; an item with no words has none. Up to
    `slop` other words may appear between a window's words, which must stay in order; only the
    shortest such spans are matched. Adjacent or overlapping matches are merged into one row with
    `segment`, `ordinal`, `item_id` as a string (empty for null), and the word positions `start`
    (inclusive) and `stop` (exclusive).

    Items are broadcast in blocks of `block_bytes`, and the index is scanned once per block. Matches
    are materialized before the next broadcast, so no node holds more than one block at a time.
    """
    if window < 1 or slop < 0:
        raise InputError("a window needs a word at least, and slop cannot be negative")
    spark = index.sparkSession
    add_package_to_worker_path(spark)
    postings = index.select("segment", "n_words", "terms", "counts", "gaps")
    item_rows = items.select(null_to_empty("item_id"), utf8("text")).toLocalIterator()
    results = []
    for block in batch_by_size(item_rows, block_bytes):
        phrases = spark.sparkContext.broadcast(_compile_phrases(block, window))
        matches = postings.mapInArrow(
            partial(_search_segments, phrases=phrases, slop=slop), _MATCH_SCHEMA
        )
        results.append(materialize(matches, "matches"))
        phrases.destroy()
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], _MATCH_SCHEMA)
    )


class Postings:
    """A segment's postings as sorted keys: term ID in the high bits, position in the low bits."""

    def __init__(self, counts: np.ndarray, gaps: np.ndarray):
        self.counts = counts.astype(np.int64)
        self._firsts = np.cumsum(self.counts) - self.counts
        self._positions = np.cumsum(gaps, dtype=np.uint32)
        prefixes = np.repeat(np.arange(len(counts)) << _POSITION_BITS, self.counts)
        # Sentinels at both ends belong to no term and let lookups skip bounds checks.
        self._keys = np.concatenate([[-(2**62)], prefixes | self._positions, [2**62]])

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `terms` and the position for every posting of the given terms."""
        counts = self.counts[terms]
        indices = np.repeat(np.arange(len(terms)), counts)
        offsets = self._firsts[terms] - (np.cumsum(counts) - counts)
        return indices, self._positions[
            np.arange(len(indices)) + offsets[indices]
        ].astype(np.int64)

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given position.

        If there is none, the result is past the end of the segment.
        """
        prefixes = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, prefixes + np.maximum(positions, 0))]
            - prefixes
        )

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        prefixes = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, prefixes + positions) - 1] - prefixes
        )


def match_windows(
    postings: Postings, windows: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the window indices, start positions and stop positions of all matches in a segment.

    Each row of `windows` holds IDs of terms present in the segment. Candidate starts are the
    positions of a window's rarest term minus its offset in the window. The remaining terms, from
    rarest to most frequent, filter out candidates where they do not occur at the expected offset.
    """
    rarity_order = np.argsort(postings.counts[windows], axis=1, kind="stable")
    terms = np.take_along_axis(windows, rarity_order, axis=1)
    window_ids, positions = postings.expand(terms[:, 0])
    starts = positions - rarity_order[window_ids, 0]
    for rank in range(1, windows.shape[1]):
        expected = starts + rarity_order[window_ids, rank]
        is_match = (
            postings.next_from(terms[window_ids, rank], expected - slop)
            <= expected + slop
        )
        window_ids = window_ids[is_match]
        starts = starts[is_match]
    if not slop:
        yield np.array([window_ids, starts, starts + windows.shape[1]])
        return
    for shift in range(slop + 1):
        yield _find_shortest_spans(postings, windows, window_ids, starts - shift, slop)


def _find_shortest_spans(
    postings: Postings,
    windows: np.ndarray,
    window_ids: np.ndarray,
    scan_starts: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Scan forward to each window's earliest end, then backward to its latest start."""
    width = windows.shape[1]
    stops = scan_starts
    limits = scan_starts + width + slop
    for offset in range(width):
        stops = postings.next_from(windows[window_ids, offset], stops) + 1
        in_range = stops <= limits
        window_ids = window_ids[in_range]
        stops = stops[in_range]
        limits = limits[in_range]
    starts = stops
    for offset in reversed(range(width)):
        starts = postings.last_before(windows[window_ids, offset], starts)
    return np.array([window_ids, starts, stops])


def _dictionary_encode_words(
    texts: Iterable[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term ID of each word in order, and the word count per text."""
    normalized = pa.array(
        [normalize_ascii(text).strip() or None for text in texts], pa.binary()
    )
    word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    n_words = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return encoded.dictionary.view(pa.binary()), encoded.indices.to_numpy(), n_words


def _index_segment(rows: list[tuple]) -> tuple:
    doc_ids, texts = zip(*rows)
    terms, term_ids, n_words = _dictionary_encode_words(texts)
    keys = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    )
    gaps = np.diff(keys, prepend=0).astype("<u4")
    counts = np.bincount(term_ids).astype("<u4")
    joined_terms = pc.binary_join(
        pa.ListArray.from_arrays([0, len(terms)], terms), b" "
    )[0].as_py()
    return list(doc_ids), n_words, joined_terms, counts.tobytes(), gaps.tobytes()


def _compile_phrases(items: list[tuple], window: int) -> Phrases:
    item_ids, texts = zip(*items)
    terms, term_ids, n_words = _dictionary_encode_words(map(bytes, texts))
    windows_by_width = defaultdict(list)
    for item_index, words in enumerate(np.split(term_ids, np.cumsum(n_words)[:-1])):
        if width := min(window, len(words)):
            windows = sliding_window_view(words, width)
            windows_by_width[width].append(
                np.insert(windows, width, item_index, axis=1)
            )
    distinct = (
        np.unique(np.concatenate(rows), axis=0) for rows in windows_by_width.values()
    )
    return Phrases(
        pa.array(item_ids), terms, [(rows[:, :-1], rows[:, -1]) for rows in distinct]
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], phrases: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            segment, n_words, terms, counts, gaps = (
                c[row].as_py() for c in batch.columns
            )
            postings = Postings(
                np.frombuffer(counts, "<u4"), np.frombuffer(gaps, "<u4")
            )
            segment_terms = pc.split_pattern(pa.array([terms]), " ").flatten()
            doc_offsets = np.cumsum([0, *n_words])
            spans = _item_spans(
                postings, segment_terms, doc_offsets, phrases.value, slop
            )
            items, ordinals, starts, stops = _merge_spans(
                np.hstack([np.empty((4, 0), int), *spans])
            )
            yield pa.record_batch(
                {
                    "segment": np.full(len(items), segment),
                    "ordinal": ordinals.astype(np.int32),
                    "item_id": phrases.value.item_ids.take(items),
                    "start": starts - doc_offsets[ordinals],
                    "stop": stops - doc_offsets[ordinals],
                }
            )


def _item_spans(
    postings: Postings,
    segment_terms: pa.Array,
    doc_offsets: np.ndarray,
    phrases: Phrases,
    slop: int,
) -> Iterator[np.ndarray]:
    """Yield (item, document, start, stop) spans, processing candidates in bounded batches."""
    query_term_ids = pc.index_in(segment_terms, phrases.terms).fill_null(-1).to_numpy()
    segment_term_ids = np.full(len(phrases.terms), -1, np.int32)
    segment_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
        query_term_ids >= 0
    )
    for windows, items in phrases.windows:
        windows = segment_term_ids[windows]
        has_all_terms = (windows >= 0).all(axis=1)
        windows = windows[has_all_terms].astype(np.int64)
        items = items[has_all_terms]
        batch_ids = (
            np.cumsum(postings.counts[windows].min(axis=1)) // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(windows)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            for window_ids, starts, stops in match_windows(
                postings, windows[batch], slop
            ):
                ordinals = np.searchsorted(doc_offsets, starts, "right") - 1
                spans = np.array([items[batch][window_ids], ordinals, starts, stops])
                yield _merge_spans(spans[:, stops <= doc_offsets[ordinals + 1]])


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans that share an item and document."""
    items, ordinals, starts, stops = spans[:, np.lexsort((spans[2], spans[0]))]
    prefixes = items << _POSITION_BITS
    max_stops = np.maximum.accumulate(prefixes + stops)
    is_first = np.ones(len(items), bool)
    is_first[1:] = ((prefixes + starts)[1:] > max_stops[:-1]) | (np.diff(ordinals) != 0)
    is_last = np.roll(is_first, -1)
    return np.array(
        [
            items[is_first],
            ordinals[is_first],
            starts[is_first],
            (max_stops - prefixes)[is_last],
        ]
    )
