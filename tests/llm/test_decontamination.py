"""Tests that index-based contamination detection matches a brute-force sliding-window search."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from linkaudit.llm.decontamination import find_passages, measure_contamination
from linkaudit.llm.positional_index import build_index
from linkaudit.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql_definition, to_multiset


def make_items_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


def reference_contamination_matches(rows, items, window: int = 10) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_id_str = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id_str)
    results = []
    for doc_id, text, *_ in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                bool(matched_positions),
            )
        )
    return results


def test_edge_case_documents_and_items_match_reference(spark):
    items = [
        (10, " ".join(generate_text(5, 70_000).split()[-30:]).upper()),
        (9, ", ".join(generate_text(7).split()[5:15])),
        (9, "two words"),
        (None, "ÉTÉ été"),
        (3, "one"),
        (3, "one"),
        (4, "one two"),
        *[(5, text) for text in (None, "", "?!")],
    ]
    rows = make_edge_case_rows()
    result_df = measure_contamination(
        build_index(documents(spark, rows)), make_items_df(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(
        reference_contamination_matches(rows, items)
    )


def test_matches_overlapping_ngrams_across_segments_and_item_blocks(spark):
    rng = random.Random(2)

    def make_text(word_limit: int) -> str:
        return " ".join(rng.choices("abc", k=rng.randrange(word_limit)))

    rows = [(n, make_text(40)) for n in range(200)]
    items = [(n % 11, make_text(9)) for n in range(14)]
    index_df = build_index(documents(spark, rows), segment_bytes=900)
    result_df = measure_contamination(
        index_df, make_items_df(spark, items), window=4, block_bytes=500
    )
    assert index_df.count() > 10
    assert to_multiset(result_df) == to_multiset(
        reference_contamination_matches(rows, items, window=4)
    )


def test_finds_passages_in_stored_index(spark, tmp_path):
    index_path = str(tmp_path / "index")
    build_index(documents(spark, [(1, "x A b, c d x x b c d"), (2, "a b")]), index_path)
    index_df = spark.read.parquet(index_path)
    passages_df = find_passages(
        index_df, make_items_df(spark, [(8, "a b c d")]), window=3
    )
    assert to_multiset(passages_df) == to_multiset([(1, "8", 1, 5), (1, "8", 7, 10)])


def test_writes_postings_in_bounded_row_groups(spark, tmp_path):
    words_expr = "transform(sequence(1, 500), n -> sha2(concat(id, ' ', n), 256))"
    corpus_df = spark.range(0, 1400, numPartitions=1)
    corpus_df = corpus_df.selectExpr(
        "0 AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    build_index(corpus_df, str(tmp_path / "index"))
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "index").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    sizes = [row_group.total_byte_size for row_group in row_groups]
    assert sum(sizes) > 40 << 20 and max(sizes) < 16 << 20


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_matches_are_minimal_ordered_spans(spark, slop):
    rng, phrase = random.Random(slop), list("abad")
    texts = [rng.choices("aabcd", k=rng.randrange(25)) for _ in range(150)]
    expected = set()
    for doc_id, words in enumerate(texts):
        match_positions = (
            p
            for p in combinations(range(len(words)), 4)
            if [words[i] for i in p] == phrase
        )
        spans = {
            frozenset(range(p[0], p[-1] + 1))
            for p in match_positions
            if p[-1] - p[0] < 4 + slop
        }
        minimal_spans = (
            span for span in spans if not any(other < span for other in spans)
        )
        expected |= {(doc_id, position) for span in minimal_spans for position in span}

    index_df = build_index(
        documents(spark, enumerate(map(" ".join, texts))), segment_bytes=2000
    )
    passages = find_passages(
        index_df, make_items_df(spark, [(1, " ".join(phrase))]), slop=slop
    ).collect()

    actual = {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.stop)
    }
    assert expected and actual == expected


def test_handles_empty_documents_and_items(spark):
    null_text_index_df = build_index(documents(spark, [(1, None)]))
    for items in ([], [(1, "a")]):
        result_df = measure_contamination(
            null_text_index_df, make_items_df(spark, items)
        )
        assert to_multiset(result_df) == to_multiset([(1, 0, 0, [], False)])
    empty_index_df = build_index(documents(spark, []))
    assert (
        measure_contamination(
            empty_index_df, make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_sql_definition(spark, medium_tables):
    overlap_df = benchmark_overlap(spark, medium_tables)
    assert_matches_sql_definition(overlap_df, "benchmark_overlap", medium_tables)
