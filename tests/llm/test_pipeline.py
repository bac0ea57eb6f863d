"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from itertools import pairwise

import pytest

import corpus_pipeline
from linkaudit.llm.queries import PACKED_END_ID, PAD_ID, packing_layout
from linkaudit.llm.tokens import pack_ids
from linkaudit.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, session_settings

PASSAGE = generate_text(500, 12)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = spark.createDataFrame(
        [(1, PASSAGE), (2, generate_text(9))], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_drops_bad_documents_and_packs_clean_documents(spark, folder, library_ids):
    clean_rows = [(n, generate_text(n, 100 + n)) for n in range(100, 170)] + [
        (10, generate_text(10, 4000))
    ]
    bad_rows = [
        (1, "Too short."),
        (2, generate_text(2).replace(" ", "### ")),
        (200, generate_text(100, 200)),
        (201, f"{generate_text(10, 4000)} More."),
        (202, f"{generate_text(202)} {PASSAGE}"),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(f"{folder}/documents.parquet")
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert to_multiset(token_counts_df) == to_multiset(
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in clean_rows
    )


def test_decontamination_cleans_up_search_index_files(
    spark, folder, tmp_path, monkeypatch
):
    docs_df = documents(
        spark, [(1, generate_text(1)), (2, f"{generate_text(2)} {PASSAGE}")]
    )
    monkeypatch.setattr("linkaudit.workspace.shared_folder", lambda _: str(tmp_path))
    retained_df = STAGES["decontamination"](spark, docs_df, folder)
    assert list(tmp_path.glob("*removed-rows*")) and not list(
        tmp_path.glob("*postings*")
    )
    assert [row.doc_id for row in retained_df.collect()] == [1]


def get_retained_rows(spark, folder: str, stage: str):
    docs_df = documents(spark, make_edge_case_rows())
    retained_df = STAGES[stage](spark, docs_df, folder)
    assert retained_df.dtypes == docs_df.dtypes
    return to_multiset(row[:2] for row in retained_df.collect())


def test_quality_rules_on_edge_case_rows(spark, folder):
    expected = [
        row[:2] for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    assert get_retained_rows(spark, folder, "quality_rules") == to_multiset(expected)


def test_near_dedup_on_edge_case_rows(spark, as_if_large, folder):
    # Among the null and blank texts, the null one is retained because it has the smallest ID.
    expected = {
        row[:2] for row in make_edge_case_rows() if row[1] is None or row[1].strip()
    }
    assert get_retained_rows(spark, folder, "near_dedup") == to_multiset(expected)


def test_decontamination_on_edge_case_rows(spark, folder):
    expected = [row[:2] for row in make_edge_case_rows() if row[1] != generate_text(9)]
    assert get_retained_rows(spark, folder, "decontamination") == to_multiset(expected)


def test_packing_on_edge_case_rows(spark, folder, library_ids):
    pieces_df = STAGES["packing"](
        spark, documents(spark, make_edge_case_rows()), folder
    )
    expected = [(row[0], len(library_ids(row[1])) + 1) for row in make_edge_case_rows()]
    assert to_multiset(
        pieces_df.filter("start = 0").select("doc_id", "doc_tokens")
    ) == to_multiset(expected)


def test_packing_writes_every_token_into_padded_sequences(
    spark, folder, library_ids, tmp_path
):
    texts = {1: generate_text(1, 5000), 2: generate_text(2), 3: None}
    docs_df = documents(spark, texts.items())
    output_path = str(tmp_path / "sequences")
    with session_settings(spark, {"spark.linkaudit.sequences.folder": output_path}):
        layout_df = STAGES["packing"](spark, docs_df, folder)

    expected = {}
    for piece in layout_df.orderBy("offset").collect():
        ids = [*library_ids(texts[piece.doc_id]), PACKED_END_ID]
        expected.setdefault(piece.sequence_id, []).extend(
            ids[piece.start :][: piece.length]
        )
    assert to_multiset(
        spark.read.parquet(output_path).select("sequence_id", "ids")
    ) == to_multiset(
        (sequence_id, pack_ids(ids + [PAD_ID] * (4096 - len(ids))))
        for sequence_id, ids in expected.items()
    )
    assert to_multiset(layout_df) == to_multiset(packing_layout(docs_df))


def test_all_stages_handle_empty_input(spark, folder):
    stage_dfs = [documents(spark, [])]
    for name, stage in STAGES.items():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(
        input_df.columns == output_df.columns
        for input_df, output_df in pairwise(stage_dfs[:-1])
    )
    assert stage_dfs[-1].isEmpty()
