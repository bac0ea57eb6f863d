"""Tests that token IDs match the `tokenizers` library and round-trip through token files."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkaudit.errors import InputError
from linkaudit.llm.queries import TOKENIZER, encoded_documents
from linkaudit.llm.token_files import read_token_files, write_token_files
from linkaudit.llm.tokens import Vocabulary, pack_ids, text_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, read_rows

FRAGMENTS = [
    *"aZéÉßÿ×İΣ1 \n\x0b\x1c\xa0.,'<|\u0301\u0338",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text()))
def test_per_word_encoding_matches_library(vocabulary, library_ids, text):
    assert text_encoder(vocabulary)(text.encode()) == pack_ids(library_ids(text))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", TOKENIZER])
def test_encodes_special_tokens_as_plain_text_across_tokenizers(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    encode = text_encoder(Vocabulary.load(name, literal_specials=True))
    for text in filter(None, EDGE_CASE_TEXTS):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_ids(expected)


@pytest.mark.parametrize("end_id, dtype", [(1, "<u2"), (70_000, "<u4")])
def test_writes_edge_case_rows_as_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, vocabulary, library_ids, end_id, dtype
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 50)) for n in range(900, 200, -7)),
    ]
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, end_id
    )
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "part-000000-lost.bin").write_bytes(b"half")

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        (doc_id, pack_ids([*library_ids(text), end_id])) for doc_id, text, *_ in rows
    ]
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        expected
    )
    non_null_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]
    starts = [0, *accumulate(len(row.ids) // 4 for row in actual)]
    assert [row.start for row in actual] == starts[:-1]

    parts = manifest_df.orderBy("name").collect()
    stream = np.concatenate(
        [np.memmap(tmp_path / f"{p.name}.bin", dtype, "r") for p in parts]
    )
    assert len(parts) > 1 and stream.astype("<u4").tobytes() == b"".join(
        row.ids for row in actual
    )
    for part in parts:
        offsets = np.memmap(tmp_path / f"{part.name}.idx", "<u8", "r") + part.token_base
        assert (
            offsets.tolist() == starts[part.doc_base : part.doc_base + part.n_docs + 1]
        )


def test_handles_empty_input_and_rejects_non_empty_output_dir(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        write_token_files(documents(spark, []), str(tmp_path), vocabulary, 1)


def test_encoding_matches_library_on_sample_corpus(spark, small_tables, library_ids):
    expected, start = [], 0
    for row in sorted(
        read_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*library_ids(row["text"]), 1]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert to_multiset(encoded_documents(spark, small_tables)) == to_multiset(expected)
