"""Tests for reconstructing messages from event logs and round-tripping the chat template.

All chat turns here are synthetic test data.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from linkaudit.errors import InputError
from linkaudit.llm.chat import format_conversations, reconstruct_messages
from linkaudit.llm.chat_template import ChatTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [TEMPLATE.start, TEMPLATE.end, *TEMPLATE.reserved]
FRAGMENTS = [
    *CONTROL_TOKENS,
    *(token[:-1] for token in CONTROL_TOKENS),
    *"\\<>[]\n%é",
    "assistant",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

EVENT_LOG = [
    (1, 0, 0, 0, "message", "user", "Helo"),
    (1, 0, 0, 7, "edit", None, "Hello"),
    (1, 1, 0, 1, "message", "assistant", "Go "),
    (1, 1, 0, 2, "delta", None, "away"),
    (1, 1, 0, 8, "regenerate", None, None),
    (1, 1, 0, 9, "delta", None, "Ha"),
    (1, 1, 0, 10, "delta", None, "Ha"),
    (1, 1, 0, 11, "typing", None, "ignored"),
    (1, 1, 0, 12, None, None, "ignored"),
    (1, 2, 0, 13, "message", "user", "withdrawn"),
    (1, 2, 0, 14, "delete", None, None),
    (1, 2, 0, 15, "delta", None, "too late"),
    (1, None, 0, 0, "delta", "tool", "b"),
    (1, None, 0, 0, "message", None, "a"),
    (None, -1, None, None, "message", None, None),
]
EXPECTED_MESSAGES = [
    (1, 0, 0, "user", "Hello"),
    (1, 1, 0, "assistant", "HaHa"),
    (1, None, 0, "tool", "ab"),
    (None, -1, None, "", ""),
]


def make_events_df(spark, rows):
    key_schema = "conv_id long, turn long, message_id long, seq long"
    events_df = spark.createDataFrame(
        rows, f"{key_schema}, kind string, role string, text string"
    )
    return with_conflicting_columns(events_df.coalesce(3))


def test_reconstructs_messages_from_out_of_order_and_duplicate_events(spark):
    shuffled_events = random.Random(0).sample(EVENT_LOG * 3, 3 * len(EVENT_LOG))
    assert to_multiset(
        reconstruct_messages(make_events_df(spark, shuffled_events))
    ) == to_multiset(EXPECTED_MESSAGES)


def test_formats_conversation_with_loss_spans(spark):
    parts_df = format_conversations(make_events_df(spark, EVENT_LOG)).filter(
        "conv_id = 1"
    )
    first, last = parts_df.orderBy("part").collect()
    assert first.formatted == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHaHa<|im_end|>\n"
    )
    assert [first.formatted[start:stop] for start, stop in first.loss_spans] == ["HaHa"]
    assert (last.formatted, last.loss_spans) == ("<|im_start|>tool\nab<|im_end|>\n", [])


def test_splits_large_conversation_across_partitions_without_data_loss(
    spark, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 70_000), *map(str, range(2000))]
    events = [
        (1, turn, 0, 0, "message", "assistant", text)
        for turn, text in enumerate(texts, -300)
    ]
    parts = format_conversations(make_events_df(spark, events)).withColumn(
        "task", spark_partition_id()
    )
    parts = sorted(parts.collect(), key=lambda row: row.part)
    assert len({row.task for row in parts}) > 1
    turns = TEMPLATE.parse("".join(row.formatted for row in parts))
    assert list(turns) == [("assistant", text or "") for text in texts]


def test_empty_event_log_returns_no_rows(spark):
    assert format_conversations(make_events_df(spark, [])).collect() == []


@settings(max_examples=500)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXTS), TEXTS), max_size=4))
def test_template_escapes_control_tokens_and_round_trips(turns):
    formatted, spans = TEMPLATE.render(turns, "assistant")
    assert list(TEMPLATE.parse(formatted)) == turns
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 2 + [
        0
    ] * len(TEMPLATE.reserved)
    loss_texts = [TEMPLATE.unescape(formatted[start:stop]) for start, stop in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_unescapable_control_tokens():
    with pytest.raises(InputError):
        ChatTemplate(start="### ")


@pytest.mark.parametrize("turn", [0, None])
def test_splits_turn_with_many_messages_into_bounded_chunks(spark, turn):
    # The messages are synthetic test data.
    messages = [
        (("user", "assistant")[n % 2], f"message {n} </s> é" * 5) for n in range(400)
    ]
    events_df = spark.createDataFrame(
        [(1, turn, n, 0, "message", *message) for n, message in enumerate(messages)][
            ::-1
        ],
        "conv_id long, turn long, message_id long, seq long, kind string, role string, text string",
    )
    expected_text, spans = ChatTemplate().render(messages, "assistant")

    chunks = (
        format_conversations(events_df, piece_bytes=4000)
        .orderBy("part", "piece")
        .collect()
    )

    assert [row.piece for row in chunks] == list(range(len(chunks)))
    assert max(len(row.formatted) for row in chunks) < 4000 < len(expected_text) // 10
    assert "".join(row.formatted for row in chunks) == expected_text
    loss_texts = [
        row.formatted[start:stop] for row in chunks for start, stop in row.loss_spans
    ]
    assert loss_texts == [expected_text[start:stop] for start, stop in spans]
