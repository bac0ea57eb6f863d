"""Chat formatting from event logs: replay each conversation's events, then render its messages.

An event has a `conv_id`, the `turn` and `message_id` of the message it applies to, a `seq` that
orders that message's events, a `kind`, a `role` and a `text`. The kinds are:

    message      start the message with this text
    delta        append a streamed chunk of text
    edit         replace the text
    regenerate   discard the current response and start a new one with this text
    delete       mark the message as deleted, until a later event other than a delta restores it
"""

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from linkaudit.batches import Rows, batch_by_size, get_columns_ddl, map_rows
from linkaudit.llm.chat_template import ChatTemplate
from linkaudit.llm.texts import null_to_empty

TURNS_PER_PART = 128

_REPLACE_EVENT_KINDS = ("message", "edit", "regenerate")
_EVENT_KINDS = (*_REPLACE_EVENT_KINDS, "delta", "delete")
_LAST_PART = 2**63 - 1
_RENDERED_SCHEMA = "part long, piece long, formatted string, loss_spans array<struct<start: long, stop: long>>"


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: `conv_id`, `turn`, `message_id`, `role` and `text`.

    Events may arrive out of order and are deduplicated. Events with a null or unknown kind are
    ignored. A null `seq` sorts first, and ties are broken by kind, in `_EVENT_KINDS` order, then by
    role and text. Null text is treated as empty. The role is the last non-null one, or empty if
    there is none. Null ids and turns are valid grouping keys. An empty log produces no rows.
    """

    def replay_partition(rows: Rows) -> Rows:
        return ((conv_id, *message) for conv_id, _, *message in _build_messages(rows))

    schema = f"{get_columns_ddl(events, 'conv_id', 'turn', 'message_id')}, role string, text string"
    return map_rows(
        _partition_and_sort_events(events, turns_per_part), replay_partition, schema
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    piece_bytes: int = 8 << 20,
) -> DataFrame:
    """Render the final messages (see `reconstruct_messages`), ordered by turn and message id.

    Returns one row per `conv_id`, `part` and `piece`, with the `formatted` text and the
    `loss_spans` (`start`, `stop`, in code points) that cover exactly the trained role's text.
    Most conversations fit in one row. Longer ones are split every `turns_per_part` turn numbers to
    spread them across tasks, and messages with a null turn form the last part. A part larger than
    `piece_bytes`, e.g. when a turn has very many messages, is split at message boundaries into
    pieces numbered from 0. Concatenate the rows by part and piece to get the full conversation.
    """

    def render_partition(rows: Rows) -> Rows:
        for part_key, messages in groupby(_build_messages(rows), itemgetter(0, 1)):
            pieces = batch_by_size((message[-2:] for message in messages), piece_bytes)
            for piece, turns in enumerate(pieces):
                yield *part_key, piece, *template.render(turns, trained_role)

    sorted_events = _partition_and_sort_events(events, turns_per_part)
    return map_rows(
        sorted_events,
        render_partition,
        f"{get_columns_ddl(events, 'conv_id')}, {_RENDERED_SCHEMA}",
    )


def part_of_turn(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part number for a row's `turn`."""
    return coalesce(expr(f"turn div {turns_per_part}"), lit(_LAST_PART))


def _partition_and_sort_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    valid_events = events.filter(col("kind").isin(*_EVENT_KINDS)).select(
        "conv_id",
        part_of_turn(turns_per_part).alias("part"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    kind_order = array_position(lit(list(_EVENT_KINDS)), col("kind"))
    return valid_events.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", "turn", "message_id", "seq", kind_order, "role", "text"
    )


def _build_messages(events: Rows) -> Rows:
    deduplicated = (event for event, _ in groupby(events))
    for key, message_events in groupby(deduplicated, itemgetter(0, 1, 2, 3)):
        if message := _replay_events(event[-3:] for event in message_events):
            yield *key, *message


def _replay_events(
    events: Iterable[tuple[str, str | None, str]],
) -> tuple[str, str] | None:
    """Return a message's final role and text, or None if its final state is deleted."""
    final_role, chunks, is_deleted = "", [], False
    for kind, role, text in events:
        if role is not None:
            final_role = role
        if kind in _REPLACE_EVENT_KINDS:
            chunks, is_deleted = [text], False
        elif kind == "delta":
            chunks.append(text)
        else:
            is_deleted = True
    return None if is_deleted else (final_role, "".join(chunks))
