"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

The pipeline runs `split_into_pieces`, `place_pieces` and `assemble_sequences`, in that order.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    transform,
    when,
)

from linkaudit.batches import Rows, get_columns_ddl, map_rows
from linkaudit.errors import InputError
from linkaudit.llm.bin_slack import PackingPattern, plan_windows
from linkaudit.llm.ranking import rank_rows, unit_hash
from linkaudit.llm.texts import prepare_text_rows
from linkaudit.llm.tokens import ID_BYTES, Vocabulary, pack_ids, text_encoder
from linkaudit.workspace import materialize

CAPACITY = 4096

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_window",
    "first_window",
    "base",
)


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids`. Long text produces full-length pieces plus a remainder; null or empty
    text produces only `eos_id`. Every row is tokenized, including those with null or duplicate IDs.
    """
    eos_bytes = pack_ids([eos_id])
    max_piece_bytes = capacity * ID_BYTES

    def tokenize_and_split(rows: Rows) -> Rows:
        encode = text_encoder(vocabulary)
        for doc_id, text in rows:
            ids = encode(text) + eos_bytes
            for offset in range(0, len(ids), max_piece_bytes):
                piece = ids[offset : offset + max_piece_bytes]
                yield doc_id, offset // ID_BYTES, len(piece) // ID_BYTES, len(
                    ids
                ) // ID_BYTES, piece

    schema = "start long, length long, doc_tokens long, ids binary"
    return map_rows(
        prepare_text_rows(documents),
        tokenize_and_split,
        f"{get_columns_ddl(documents, 'doc_id')}, {schema}",
    )


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, seed: int = 0, **parquet_options
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Sequence IDs start at 0, and pieces within a sequence are contiguous. A single global packing
    plan is built from the length histogram, which has at most `capacity` rows. Pieces of equal
    length, including duplicates, fill the plan's slots in a seeded order. Existing `sequence_id`
    and `offset` columns are replaced; all others are passed through. Empty input produces no
    sequences. `parquet_options` apply to the materialized copy of the pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = pieces.select(
        "length",
        unit_hash(lit(seed), "doc_id", "start").alias("place"),
        struct("*").alias("piece"),
    )
    keyed_pieces = materialize(keyed_pieces, "pieces", **parquet_options)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_windows(histogram, capacity))
    )
    ranked_pieces = rank_rows(keyed_pieces, ["length"], "place", ["piece"])
    rank = col("rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    return ranked_pieces.join(broadcast(slots), join_condition).selectExpr(
        "piece.*",
        "first_window + (rank - first_rank) div per_window AS sequence_id",
        "base + (rank - first_rank) % per_window * length AS offset",
    )


def assemble_sequences(
    placed_pieces: DataFrame,
    pad_id: int,
    capacity: int = CAPACITY,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id` with `n_tokens`, `offsets` and `ids`.

    `offsets` holds the start of each piece. Token IDs are padded to `capacity` unless `n_tokens`
    is a power of two, because trainers batch those sequences by length. If `listed` names any
    columns, an additional `pieces` column holds their values for each piece, ordered by `offset`.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids", *listed)))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids, (padded_length * ID_BYTES).cast("int"), lit(pack_ids([pad_id]))
    )
    columns = [col("pieces.offset").alias("offsets"), padded_ids.alias("ids")]
    if listed:
        columns.append(
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces")
        )
    return sequences.select("sequence_id", "n_tokens", *columns)


def pack_sequences(
    pieces: DataFrame, pad_id: int, listed: Sequence[str], **parquet_options
) -> DataFrame:
    """Run `place_pieces` then `assemble_sequences` on pieces with `ids` and the `listed` columns.

    Intermediate token IDs are stored as byte planes: all first bytes of a piece, then all second
    bytes, and so on. The high bytes are mostly zero, so temporary tables and shuffle data compress
    much better.
    """
    pieces = pieces.select("ids", *listed)
    byte_planes = map_rows(
        pieces, _to_byte_planes, get_columns_ddl(pieces, *pieces.columns)
    )
    sequences = assemble_sequences(
        place_pieces(byte_planes, **parquet_options), pad_id, listed=listed
    )
    return map_rows(
        sequences, _from_byte_planes, get_columns_ddl(sequences, *sequences.columns)
    )


def _to_byte_planes(pieces: Rows) -> Rows:
    for ids, *rest in pieces:
        yield _transpose_bytes(ids, (-1, ID_BYTES)), *rest


def _from_byte_planes(sequences: Rows) -> Rows:
    for sequence_id, n_tokens, offsets, planes, *rest in sequences:
        bounds = [offset * ID_BYTES for offset in (*offsets, n_tokens)]
        ids = [
            _transpose_bytes(planes[start:stop], (ID_BYTES, -1))
            for start, stop in pairwise(bounds)
        ]
        yield sequence_id, n_tokens, offsets, b"".join(
            [*ids, planes[bounds[-1] :]]
        ), *rest


def _transpose_bytes(data: bytes, shape: tuple[int, int]) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(shape).T.tobytes()


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, mapping a rank range to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    first_window = 0
    for counts, repeats in patterns:
        base_offset = 0
        for length, n in sorted(counts.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += n * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    n,
                    first_window,
                    base_offset,
                )
            )
            base_offset += n * length
        first_window += repeats
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
