"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from linkaudit.errors import InputError
from linkaudit.llm.gray_index import link_fingerprints
from linkaudit.llm.texts import map_texts
from linkaudit.operators.components import connected_components
from linkaudit.operators.skew import lookup_join
from linkaudit.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_rows: int = 1 << 18,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text` as a long, and `component_id`.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`, with no false negatives. `component_id` is the smallest `doc_id` in the row's
    connected component. Fingerprints are deduplicated first, so exact duplicates form one node.

    Each task holds at most two segments of `segment_rows` fingerprints, and edge contraction is
    distributed regardless of the number of edges.

    Texts with no words, including nulls, have fingerprint zero, which is linked like any other.
    Duplicate rows are preserved. Null IDs are ignored when labeling components, so `component_id`
    is null only if every ID in the component is null. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise InputError(
            "shingles need a word at least, and the distance is from 0 to 63 bits"
        )
    df = map_texts(
        documents, lambda text: (simhash(text, shingle_words),), "fingerprint long"
    )
    df = materialize(df, "fingerprints")
    nodes = df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = materialize(nodes, "distinct-fingerprints")
    edges = link_fingerprints(nodes, max_distance, segment_rows)

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = nodes.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(df, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle
    counts, and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
