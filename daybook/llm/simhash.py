"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    min_by,
    struct,
    xxhash64,
)

from daybook.llm.components import connected_components
from daybook.llm.frames import text_of, with_computed_columns
from daybook.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from daybook.operators.joins import BROADCAST_BYTES, join_lookup
from daybook.scratch import stage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_LOOKUP_ROW_BYTES = 32


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a ``bigint`` with the bits that are set in over half of the text's shingle hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Each shingle is ``shingle_words`` words joined
    by spaces and hashed with XXH64. A shorter text forms a single shingle, and a null or blank text gets 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _fingerprint(content, shingle_words)
                for content in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_computed_columns(
        docs, [text_of(text)], "fingerprint bigint", compute_fingerprints
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates. Other columns are ignored.

    Fingerprints are connected if their Hamming distance is at most ``distance``, and ``component_id`` is the
    smallest id in the connected component. Texts with no words are duplicates of each other. Rows with a null id
    are connected as usual but never supply the ``component_id``, so it is null if all ids in a group are null.

    The texts are scanned once, and fingerprints are deduplicated before the similarity search.
    """
    df = with_fingerprint(
        docs.select(doc_id, text).toDF("doc_id", "text"), shingle_words=shingle_words
    )
    df = stage(df.select("doc_id", "fingerprint"))
    distinct = stage(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    labels = connected_components(
        find_near_duplicate_edges(distinct, distance, page_size)
    ).toDF("fingerprint", "label")

    duplicates = stage(
        distinct.join(labels, "fingerprint", "left").filter(
            "copies > 1 OR label IS NOT NULL"
        )
    )
    lookup_bytes = duplicates.count() * _LOOKUP_ROW_BYTES
    min_ids = (
        duplicates.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first").alias("smallest"))
    )
    lookup = join_lookup(duplicates, min_ids, ["label"], "fingerprint", lookup_bytes)
    lookup = lookup.select(
        "fingerprint", coalesce("smallest", "first").alias("smallest")
    )
    joined = join_lookup(
        df.withColumn("place", xxhash64("doc_id")),
        lookup,
        ["fingerprint"],
        "place",
        lookup_bytes,
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are treated as one document. If that id is the smallest in any group, only its row with
    the lexicographically smallest text is kept. Rows with a null id cannot be matched for removal and are kept.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, distance).filter(
        "doc_id IS NOT NULL"
    )
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    by_id = groups.groupBy(col("doc_id").alias(doc_id)).agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    affected_ids = stage(by_id.filter("NOT leads OR rows > 1"))
    affected_count, duplicate_id_count = affected_ids.agg(
        F.count("*"), count_if("leads")
    ).first()

    def filter_by_ids(ids: DataFrame, count: int, how: str) -> DataFrame:
        ids = broadcast(ids) if count * _LOOKUP_ROW_BYTES <= BROADCAST_BYTES else ids
        return docs.join(ids, docs[doc_id] == ids[doc_id], how)

    result = filter_by_ids(affected_ids, affected_count, "left_anti")
    if duplicate_id_count:
        duplicates = filter_by_ids(
            affected_ids.filter("leads"), duplicate_id_count, "left_semi"
        )
        deduplicated = duplicates.groupBy(doc_id).agg(
            min_by(struct("*"), text_of(text)).alias("row")
        )
        result = result.union(deduplicated.select("row.*"))
    return result


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
