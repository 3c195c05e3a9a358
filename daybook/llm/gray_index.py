"""Exact Hamming-distance search over 64-bit fingerprints, using a Gray-order hierarchical index.

In Gray order, neighbouring fingerprints share many bits. Each index node stores the bits common to all fingerprints
in its subtree, as a mask and a pattern. A search accumulates the differing bits as it descends, and prunes a subtree
once their count exceeds the maximum distance (Tang et al., 2015).

Fingerprints within distance ``d`` are identical in at least one of ``d + 1`` blocks. The index therefore stores
``d + 1`` rotations of each fingerprint, and a search requires an exact match on the leading block. This keeps the
search local: the index is partitioned into pages of bounded size, and only the pages of an oversized block need to
be compared with each other. The levels above the pages are DataFrames, and those below are built in the task that
searches a page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from daybook.llm.components import merge_sets
from daybook.operators.joins import join_lookup
from daybook.scratch import stage

PAGE_SIZE = 2**18

_BITS = 64
_FANOUT = 4
_BITS_PER_SPLIT = 3
_VISITS_PER_BATCH = 2**16
_NODE_BYTES = 64


@dataclass(frozen=True)
class SearchRadius:
    """Match criteria: at most ``distance`` differing bits, none of them in the ``lead`` most significant bits."""

    distance: int
    lead: int


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``(left, right)`` with the same connected components as the graph of all pairs within ``distance``.

    The ``fingerprint`` values must be distinct. Each page search yields a spanning forest, so a cluster of
    near-duplicates produces about as many edges as it has members.
    """
    if not 0 <= distance < _BITS // 2:
        raise ValueError(f"the distance must be from 0 to {_BITS // 2 - 1}")
    reach = SearchRadius(distance, _BITS // (distance + 1))
    rotations = [lit(block * reach.lead) for block in range(distance + 1)]
    entries = fingerprints.select(
        "fingerprint", explode(array(*rotations)).alias("turn")
    )
    entries = entries.select(
        "turn", _rotate_left(col("fingerprint"), col("turn")).alias("code")
    )
    depth = min(reach.lead, (fingerprints.count() // page_size).bit_length() + 2)
    searches = _plan_page_searches(entries, depth, reach, page_size)
    edges = searches.mapInArrow(
        lambda batches: _search_pages(batches, reach), "turn int, left long, right long"
    )
    return edges.select(
        *(
            _rotate_left(col(side), -col("turn")).alias(side)
            for side in ("left", "right")
        )
    )


class GrayTree:
    """In-memory index for one page. ``codes`` are its leaves in Gray order, and each node has ``_FANOUT`` children."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.levels = []
        and_bits = or_bits = self.codes
        while not self.levels or len(and_bits) > 1:
            and_bits, or_bits = (_group_siblings(bits) for bits in (and_bits, or_bits))
            patterns = and_bits
            shared_mask = ~(and_bits ^ or_bits)
            and_bits, or_bits = np.bitwise_and.reduce(
                and_bits, axis=1
            ), np.bitwise_or.reduce(or_bits, axis=1)
            # Bits common to all siblings are factored out into their parent, except at the top level.
            unresolved_mask = (
                (and_bits ^ or_bits)[:, None] if len(and_bits) > 1 else shared_mask
            )
            self.levels.insert(0, (patterns, shared_mask & unresolved_mask))

    def matches(
        self, queries: np.ndarray, leaf_limits: np.ndarray, reach: SearchRadius
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and leaf indices for the matches within ``reach``.

        Each query only matches leaves whose index is below its entry in ``leaf_limits``.
        """
        lowest_lead_bit = np.uint64(1 << (_BITS - reach.lead))
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, query_ids, parents, distances = stack.pop()
            if len(query_ids) > _VISITS_PER_BATCH:
                halves = (
                    np.array_split(column, 2)
                    for column in (query_ids, parents, distances)
                )
                stack += [(level, *half) for half in zip(*halves)]
                continue
            patterns, masks = self.levels[level]
            diff_bits = (queries[query_ids, None] ^ patterns[parents]) & masks[parents]
            distances = distances[:, None] + np.bitwise_count(diff_bits)
            row, child = np.nonzero(
                (distances <= reach.distance) & (diff_bits < lowest_lead_bit)
            )
            query_ids, nodes, distances = (
                query_ids[row],
                parents[row] * _FANOUT + child,
                distances[row, child],
            )
            levels_below = len(self.levels) - level - 1
            in_range = nodes * _FANOUT**levels_below < leaf_limits[query_ids]
            if levels_below:
                stack.append(
                    (
                        level + 1,
                        query_ids[in_range],
                        nodes[in_range],
                        distances[in_range],
                    )
                )
            else:
                yield query_ids[in_range], nodes[in_range]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _group_siblings(nodes: np.ndarray) -> np.ndarray:
    return np.pad(nodes, (0, -len(nodes) % _FANOUT), "edge").reshape(-1, _FANOUT)


def _plan_page_searches(
    entries: DataFrame, depth: int, reach: SearchRadius, page_size: int
) -> DataFrame:
    """Return ``(turn, codes, visitors)`` rows: one per page, plus one per pair of pages that may contain a match."""
    entries = entries.withColumns(
        {"node": _node_prefix(depth), "parent": _node_prefix(depth)}
    )
    paged_entries, pairs = [], None
    while True:
        nodes = stage(_summarize_nodes(entries))
        if pairs is None:
            pairs = nodes.select(
                col("summary").alias("left"), col("summary").alias("right")
            )
        else:
            pairs = stage(
                _descend(_descend(pairs, "left", nodes), "right", nodes).filter(
                    _may_match(reach)
                )
            )
        oversized = nodes.filter(col("size") > page_size).select("summary.node", "size")
        if not (oversized_count := oversized.count()):
            break
        flagged = join_lookup(
            entries, oversized, ["node"], "code", oversized_count * _NODE_BYTES
        )
        paged_entries.append(
            flagged.filter(col("size").isNull()).select("node", "code")
        )
        depth = min(_BITS, depth + _BITS_PER_SPLIT)
        to_split = flagged.filter(col("size").isNotNull())
        entries = stage(
            to_split.select(
                "turn",
                "code",
                col("node").alias("parent"),
                _node_prefix(depth).alias("node"),
            )
        )

    leaves = reduce(DataFrame.union, paged_entries, entries.select("node", "code"))
    pages = leaves.groupBy("node").agg(collect_list("code").alias("codes"))
    pages = stage(pages) if paged_entries else pages
    searches = pages.select(
        "node.turn", "codes", array().cast("array<bigint>").alias("visitors")
    )
    if paged_entries:
        page_pairs = pairs.select("left.node", col("right.node").alias("other")).filter(
            "node != other"
        )
        page_pairs = page_pairs.join(pages, "node").join(
            pages.toDF("other", "visitors"), "other"
        )
        searches = searches.union(
            page_pairs.select("node.turn", "codes", "visitors").hint("rebalance")
        )
    return searches


def _node_prefix(depth: int) -> Column:
    """Build an upper-level node key from the code's prefix. Codes with a common prefix are adjacent in Gray order."""
    prefix = col("code").bitwiseAND(lit(-1 << (_BITS - depth)))
    return struct("turn", prefix.alias("prefix"), lit(depth).alias("depth"))


def _summarize_nodes(entries: DataFrame) -> DataFrame:
    shared_mask = bitwise_not(bit_and("code").bitwiseXOR(bit_or("code")))
    summary = struct(
        "node", bit_and("code").alias("pattern"), shared_mask.alias("mask")
    )
    return (
        entries.groupBy("parent", "node")
        .agg(summary.alias("summary"), count("*").alias("size"))
        .drop("node")
    )


def _descend(pairs: DataFrame, side: str, children: DataFrame) -> DataFrame:
    """Expand the node on one ``side`` of each pair into its children, if it has any."""
    joined = pairs.withColumn("parent", col(f"{side}.node")).join(
        children, "parent", "left"
    )
    return joined.withColumn(side, coalesce("summary", side)).select("left", "right")


def _may_match(reach: SearchRadius) -> Column:
    shared_mask = col("left.mask").bitwiseAND(col("right.mask"))
    diff_bits = (
        col("left.pattern").bitwiseXOR(col("right.pattern")).bitwiseAND(shared_mask)
    )
    in_radius = (bit_count(diff_bits) <= reach.distance) & (
        shiftrightunsigned(diff_bits, _BITS - reach.lead) == 0
    )
    return in_radius & (col("left.node") <= col("right.node"))


def _rotate_left(code: Column, shift: Column) -> Column:
    """Rotate the bits left. Shifts are taken modulo 64, so a negative ``shift`` rotates right."""
    return call_function("shiftleft", code, shift).bitwiseOR(
        call_function("shiftrightunsigned", code, -shift)
    )


def _search_pages(
    batches: Iterator[pa.RecordBatch], reach: SearchRadius
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *code_lists in zip(*batch.columns):
            codes, probe_codes = (
                values.values.to_numpy().view(np.uint64) for values in code_lists
            )
            tree = GrayTree(codes)
            all_codes = np.concatenate([tree.codes, probe_codes])
            query_ids = np.arange(len(codes) if len(probe_codes) else 0, len(all_codes))
            roots = np.arange(len(all_codes))
            for queries, leaves in tree.matches(
                all_codes[query_ids], np.minimum(query_ids, len(codes)), reach
            ):
                merge_sets(roots, query_ids[queries], leaves)
            non_roots = np.flatnonzero(roots != np.arange(len(all_codes)))
            left, right = all_codes.view(np.int64)[[non_roots, roots[non_roots]]]
            yield pa.record_batch(
                {
                    "turn": pa.repeat(rotation, len(non_roots)),
                    "left": left,
                    "right": right,
                }
            )
