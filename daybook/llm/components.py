"""Connected components of a graph of any size, computed by iterative contraction.

Every node is assigned to one or more roots. Roots that share a node are connected by edges, which gives a smaller
graph of only roots. Each task runs union-find on a bounded partition of that graph and assigns its nodes to new
roots. This repeats until every node has a single root. Nodes are ranked by hash, so even a long chain shrinks by a
constant factor in each iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    explode,
    least,
    size,
    xxhash64,
)

from daybook.operators.joins import join_lookup
from daybook.scratch import stage

EDGES_PER_TASK = 2**19

_LABEL_BYTES = 32


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, label)`` for each node of the ``bigint`` edges ``(left, right)``, one label per component."""
    # XXH64 of a single 64-bit integer is a permutation, so two nodes never get the same rank.
    root = least(xxhash64("left"), xxhash64("right"))
    assignments = edges.select(
        explode(array("left", "right")).alias("node"), root.alias("root")
    )
    levels = []
    while True:
        nodes = stage(
            assignments.groupBy("node").agg(
                collect_set("root").alias("roots"), F.min("root").alias("label")
            )
        )
        node_count, edge_count = nodes.agg(count("*"), F.sum(size("roots") - 1)).first()
        levels.append((nodes.select("node", "label"), node_count))
        if not edge_count:
            break
        root_edges = (
            nodes.select(explode("roots").alias("node"), "label")
            .filter("node != label")
            .distinct()
        )
        # Partition by the higher endpoint to limit skew: a hub is the minimum of many nodes, so it is rarely the key.
        num_partitions = math.ceil(edge_count / edges_per_task)
        partitioned = (
            root_edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else root_edges.repartition(1)
        )
        assignments = partitioned.mapInArrow(_attach_to_roots, "node long, root long")

    labels, label_count = levels.pop()
    for nodes, node_count in reversed(levels):
        joined = join_lookup(
            nodes,
            labels.toDF("label", "final"),
            ["label"],
            "node",
            label_count * _LABEL_BYTES,
        )
        labels = joined.select("node", coalesce("final", "label").alias("label"))
        label_count = node_count
    return labels


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _attach_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        merge_sets(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
