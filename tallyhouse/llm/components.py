"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import rebatch_by_key
from tallyhouse.llm.frames import checkpoint_with_metrics
from tallyhouse.operators.joins import lookup_join

LINKS_PER_BLOCK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for every node that can reach a smaller one.

    ``edges`` is a checkpointed table of ``node`` and a smaller ``parent``. Each iteration points nodes at their
    grandparents (pointer jumping) and then merges each node's parents by running union-find on blocks of edges, so even
    a long chain converges in a logarithmic number of iterations. To limit skew, each block emits one edge per node and
    edges are partitioned by their larger endpoint. The root of a giant component is therefore a hot key only in a join,
    where adaptive query execution splits the skewed partition.
    """
    while True:
        grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        compressed = lookup_join(edges, grandparents, ["parent"]).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        partitioned = compressed.repartition("node").sortWithinPartitions("node")
        merged = partitioned.mapInArrow(
            _merge_blocks, "node long, parent long, moved boolean"
        )
        edges, metrics = checkpoint_with_metrics(
            merged, "components", moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return edges.select("node", F.col("parent").alias("component"))


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``-``right`` edges into the sets in ``roots``; return the smallest member of each element's set."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left = left[disjoint]
        right = right[disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "node", LINKS_PER_BLOCK):
        ids, endpoints = np.unique(
            [block["node"].to_numpy(), block["parent"].to_numpy()], return_inverse=True
        )
        nodes, parents = endpoints.reshape(2, -1)
        indices = np.arange(len(ids))
        roots = union_find(indices, nodes, parents)
        moved = np.zeros(len(ids), bool)
        moved[nodes[block["moved"].to_numpy() | (roots[nodes] != parents)]] = True
        is_child = roots != indices
        yield pa.record_batch(
            {
                "node": ids[is_child],
                "parent": ids[roots[is_child]],
                "moved": moved[is_child],
            }
        )
