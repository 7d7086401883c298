"""Distributed gradient boosting of depth-2 trees, using histograms over pairs of binned features.

Each path through a depth-2 tree tests at most two features, so the residual sums and row counts per bin pair determine
the tree. Adding a tree reduces those sums by each leaf's value times its pair counts. Spark therefore caches one byte
per feature per row and no residuals. Each tree takes one pass over the data, or none if its leaf counts are cached from
earlier trees. The driver holds only bin-by-bin histograms, so its memory use is independent of the row count.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

ROWS_PER_BLOCK = 1 << 18
# Above this many partitions, use treeReduce to merge partial histograms on the executors first.
MAX_DIRECT_RESULTS = 64
# Count histograms (about 1 MB each) are cached for later trees; above this limit they are evicted and rebuilt on demand.
MAX_CACHED_HISTOGRAMS = 96
# Splits whose gains differ only by rounding error are tied, and the first is chosen.
TIE_TOLERANCE = 1e-10

# A subset of rows, defined by (feature index, split bin, is above the split bin) predicates that must all hold.
Region = tuple[tuple[int, int, bool], ...]


class Node(NamedTuple):
    """A tree node with its mean residual and row count. Non-leaf nodes split rows into ``<= bin`` and ``> bin``."""

    mean: float
    rows: int
    feature: int = -1
    bin: int = -1
    gain: float = -1.0
    children: tuple["Node", ...] = ()


def fit_boosted_trees(
    df: DataFrame,
    bin_edges: Sequence[np.ndarray],
    step_sizes: Sequence[float],
    min_leaf_rows: int,
) -> list[Node]:
    """Fit one tree per step size. ``df`` has the target column first, then the features. Bin edges are upper bounds."""
    shape = len(bin_edges), max(map(len, bin_edges)) + 1
    labeled_blocks = _build_binned_blocks(df, bin_edges).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    feature_blocks = labeled_blocks.keys().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (sums,) = _compute_pair_histograms(labeled_blocks, [()], *shape)
        unweighted_blocks = feature_blocks.map(lambda bins: (bins, None))
        counts = {(): _compute_pair_histograms(unweighted_blocks, [()], *shape)[0]}
        labeled_blocks.unpersist()
        trees = []
        for step_size in step_sizes:
            trees.append(_grow_tree(sums, counts[()], min_leaf_rows))
            _update_region_counts(trees[-1], unweighted_blocks, counts)
            sums -= sum(
                step_size * node.mean * counts[region]
                for region, node in _regions(trees[-1])
                if not node.children
            )
            if len(counts) > MAX_CACHED_HISTOGRAMS:
                counts = {(): counts[()]}
        return trees
    finally:
        labeled_blocks.unpersist()
        feature_blocks.unpersist()


def _build_binned_blocks(df: DataFrame, bin_edges: Sequence[np.ndarray]) -> RDD:
    """Bin the features and return an RDD of ``(bins, targets)`` blocks, with ``bins`` indexed by (feature, row)."""
    rows_per_block = ROWS_PER_BLOCK

    def encode_partition(batches: Iterator) -> Iterator:
        def encode_block(block_batches: list) -> pa.RecordBatch:
            targets, *features = (
                column.to_numpy()
                for column in pa.Table.from_batches(block_batches).columns
            )
            bins = np.array(list(map(np.searchsorted, bin_edges, features)), np.uint8)
            return pa.record_batch(
                {"bins": [bins.tobytes()], "targets": [targets.astype(float).tobytes()]}
            )

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_block:
                yield encode_block(buffer)
                buffer = []
        if buffer:
            yield encode_block(buffer)

    blocks = df.mapInArrow(encode_partition, "bins binary, targets binary").rdd
    return blocks.map(
        lambda row: (
            np.frombuffer(row[0], np.uint8).reshape(len(bin_edges), -1),
            np.frombuffer(row[1]),
        )
    )


def _compute_pair_histograms(
    blocks: RDD, regions: Sequence[Region], num_features: int, num_bins: int
) -> np.ndarray:
    """Sum weights by (region, feature, bin, feature, bin) in one pass, or count rows if the weights are None."""
    pairs = list(combinations(range(num_features), 2))

    def aggregate_partition(partition: Iterator) -> Iterator[np.ndarray]:
        totals = np.zeros((len(regions), len(pairs), num_bins * num_bins))
        for bins, weights in partition:
            for region, region_totals in zip(regions, totals, strict=True):
                mask = np.ones(bins.shape[1], bool)
                for feature, split_bin, is_above in region:
                    mask &= (bins[feature] > split_bin) == is_above
                region_bins = bins.compress(mask, axis=1).astype(np.uint16)
                offsets = region_bins * num_bins
                region_weights = None if weights is None else weights[mask]
                for histogram, (first, second) in zip(
                    region_totals, pairs, strict=True
                ):
                    histogram += np.bincount(
                        offsets[first] + region_bins[second],
                        region_weights,
                        len(histogram),
                    )
        yield totals

    partials = blocks.mapPartitions(aggregate_partition)
    totals = (
        partials.treeReduce(np.add)
        if blocks.getNumPartitions() > MAX_DIRECT_RESULTS
        else partials.reduce(np.add)
    )
    histograms = np.zeros(
        (len(regions), num_features, num_bins, num_features, num_bins)
    )
    for pair_idx, (first, second) in enumerate(pairs):
        histograms[:, first, :, second] = totals[:, pair_idx].reshape(
            -1, num_bins, num_bins
        )
    histograms += histograms.transpose(0, 3, 4, 1, 2)
    for feature in range(num_features):
        histograms[:, feature, range(num_bins), feature, range(num_bins)] = histograms[
            :, feature, :, feature - 1
        ].sum(axis=-1)
    return histograms


def _update_region_counts(
    tree: Node, blocks: RDD, counts: dict[Region, np.ndarray]
) -> None:
    """Add the tree's regions to ``counts``, counting the smaller child of each split and subtracting for its sibling."""
    sibling_pairs = [
        tuple(
            _child_region(region, node, is_above)
            for is_above in sorted(
                (False, True), key=lambda side: node.children[side].rows
            )
        )
        for region, node in _regions(tree)
        if node.children and _child_region(region, node, True) not in counts
    ]
    if sibling_pairs:
        histograms = _compute_pair_histograms(
            blocks, [smaller for smaller, _ in sibling_pairs], *counts[()].shape[:2]
        )
        for (smaller, larger), histogram in zip(sibling_pairs, histograms, strict=True):
            counts[smaller], counts[larger] = (
                histogram,
                counts[smaller[:-1]] - histogram,
            )


def _child_region(region: Region, node: Node, is_above: bool) -> Region:
    return (*region, (node.feature, node.bin, is_above))


def _regions(node: Node, region: Region = ()) -> Iterator[tuple[Region, Node]]:
    """Yield ``(region, node)`` for every node of a tree, in pre-order."""
    yield region, node
    for child_idx, child in enumerate(node.children):
        yield from _regions(child, _child_region(region, node, bool(child_idx)))


def _grow_tree(sums: np.ndarray, counts: np.ndarray, min_leaf_rows: int) -> Node:
    root = _find_best_split(sums[0].sum(axis=0), counts[0].sum(axis=0), min_leaf_rows)
    child_slices = (
        (root.feature, bins)
        for bins in (slice(root.bin + 1), slice(root.bin + 1, None))
        if root.children
    )
    children = (
        _find_best_split(sums[idx].sum(axis=0), counts[idx].sum(axis=0), min_leaf_rows)
        for idx in child_slices
    )
    return root._replace(children=tuple(children))


def _find_best_split(sums: np.ndarray, counts: np.ndarray, min_leaf_rows: int) -> Node:
    """Build a node from (feature, bin) histograms, using the split with the largest variance reduction, if any."""
    total = float(sums[0].sum())
    num_rows = int(counts[0].sum())
    left_sums = sums.cumsum(axis=1)
    left_counts = counts.cumsum(axis=1)
    is_valid = np.minimum(left_counts, num_rows - left_counts) >= min_leaf_rows
    gains = (
        is_valid
        * (left_sums - left_counts * total / num_rows) ** 2
        / np.maximum(left_counts * (num_rows - left_counts), 1)
    )
    best_idx = divmod(
        int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))), gains.shape[1]
    )
    if not gains[best_idx]:
        return Node(total / num_rows, num_rows)
    left_sum = float(left_sums[best_idx])
    left_count = int(left_counts[best_idx])
    leaves = Node(left_sum / left_count, left_count), Node(
        (total - left_sum) / (num_rows - left_count), num_rows - left_count
    )
    return Node(total / num_rows, num_rows, *best_idx, float(gains[best_idx]), leaves)
