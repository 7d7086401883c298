"""Find near-duplicate embeddings using range search on a robust-pruned proximity graph.

Identical vectors are deduplicated into a single point. A graph is built for each overlapping cluster shard, each
point's adjacency lists are merged, and every shard is searched along the merged edges that stay within it. Candidate
pairs are verified in double precision, and recall is audited with a brute-force search on a sample of points.

A shard that clustering cannot shrink enough is split into partitions of bounded size, and each partition's graph is
queried with the points of the others. Dense clusters of near-identical vectors (the ``crowd`` column) are counted
instead of searched: the triangle inequality guarantees that their members are linked, so the cost is linear. Searches
emit counts and one edge per point rather than all pairs, and no vectors are shuffled after the search stage.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.components import connected_components, union_find
from tallyhouse.llm.frames import id_nulls_last, saved, checkpoint_with_metrics
from tallyhouse.llm.proximity_graph import (
    build_adjacency,
    paired_dot_products,
    find_medoid,
    build_pruned_edges,
    range_search,
)
from tallyhouse.llm.vector_shards import (
    FLOAT32_TOLERANCE,
    partition_shards,
    normalize_rows,
    to_scaled_matrix,
    build_overlapping_shards,
)
from tallyhouse.operators.joins import lookup_join

ATTEMPTS = 3
# Above this many points, the audit sample size grows with the square root of the point count.
AUDIT_SCALING_THRESHOLD = 10_000
# If the sample has fewer linked points than this, keep sampling up to AUDIT_EXPANSION_FACTOR times its initial size.
AUDIT_MIN_EVIDENCE = 100
AUDIT_EXPANSION_FACTOR = 8
AUDIT_QUERY_BATCH_SIZE = 16_384
AUDIT_PAIR_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class GraphSettings:
    """Index settings: points per shard, shards per point, edges per node in each shard, and greedy search beam width."""

    shard_size: int = 1024
    overlap: int = 3
    degree: int = 12
    beam: int = 8

    def widened(self) -> "GraphSettings":
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


class RecallTooLowError(RuntimeError):
    """Raised when the audited recall is still below the required minimum after the final attempt."""


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
    audit_size: int = 2000,
    min_recall: float = 0.9,
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. For each input row, returns its id, ``n_links`` (the number of other
    rows linked directly), ``component_id`` (the smallest id in its connected component), ``kept`` (whether that is the
    row's own id) and ``audited_recall``: the fraction of true links found for a sample of ``audit_size`` points, or
    more for a large or sparse table. Links within a dense cluster need no search and are excluded from the recall, which
    is null if the sample has no other links. If recall is below ``min_recall``, the index is rebuilt with larger
    settings, and ``RecallTooLowError`` is raised once all attempts are exhausted.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows are linked like any other identical vectors, and null ids sort last. Empty input produces empty
    output.
    """
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col(id_col).alias("id"),
        F.when(is_valid, F.xxhash64(label, F.size(vector))).alias("cell"),
        F.when(is_valid, vector).alias("vector"),
    )
    rows = rows.withColumn(
        "digest",
        F.array(F.xxhash64("cell", "vector"), F.xxhash64(F.reverse("vector"), "cell")),
    )
    by_vector = rows.filter("cell IS NOT NULL").groupBy("digest", "cell", "vector")
    points = by_vector.agg(
        F.min(id_nulls_last("id")).alias("first_id"), F.count("*").alias("copies")
    )
    points, point_metrics = checkpoint_with_metrics(
        points.withColumn("node", F.xxhash64("first_id", "cell", "vector")),
        "vector-points",
    )

    for _ in range(ATTEMPTS):
        links, link_metrics = checkpoint_with_metrics(
            _search(points, threshold, settings),
            "vector-links",
            crowded="count(counted)",
        )
        link_counts = links.groupBy("node").agg(
            F.sum("links").alias("links"), F.sum("counted").alias("counted")
        )
        stratum_sizes = {
            False: point_metrics["rows"] - link_metrics["crowded"],
            True: link_metrics["crowded"],
        }
        recall = _estimate_recall(
            points, link_counts, stratum_sizes, threshold, audit_size
        )
        if recall is None or recall >= min_recall:
            break
        settings = settings.widened()
    else:
        raise RecallTooLowError(
            f"Found {recall:.3f} of the audited links; {min_recall} is required"
        )

    points_with_counts = (
        points.drop("cell", "vector")
        .join(link_counts.drop("counted"), "node", "left")
        .fillna(0, "links")
    )
    components = _add_component_ids(
        points_with_counts, links.filter("parent < node").select("node", "parent")
    )
    valid_rows = rows.filter("cell IS NOT NULL").join(components, "digest")
    valid_rows = valid_rows.selectExpr(
        "id", "links + copies - 1 AS n_links", "component_id"
    )
    invalid_rows = rows.filter("cell IS NULL").select(
        "id", F.lit(0).cast("long"), id_nulls_last("id")
    )
    return valid_rows.union(invalid_rows).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        (id_nulls_last("id") == F.col("component_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _add_component_ids(points: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest row id in each point's connected component."""
    labelled = points.join(connected_components(links), "node", "left")
    labelled = saved(
        labelled.withColumn("component", F.coalesce("component", "node")),
        "vector-components",
    )
    return lookup_join(
        labelled,
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )


def _search(points: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Search all shards and return one row per search and linked point.

    Each row has the ``node``, the number of rows linked to it in that search (``links``) and the smallest node connected
    to it (``parent``). Members of a dense cluster get an extra row whose link count is also reported in ``counted``.
    """
    shards = build_overlapping_shards(
        points, settings.shard_size, settings.overlap, threshold
    )
    assignments = partition_shards(shards, threshold, 2 * settings.shard_size)
    assigned_points = saved(
        points.select("node", "vector", "copies").join(assignments, "node"),
        "vector-places",
    )

    partitions = (
        assigned_points.select("node", "vector", F.inline("places"))
        .filter("indexed")
        .groupBy("shard", "part")
    )
    edges = partitions.applyInArrow(
        lambda part: _build_partition_graph(part, settings.degree),
        "node long, neighbours array<int>",
    )
    neighbours = F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours"))))
    graph = saved(
        edges.groupBy("node").agg(neighbours.alias("neighbours")), "vector-graph"
    )
    with_neighbours = assigned_points.join(graph, "node", "left")
    members = with_neighbours.select(
        "*", F.col("places.shard").alias("shards"), F.inline("places")
    ).drop("places")
    search_inputs = members.filter("meets > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    search_inputs = search_inputs.withColumns(
        {"host": F.least("part", "other"), "guest": F.greatest("part", "other")}
    )
    search_links = search_inputs.groupBy("shard", "host", "guest").applyInArrow(
        lambda group: _search_partition_graph(group, threshold, settings.beam),
        "node long, links long, parent long",
    )
    dense_points = assigned_points.filter("crowd IS NOT NULL").select(
        "node", "copies", "crowd"
    )
    dense_clusters = dense_points.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("parent")
    )
    dense_links = lookup_join(dense_points, dense_clusters, ["crowd"]).selectExpr(
        "node", "total - copies AS links", "parent"
    )
    return search_links.unionByName(
        dense_links.withColumn("counted", F.col("links")), allowMissingColumns=True
    )


def _build_partition_graph(part: pa.Table, degree: int) -> pa.Table:
    """Build a partition's adjacency lists. Edges only guide the search, so target ids are truncated to the low 32 bits."""
    part = part.sort_by("node")
    nodes = part["node"].to_numpy()
    sources, targets = build_pruned_edges(
        normalize_rows(to_scaled_matrix(part["vector"])), degree
    )
    return pa.table(
        {
            "node": nodes,
            "neighbours": to_list_array(
                nodes[targets].astype(np.int32), sources, len(nodes)
            ),
        }
    )


def _search_partition_graph(group: pa.Table, threshold: float, beam: int) -> pa.Table:
    """Query the ``host`` partition's graph with the ``guest`` partition's points (a self-join if they are the same)."""
    group = group.sort_by([("part", "ascending"), ("node", "ascending")])
    nodes = group["node"].to_numpy()
    copies = group["copies"].to_numpy()
    vectors = to_scaled_matrix(group["vector"])
    a, b = _find_similar_pairs(
        group, normalize_rows(vectors), threshold - FLOAT32_TOLERANCE, beam
    )
    norms = np.linalg.norm(vectors, axis=1)
    verified = (
        paired_dot_products(vectors, a, vectors, b) / (norms[a] * norms[b]) >= threshold
    )
    a, b = a[verified], b[verified]

    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    parents = sorted_nodes[
        union_find(np.arange(len(sorted_nodes)), ranks[a], ranks[b])[ranks]
    ]
    should_count = ~_is_counted_elsewhere(group, a, b)
    a, b = a[should_count], b[should_count]
    link_counts = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    return pa.table({"node": nodes, "links": link_counts, "parent": parents}).filter(
        (link_counts > 0) | (parents < nodes)
    )


def _find_similar_pairs(
    group: pa.Table, vectors: np.ndarray, min_similarity: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs by range search from the medoid and, if the query is in the graph, from its own node."""
    num_indexed = int((group["part"].to_numpy() == group["host"].to_numpy()).sum())
    is_self_join = group["host"][0] == group["guest"][0]
    if not is_self_join and num_indexed in (0, len(group)):
        return np.zeros(0, int), np.zeros(0, int)
    neighbour_lists = group["neighbours"][:num_indexed].combine_chunks()
    truncated_ids = group["node"][:num_indexed].cast(pa.int32(), safe=False)
    targets = (
        pc.index_in(neighbour_lists.flatten(), truncated_ids).fill_null(-1).to_numpy()
    )
    graph = build_adjacency(
        pc.list_parent_indices(neighbour_lists).to_numpy()[targets >= 0],
        targets[targets >= 0],
        num_indexed,
    )

    queries = vectors if is_self_join else vectors[num_indexed:]
    entry_points = np.full((len(queries), 1), find_medoid(vectors[:num_indexed]))
    if is_self_join:
        matches = range_search(
            vectors,
            graph,
            queries,
            np.column_stack([entry_points, np.arange(num_indexed)]),
            min_similarity,
            beam,
        )
        return np.nonzero(np.triu(matches | matches.T, 1))
    query_idx, matches = np.nonzero(
        range_search(
            vectors[:num_indexed],
            graph,
            queries,
            entry_points,
            min_similarity,
            4 * beam,
        )
    )
    return matches, num_indexed + query_idx


def _is_counted_elsewhere(group: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Flag pairs that share a dense cluster or a lower-numbered shard, so that they are not counted twice."""
    shard_lists = group["shards"].combine_chunks()
    row_indices = pc.list_parent_indices(shard_lists).to_numpy()
    shards = shard_lists.flatten().to_numpy()
    shares_lower_shard = np.zeros((len(group), len(group)), bool)
    for lower_shard in np.unique(shards[shards < group["shard"][0].as_py()]):
        members = row_indices[shards == lower_shard]
        shares_lower_shard[np.ix_(members, members)] = True
    same_dense_cluster = pc.equal(group["crowd"].take(a), group["crowd"].take(b))
    return shares_lower_shard[a, b] | same_dense_cluster.fill_null(False).to_numpy()


def _estimate_recall(
    points: DataFrame,
    link_counts: DataFrame,
    stratum_sizes: dict[bool, int],
    threshold: float,
    audit_size: int,
) -> float | None:
    """Return the minimum of per-link, per-point and per-cluster recall, so a few large clusters cannot mask misses.

    ``stratum_sizes`` holds the number of points inside (``True``) and outside (``False``) dense clusters. Each stratum
    is sampled and evaluated separately.
    """
    recalls = []
    for crowded, size in stratum_sizes.items():
        found, expected = _audit_sampled_links(
            points, link_counts, crowded, size, threshold, audit_size
        )
        if len(expected):
            recalls += [
                np.average(found / expected, weights=weights)
                for weights in (expected, None, 1 / expected)
            ]
    return round(float(min(*recalls, 1)), 6) if recalls else None


def _audit_sampled_links(
    points: DataFrame,
    link_counts: DataFrame,
    crowded: bool,
    size: int,
    threshold: float,
    audit_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one stratum and return the found and expected link counts, omitting points with no expected links."""
    num_queries = math.ceil(
        audit_size * math.sqrt(max(size / AUDIT_SCALING_THRESHOLD, 1))
    )
    min_buckets = math.ceil(num_queries / AUDIT_QUERY_BATCH_SIZE)
    num_buckets = (
        max(size * min_buckets // num_queries, 1) if size and num_queries else 0
    )
    found = expected = np.zeros(0, np.int64)
    for bucket in range(min(num_buckets, AUDIT_EXPANSION_FACTOR * min_buckets)):
        if bucket >= min_buckets and len(expected) >= AUDIT_MIN_EVIDENCE:
            break
        bucket_points = points.filter(
            F.pmod(F.xxhash64("node"), num_buckets) == bucket
        ).join(link_counts, "node", "left")
        sample = (
            bucket_points.filter(F.col("counted").isNotNull() == crowded)
            .fillna(0, ["links", "counted"])
            .toArrow()
        )
        partial_counts = points.mapInArrow(
            partial(_brute_force_search, sample, threshold), "query long, links long"
        )
        ground_truth = (
            partial_counts.groupBy("query").agg(F.sum("links").alias("links")).toArrow()
        )
        links, dense_links = (
            sample[name].to_numpy()[ground_truth["query"].to_numpy()]
            for name in ("links", "counted")
        )
        searchable_links = ground_truth["links"].to_numpy() - dense_links
        found = np.append(found, (links - dense_links)[searchable_links > 0])
        expected = np.append(expected, searchable_links[searchable_links > 0])
    return found, expected


def _brute_force_search(
    sample: pa.Table, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each sampled point's true links to rows in this partition, excluding its own exact duplicates."""
    link_counts = np.zeros(len(sample), np.int64)
    cells = sample["cell"].to_numpy()
    for batch in batches:
        for cell in np.intersect1d(cells, batch["cell"].to_numpy()):
            queries, candidates = sample.filter(cells == cell), pa.table(
                batch.filter(batch["cell"].to_numpy() == cell)
            )
            left, chunk_size = to_scaled_matrix(queries["vector"]), max(
                AUDIT_PAIR_BATCH_SIZE // len(queries), 1
            )
            for chunk in (
                candidates.slice(offset, chunk_size)
                for offset in range(0, len(candidates), chunk_size)
            ):
                right = to_scaled_matrix(chunk["vector"])
                cosines = (
                    left
                    @ right.T
                    / np.outer(
                        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                    )
                )
                is_linked = (cosines >= threshold) & (
                    queries["node"].to_numpy()[:, None] != chunk["node"].to_numpy()
                )
                link_counts[cells == cell] += is_linked @ chunk["copies"].to_numpy()
    yield pa.record_batch(
        {"query": np.flatnonzero(link_counts), "links": link_counts[link_counts > 0]}
    )
