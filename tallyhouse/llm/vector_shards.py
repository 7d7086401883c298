"""Overlapping shards: each vector is assigned to its few nearest clusters so that similar vectors share a shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import saved

MAX_CLUSTERS_PER_SPLIT = 512
SAMPLE_PER_CLUSTER = 32
ROWS_PER_GROUP = 8192
KMEANS_ITERATIONS = 8
# Upper bound on the rounding error of a float32 cosine similarity.
FLOAT32_TOLERANCE = 1e-4


def to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled by powers of two so squares do not overflow or underflow."""
    rows = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def build_overlapping_shards(
    points: DataFrame,
    shard_size: int,
    overlap: int,
    threshold: float,
    max_clusters: int = MAX_CLUSTERS_PER_SPLIT,
) -> DataFrame:
    """Return ``node``, ``shard`` and ``fit`` (cosine similarity to the centroid, if any) for each shard assignment.

    ``points`` has the columns ``node``, ``vector`` and ``cell``; shards never span cells. A cell with more than
    ``shard_size`` points is clustered by k-means on a sample of about ``SAMPLE_PER_CLUSTER`` points per cluster, and
    hierarchically if it needs more than ``max_clusters``. Each split assigns a point to ``overlap`` clusters. All
    assignments are kept, because nearby points may disagree on the best clusters across different shards. Points with a
    cosine similarity of at least ``threshold`` never seed separate clusters, so a group of near-duplicates stays
    together regardless of its size.
    """
    assignments = points.select(
        "node",
        "vector",
        F.col("cell").cast("long").alias("shard"),
        F.lit(-1.0).alias("fit"),
    )
    max_size = assignments.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    reduction_factor = max(max_clusters / overlap, 2)
    levels = (
        math.ceil(math.log(max_size / shard_size, reduction_factor))
        if max_size > shard_size
        else 0
    )
    for level in range(levels):
        # Splitting replicates each point ``overlap`` times, which costs more than searching a slightly oversized shard.
        size_limit = shard_size * (overlap if level else 1)
        target_clusters = F.ceil(F.col("members") * overlap / shard_size)
        sizes = (
            assignments.groupBy("shard")
            .agg(F.count("*").alias("members"))
            .filter(F.col("members") > size_limit)
        )
        large_shards = saved(
            sizes.withColumn("clusters", F.least(target_clusters, F.lit(max_clusters))),
            "vector-sizes",
        )
        assignments = assignments.join(large_shards, "shard", "left_anti").unionByName(
            _split_large_shards(assignments, large_shards, overlap, threshold)
        )
        assignments = saved(
            assignments if level + 1 < levels else assignments.drop("vector"),
            "vector-shards",
        )
    return assignments.select("node", "shard", "fit")


def partition_shards(shards: DataFrame, threshold: float, part_size: int) -> DataFrame:
    """Split shards into partitions of about ``part_size``. Return ``crowd`` and ``places`` for each ``node``.

    Points within half the threshold angle of one centroid are all within the threshold of each other. They form a
    clique (``crowd``), which needs no internal comparisons. A shard's largest clique gets the last partitions, and all
    other points get the first ones, which are marked ``indexed``. Each entry in ``places`` holds a shard, a partition
    (``part``) and the number of the shard's leading partitions to compare that partition with (``meets``).
    """
    is_central = F.col("fit") >= math.sqrt((1 + threshold) / 2) + FLOAT32_TOLERANCE
    clique_id = F.min(F.when(is_central, F.col("shard"))).over(
        Window.partitionBy("node")
    )
    members = saved(
        shards.select("node", "shard", clique_id.alias("crowd")), "vector-members"
    )
    largest_clique = F.max(
        F.when(F.col("crowd").isNotNull(), F.struct("count", "crowd"))
    )
    sizes = members.groupBy("shard", "crowd").count().groupBy("shard")
    layout = sizes.agg(
        largest_clique["crowd"].alias("largest"),
        F.ceil(
            (F.sum("count") - F.coalesce(largest_clique["count"], F.lit(0))) / part_size
        ).alias("indexed_parts"),
        F.coalesce(F.ceil(largest_clique["count"] / part_size), F.lit(0)).alias(
            "crowd_parts"
        ),
    )
    assignment = F.expr(
        """IF(crowd = largest,
            struct(shard, indexed_parts + pmod(node, crowd_parts) AS part, false AS indexed, indexed_parts AS meets),
            struct(shard, pmod(node, indexed_parts) AS part, true AS indexed, indexed_parts + crowd_parts AS meets))"""
    )
    by_node = members.join(saved(layout, "vector-layout"), "shard").groupBy(
        "node", "crowd"
    )
    return by_node.agg(F.sort_array(F.collect_list(assignment)).alias("places"))


def _split_large_shards(
    assignments: DataFrame, large_shards: DataFrame, overlap: int, threshold: float
) -> DataFrame:
    """Cluster the large shards. Points are assigned in salted groups, with the centroids replicated to each group."""
    large_shards = large_shards.withColumn(
        "salts", F.ceil(F.col("members") / ROWS_PER_GROUP)
    )
    rows = assignments.join(large_shards, "shard").withColumn(
        "draw", F.xxhash64("node", "shard")
    )
    sample = rows.filter(
        F.pmod("draw", "members") < F.col("clusters") * SAMPLE_PER_CLUSTER
    )
    centroids = sample.groupBy("shard").applyInArrow(
        lambda group: _fit_centroids(group, threshold),
        "parent long, salts long, centroids array<float>",
    )
    replicas = centroids.select(
        "parent",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("copy"),
        "centroids",
    )
    salted = rows.select(
        "shard", F.pmod("draw", "salts").alias("salt"), "node", "vector"
    ).groupBy("shard", "salt")
    vector_type = assignments.schema["vector"].dataType.simpleString()
    clustered = salted.cogroup(replicas.groupBy("parent", "copy")).applyInArrow(
        lambda points, shard_centroids: _assign_clusters(
            points, shard_centroids, overlap
        ),
        f"shard long, node long, vector {vector_type}, cluster long, fit double",
    )
    return clustered.select(
        "node", "vector", F.xxhash64("shard", "cluster").alias("shard"), "fit"
    )


def _fit_centroids(sample: pa.Table, threshold: float) -> pa.Table:
    """Run spherical k-means with farthest-first seeding, so that a group of near-duplicates gets a single centroid."""
    vectors = normalize_rows(to_scaled_matrix(sample.sort_by("draw")["vector"]))
    seeds, max_similarity = [0], vectors @ vectors[0]
    while (
        len(seeds) < min(sample["clusters"][0].as_py(), len(vectors))
        and max_similarity.min() < threshold
    ):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[seeds[-1]])
    centroids = vectors[seeds]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids = normalize_rows(sums)
    flat_centroids = pa.array([centroids.ravel()], pa.list_(pa.float32()))
    return pa.table(
        {
            "parent": sample["shard"][:1],
            "salts": sample["salts"][:1],
            "centroids": flat_centroids,
        }
    )


def _assign_clusters(points: pa.Table, centroids: pa.Table, overlap: int) -> pa.Table:
    """Assign each point to its ``overlap`` nearest clusters. A shard with an empty sample remains a single cluster."""
    similarities = np.zeros((len(points), 1))
    if len(points) and len(centroids):
        vectors = normalize_rows(to_scaled_matrix(points["vector"]))
        similarities = (
            vectors
            @ centroids["centroids"][0]
            .values.to_numpy()
            .reshape(-1, vectors.shape[1])
            .T
        )
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :overlap]
    replicas = points.select(["shard", "node", "vector"]).take(
        np.repeat(np.arange(len(points)), nearest.shape[1])
    )
    top_similarities = (
        np.take_along_axis(similarities, nearest, axis=1).ravel().astype(float)
    )
    return replicas.append_column("cluster", pa.array(nearest.ravel())).append_column(
        "fit", pa.array(top_similarities)
    )
