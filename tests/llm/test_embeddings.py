from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import (
    GraphSettings,
    RecallTooLowError,
    cluster_embeddings,
)
from tallyhouse.llm.proximity_graph import (
    build_adjacency,
    find_medoid,
    build_pruned_edges,
    range_search,
)
from tallyhouse.llm.vector_shards import (
    partition_shards,
    normalize_rows,
    build_overlapping_shards,
)
from tests.llm import plain
from tests.llm.samples import index_by_id

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.fixture(scope="module")
def rows():
    """Pairs above and below the threshold, exact duplicates, and a dense near-duplicate cluster (a third of all rows)."""
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(400, 32)))
    dense_cluster = make_vectors_at_cosine(
        rng, base[[0] * 400], rng.uniform(0.96, 1, 400)
    )
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base, rng.uniform(0.91, 0.97, 400)),
            base[:20],
            dense_cluster,
        ]
    )
    labels = [*np.arange(820) % 2, *[0] * 400]
    scaled = vectors * rng.choice([0.5, 1, 4], (len(vectors), 1))
    return list(
        zip(
            rng.permutation(len(labels)).tolist(),
            scaled.tolist(),
            map(int, labels),
            strict=True,
        )
    )


def test_range_search_from_medoid_finds_known_neighbours_in_sparse_graph():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(1000, 32)))
    graph = build_adjacency(*build_pruned_edges(vectors, 12), len(vectors))
    queries = normalize_rows(make_vectors_at_cosine(rng, vectors, np.full(1000, 0.94)))
    matches = range_search(
        vectors, graph, queries, np.full((1000, 1), find_medoid(vectors)), 0.93, beam=32
    )
    assert (
        graph.shape[1] <= 24
        and matches.diagonal().mean() > 0.97
        and matches.sum() == matches.diagonal().sum()
    )


def test_single_shard_cells_match_brute_force(spark, rows):
    result = index_by_id(
        cluster_embeddings(spark.createDataFrame(rows, SCHEMA), label_col="label"),
        "vec_id",
    )
    assert {
        vec_id: (row.n_links, row.component_id) for vec_id, row in result.items()
    } == plain.vector_groups(rows)
    assert all(
        row.kept == (vec_id == row.component_id) for vec_id, row in result.items()
    )


def test_recall_audit_widens_low_recall_index_without_false_positives(spark, rows):
    low_recall = GraphSettings(shard_size=64, overlap=1, degree=6, beam=4)
    result = index_by_id(
        cluster_embeddings(
            spark.createDataFrame(rows, SCHEMA), label_col="label", settings=low_recall
        ),
        "vec_id",
    )
    expected = plain.vector_groups(rows)
    assert all(row.n_links <= expected[vec_id][0] for vec_id, row in result.items())
    assert all(
        expected[row.component_id][1] == expected[vec_id][1]
        for vec_id, row in result.items()
    )
    assert (
        np.mean(
            [
                result[vec_id].n_links / n_links
                for vec_id, (n_links, _) in expected.items()
                if n_links
            ]
        )
        >= 0.9
    )
    assert result[0].audited_recall >= 0.9


def test_large_cells_are_clustered_hierarchically(spark, rows):
    single_cell_rows = [(vec_id, vector, 0) for vec_id, vector, _ in rows[:800]]
    points = spark.createDataFrame(
        single_cell_rows, "node long, vector array<double>, cell long"
    )
    shards = build_overlapping_shards(
        points, shard_size=50, overlap=2, threshold=0.93, max_clusters=8
    ).collect()
    assert (
        set(Counter(row.node for row in shards).values()) == {4} and len(shards) == 3200
    )
    assert max(Counter(row.shard for row in shards).values()) < 150


def test_dense_cluster_is_counted_exactly_and_compared_only_with_outside_points(spark):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.normal(size=(100, 32)))
    dense_cluster = make_vectors_at_cosine(
        rng, background[[0] * 1500], np.append(np.full(1497, 0.999), [0.93] * 3)
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([background, dense_cluster]).tolist())
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    result = cluster_embeddings(df, settings=GraphSettings(shard_size=100)).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result
    } == plain.vector_groups(rows)

    shards = build_overlapping_shards(
        df.toDF("node", "vector", "cell"), shard_size=100, overlap=3, threshold=0.93
    )
    assignments = [
        assignment
        for row in partition_shards(shards, 0.93, 200).collect()
        for assignment in row.places
    ]
    assert max(Counter(assignment[:2] for assignment in assignments).values()) < 250
    assert sum(assignment.meets for assignment in assignments) < 1.1 * len(assignments)


def test_recall_audit_detects_missed_pairs_despite_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(101, 32)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(
                rng, base[[1, 2] + [0] * 1500], np.full(1502, 0.999)
            ),
        ]
    )
    vectors[101:103] = make_vectors_at_cosine(rng, base[1:3], np.full(2, 0.94))
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())], SCHEMA
    )
    original_search = embeddings._search
    monkeypatch.setattr(
        embeddings, "_search", lambda *args: original_search(*args).filter("links > 1")
    )
    monkeypatch.setattr(embeddings, "ATTEMPTS", 1)
    with pytest.raises(RecallTooLowError, match="Found 0.000"):
        cluster_embeddings(df, settings=GraphSettings(shard_size=400), audit_size=50)


def test_audited_recall_is_null_without_edges(spark):
    result = cluster_embeddings(
        spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    )
    assert [row.audited_recall for row in result.collect()] == [None, None]
    assert dict(result.dtypes)["audited_recall"] == "double"


def test_pair_counted_in_another_shard_is_still_connected():
    vectors = pa.array([[1.0, 0.0], [1.0, 0.1]])
    shared_values = {
        "copies": 1,
        "shard": 7,
        "shards": [3, 7],
        "part": 0,
        "host": 0,
        "guest": 0,
    }
    node_columns = {
        "node": [1, 2],
        "vector": vectors,
        "neighbours": [[2], [1]],
        "crowd": pa.nulls(2, pa.int64()),
    }
    partition = pa.table(
        node_columns | {name: [value] * 2 for name, value in shared_values.items()}
    )
    assert embeddings._search_partition_graph(partition, 0.93, beam=2).to_pylist() == [
        {"node": 2, "links": 0, "parent": 1}
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    connected_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    df = spark.createDataFrame(
        [(*row, "x") for row in isolated_rows + connected_rows],
        f"{SCHEMA}, node string",
    )
    actual = Counter(
        tuple(row[:4]) for row in cluster_embeddings(df, label_col="label").collect()
    )
    assert actual == Counter(
        [(n, 0, n, True) for n, _, _ in isolated_rows]
        + [(n, 3, 30, n == 30) for n, _, _ in connected_rows]
    )
    assert cluster_embeddings(df.limit(0)).count() == 0
