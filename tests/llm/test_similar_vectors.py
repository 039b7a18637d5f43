import math

import numpy as np

from adlog.llm import similar_vectors
from adlog.llm.queries import similar_embeddings
from adlog.llm.similar_vectors import find_similar_vectors
from adlog.llm.vector_graphs import DEGREE, Graph, build_graph, l2_normalize
from adlog.operators.components import find_component_roots
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_similarity_clusters(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.93) & (
        labels[:, None] == labels
    )
    return adjacency.sum(1) - 1, find_component_roots(
        len(points), *np.nonzero(adjacency)
    )


def test_range_search_from_medoid_finds_neighbors_in_sparse_graph():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(1_500, 24)))
    queries = l2_normalize(points[:200] + rng.normal(0, 0.03, (200, 24)))
    sources, targets = build_graph(points)
    assert len(sources) <= 2 * DEGREE * len(points)
    query_indices, point_indices = Graph(points, sources, targets).range_search(
        queries, np.full(200, 1_499), 0.93
    )
    assert (query_indices == point_indices).all() and len(query_indices) >= 196


def test_recall_against_brute_force_with_many_shards_and_dominant_cluster(spark):
    rng = np.random.default_rng(2)
    base_points = l2_normalize(rng.normal(size=(700, 32)))
    noisy_copies = base_points[:150].repeat(2, 0) + rng.normal(0, 0.055, (300, 32))
    dominant_cluster = base_points[-1] + rng.normal(0, 0.02, (500, 32))
    points = np.vstack(
        [
            base_points,
            noisy_copies,
            dominant_cluster,
            base_points[-2] * rng.uniform(1, 9, (150, 1)),
            base_points[[-3] * 50],
        ]
    )
    labels = (np.arange(len(points)) % 10 == 0).astype(int)
    vectors_df = spark.createDataFrame(
        list(zip(range(len(points)), points.tolist(), labels.tolist())), VECTORS_SCHEMA
    )

    actual = (
        find_similar_vectors(vectors_df, shard_nodes=128).orderBy("vec_id").toPandas()
    )
    link_counts, components = brute_force_similarity_clusters(points, labels)
    assert (actual.n_links <= link_counts).all() and (
        components[actual.component_id] == components
    ).all()
    assert (
        actual.n_links.sum() >= 0.97 * link_counts.sum()
        and actual.n_links[700:1000].sum() >= 0.9 * link_counts[700:1000].sum()
    )
    assert (actual.component_id == components).mean() >= 0.97
    assert (
        abs(actual.audited_recall[0] - actual.n_links.sum() / link_counts.sum()) < 0.02
    )


def test_recall_audit_detects_missed_small_clusters_despite_dominant_cluster(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.normal(size=(41, 32)))
    points = centroids.repeat([100] + [2] * 40, 0) + rng.normal(0, 0.01, (180, 32))
    vectors_df = spark.createDataFrame(
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
        VECTORS_SCHEMA,
    )
    original_search = similar_vectors._search
    miss_conditions = iter(["node >= 100", "false"])

    def search_missing_pairs_on_first_call(*args):
        return original_search(*args).selectExpr(
            "* EXCEPT (n_links)", f"if({next(miss_conditions)}, 0, n_links) AS n_links"
        )

    monkeypatch.setattr(similar_vectors, "_search", search_missing_pairs_on_first_call)
    actual = find_similar_vectors(vectors_df).orderBy("vec_id").collect()
    assert [row.n_links for row in actual] == [99] * 100 + [1] * 80


def test_audited_recall_is_null_without_true_links(spark):
    result_df = find_similar_vectors(
        spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], VECTORS_SCHEMA)
    )
    assert [row.audited_recall for row in result_df.collect()] == [None, None]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, make_unit_vector(0.930000001), 1),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], 2),
        (6, make_unit_vector(0.929999999), 2),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    actual = find_similar_vectors(
        with_conflicting_columns(
            spark.createDataFrame(rows, VECTORS_SCHEMA), "node", "row", "kept"
        )
    ).collect()

    expected_linked = {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    expected = [
        (vec_id, *expected_linked.get(vec_id, (0, vec_id, True)))
        for vec_id, _, _ in rows
    ]
    assert sorted((row[:4] for row in actual), key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert (
        find_similar_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force_on_sample_data(spark, small):
    embeddings = (
        spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").toPandas()
    )
    link_counts, components = brute_force_similarity_clusters(
        np.stack(embeddings.embedding), embeddings.label.to_numpy()
    )
    actual = similar_embeddings(spark, small).orderBy("vec_id").toPandas()
    assert (actual.n_links == link_counts).all() and (
        actual.component_id == embeddings.vec_id.to_numpy()[components]
    ).all()
