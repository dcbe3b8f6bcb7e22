import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from greenbar.llm.embedding_dedup import SearchConfig, cluster_embeddings
from greenbar.llm.tables import EMBEDDINGS
from tests.support import assert_same_rows, brute_force_components


def create_embeddings_df(spark, rows):
    extra_columns = dict.fromkeys(
        ("node", "scope", "vector", "n_links", "kept"), F.lit("extra")
    )
    return (
        spark.createDataFrame(rows, EMBEDDINGS.schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def brute_force_dedup(rows, threshold):
    ids, matrix, labels = map(np.array, zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = {
        node: min_id
        for node, min_id, _ in brute_force_components(
            ids[np.argwhere(adjacency)].tolist()
        )
    }
    return [
        (node, degree - 1, component_ids[node], node == component_ids[node])
        for node, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def generate_vectors_at_cosine(rng, matrix, cosine):
    """For each row, return a unit vector with exactly the given cosine similarity to it."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(matrix.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_single_label_rows(*vector_groups):
    return [
        (i, vector, 1)
        for i, vector in enumerate(np.vstack(vector_groups).astype(np.float32).tolist())
    ]


def test_pairs_chains_and_saturated_clusters_match_brute_force(scattered):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, 24))
    angles = np.arange(0, 3, 0.3)[:, None]
    vector_groups = [
        centres,
        centres[:60] + 0.3 * rng.standard_normal((60, 24)),
        centres[60] + 0.2 * rng.standard_normal((150, 24)),
        np.tile(centres[61], (200, 1)),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
    ]
    matrix = rng.permutation(np.vstack(vector_groups)).astype(np.float32).tolist()
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in enumerate(matrix)]
    config = SearchConfig(
        n_neighbours=3, max_neighbours=12, block_rows=100, min_recall=1.0
    )
    result_df = cluster_embeddings(create_embeddings_df(scattered, rows), 0.93, config)
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(rows, 0.93)])


def test_large_duplicate_cluster_does_not_stop_search_for_isolated_pairs(spark):
    rng = np.random.default_rng(3)
    random_vectors = rng.standard_normal((5_700, 64))
    near_duplicates = rng.standard_normal(64) + 1e-4 * rng.standard_normal((3_000, 64))
    rows = make_single_label_rows(
        generate_vectors_at_cosine(rng, random_vectors[:300], 0.931),
        random_vectors,
        near_duplicates,
    )
    config = SearchConfig(block_rows=24)
    result_rows = sorted(
        cluster_embeddings(create_embeddings_df(spark, rows), 0.93, config).collect()
    )
    recall = sum(row.n_links for row in result_rows[:600]) / 600
    assert recall >= config.min_recall
    assert result_rows[0].audited_recall == pytest.approx(recall)
    assert {(row.n_links, row.component_id) for row in result_rows[6_000:]} == {
        (2_999, 6_000)
    }


@pytest.mark.parametrize("noise", [0, 1e-5])
def test_saturated_neighbour_lists_preserve_links_between_groups(spark, noise):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 64)) / 8
    groups = np.repeat(
        np.vstack([centres, generate_vectors_at_cosine(rng, centres, 0.931)]),
        20,
        axis=0,
    )
    groups += noise * rng.standard_normal(groups.shape)
    rows = make_single_label_rows(groups, rng.standard_normal((500, 64)))
    config = SearchConfig(n_neighbours=3, max_neighbours=12, n_trees=1, block_rows=32)
    result_df = cluster_embeddings(create_embeddings_df(spark, rows), 0.93, config)
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(rows, 0.93)])


def test_counts_all_links_at_boundary_of_large_component(spark):
    rng = np.random.default_rng(5)
    centre = np.tile(rng.standard_normal(64), (300, 1))
    cluster = centre + 0.02 * rng.standard_normal(centre.shape)
    rows = make_single_label_rows(
        cluster, generate_vectors_at_cosine(rng, centre[:20], 0.93)
    )
    result_df = cluster_embeddings(
        create_embeddings_df(spark, rows),
        0.93,
        SearchConfig(block_rows=32, max_rounds=1),
    )
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(rows, 0.93)])


def test_zero_centroid_ring_and_signed_zero_duplicates_match_brute_force(spark):
    angles = np.arange(10) * math.pi / 10
    semicircle = np.column_stack([np.cos(angles), np.sin(angles), np.zeros(10)])
    rows = make_single_label_rows(
        semicircle, -semicircle, semicircle[:3], [[0.0, -0.0, 1.0], [-0.0, 0.0, 1.0]]
    )
    result_df = cluster_embeddings(
        create_embeddings_df(spark, rows), 0.93, SearchConfig(max_neighbours=12)
    )
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_dedup(rows, 0.93)])


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(vector, 1) for vector in invalid_vectors]
    singletons += [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    rows = [(i, *row) for i, row in enumerate(singletons)]
    rows += [(50, [1.0, 0.0], 1), (50, [1.0, 0.0], 1), (None, [3e38, 1.0], 1)]
    expected = [(i, 0, i, True) for i in range(len(singletons))]
    expected += [(50, 2, 50, True), (50, 2, 50, True), (None, 2, 50, False)]
    assert_same_rows(
        cluster_embeddings(create_embeddings_df(spark, rows), 0.93).drop(
            "audited_recall"
        ),
        expected,
    )


def test_audit_warns_on_low_recall(spark):
    rng = np.random.default_rng(2)
    matrix = np.tile(
        rng.standard_normal((200, 24)), (2, 1)
    ) + 0.2 * rng.standard_normal((400, 24))
    rows = [(i, vector, 1) for i, vector in enumerate(matrix.tolist())]
    config = SearchConfig(n_trees=1, block_rows=4, max_rounds=1)
    with pytest.warns(UserWarning, match="recall of only"):
        assert (
            cluster_embeddings(create_embeddings_df(spark, rows), 0.93, config)
            .first()
            .audited_recall
            < 0.9
        )
