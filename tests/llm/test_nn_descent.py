"""Tests for NN-descent against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from rinkstats.llm import nn_descent, queries
from rinkstats.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    find_component_min_ids,
    read_sample_table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_expected_duplicates(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], np.float64)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    labeled = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        find_component_min_ids(ids, np.argwhere(adjacency)),
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in labeled
    ]


def generate_clusters(sizes: list[int], spread: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    vectors = (centroids + spread * rng.normal(size=centroids.shape)).astype(np.float32)
    return list(enumerate(rng.permutation(vectors).tolist()))


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    expected = compute_expected_duplicates(
        read_sample_table(corpus_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(
        queries.embedding_near_dedup(spark, corpus_dir).drop("audited_recall"), expected
    )


def test_pairs_saturated_neighbour_lists_and_cluster_spanning_blocks(
    spark, as_if_large
):
    rows = generate_clusters([1] * 600 + [2] * 60 + [12, 25, 40, 400], spread=0.19)
    rows += [(5000 + n, rows[n % 20][1]) for n in range(100)]
    result = find_near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), NNDescentConfig(block_size=100)
    )
    assert_rows_equal(
        result, [(*row, 1.0) for row in compute_expected_duplicates(rows)]
    )


def test_dense_clusters_connected_by_one_edge_form_one_component(spark):
    # Dense clusters lie at 0 and 19 degrees, and the similarity threshold is 18.2 degrees. The first
    # two vectors connect the clusters, and the third is the only neighbour of the fourth.
    angles = np.radians([0.5, 18.5, -0.5, -18.5] + [0] * 700 + [19] * 700 + [38] * 100)
    noise = np.random.default_rng(0).normal(size=(len(angles), 30))
    noise[[1, 3]] = noise[[0, 2]]
    noise *= 0.05 / np.linalg.norm(noise, axis=1, keepdims=True)
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise]).astype(
        np.float32
    )
    rows = list(enumerate(vectors.tolist()))
    config = NNDescentConfig(trees=2, leaf_size=40, block_size=300)
    result = find_near_duplicate_vectors(create_df(spark, rows, VECTORS_SCHEMA), config)
    assert result.filter("kept").count() == 2
    assert_rows_equal(
        result, [(*row, 1.0) for row in compute_expected_duplicates(rows)]
    )


def test_neighbour_expansion_finds_pairs_missed_by_trees(spark, monkeypatch):
    original_tree_offers = nn_descent._tree_offers
    monkeypatch.setattr(
        nn_descent,
        "_tree_offers",
        lambda rows, _, config: original_tree_offers(rows, 0, config),
    )
    rows = generate_clusters([20] * 30, spread=0.1)
    small_leaf_config = NNDescentConfig(trees=3, leaf_size=3)
    result = find_near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), small_leaf_config
    ).collect()
    assert sum(row.n_links for row in result) >= 0.97 * 19 * len(rows)


def test_recall_audit_warns_when_search_stops_early(spark):
    rows = generate_clusters([20] * 10, spread=0.1)
    with pytest.warns(UserWarning, match="audited recall"):
        config = NNDescentConfig(trees=1, leaf_size=4, max_rounds=0)
        result = find_near_duplicate_vectors(
            create_df(spark, rows, VECTORS_SCHEMA), config
        ).collect()
    recall = sum(row.n_links for row in result) / (19 * len(rows))
    assert result[0].audited_recall == pytest.approx(recall) and recall < 0.2


def generate_dense_cluster_and_pairs() -> list[tuple]:
    """Generate 40 pairs just above the threshold (ids below 80), singletons and a dense cluster."""
    rng = np.random.default_rng(0)
    first, orthogonal = np.linalg.qr(rng.normal(size=(40, 32, 2))).Q.transpose(2, 0, 1)
    second = 0.955 * first + math.sqrt(1 - 0.955**2) * orthogonal
    dense_cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(3000, 32))
    vectors = np.vstack([first, second, rng.normal(size=(1800, 32)), dense_cluster])
    return list(enumerate(vectors.astype(np.float32).tolist()))


def test_dense_cluster_does_not_stop_pair_search_early(spark):
    rows = generate_dense_cluster_and_pairs()
    result = find_near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), NNDescentConfig(trees=1, neighbours=2)
    )
    assert result.filter("vec_id < 80 AND n_links = 1").count() == 80
    assert_rows_equal(
        result, [(*row, 1.0) for row in compute_expected_duplicates(rows)]
    )


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    vectors = create_df(spark, generate_dense_cluster_and_pairs(), VECTORS_SCHEMA)
    with pytest.warns(UserWarning, match="audited recall"):
        result = find_near_duplicate_vectors(
            vectors, NNDescentConfig(trees=1, max_rounds=0)
        ).collect()
    recall = sum(row.n_links for row in result if row.vec_id < 80) / 80
    assert result[0].audited_recall == pytest.approx(recall) and recall < 0.9


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_embeddings))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
        (None, [1e-40, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [5.0])]
    expected = [
        (n, 0, n, True) for n in (*range(len(invalid_embeddings)), 22, 23, None)
    ]
    expected += [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    vectors = with_conflicting_columns(
        create_df(spark, rows, VECTORS_SCHEMA), "node", "digest", "n_links"
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors).drop("audited_recall"), expected
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
