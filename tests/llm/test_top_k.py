"""Tests for exact top-k inner product search, checked against brute force."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.cover_tree import (
    DualTreeSearch,
    build_tree,
    search_forest,
    tree_from_bytes,
    tree_to_bytes,
)
from tallyhouse.llm.top_k import forest_counts, top_k
from tests.support import assert_matches_sql, values


def brute_force_top_k(points, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (points @ points[query_id]).tolist()
        top_matches = sorted(
            (-score, n) for n, score in enumerate(scores) if n != query_id
        )[:k]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_matches, 1)
        ]
    return results


def assert_matches_brute_force(points, stride, k, leaf_size):
    ids = np.arange(len(points))
    trees = build_tree(ids[::stride], points[::stride], leaf_size), build_tree(
        ids, points, leaf_size
    )
    search = DualTreeSearch(*trees, k, exclude_self=True)
    actual = [
        row
        for batch in search.run()
        for row in zip(*(column.tolist() for column in batch))
    ]
    expected = [
        (query_id, n, score)
        for query_id, _, n, score in brute_force_top_k(points, ids[::stride], k)
    ]
    assert sorted(actual) == sorted(expected)
    return search


def generate_clustered_points(num_points, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    noise = rng.normal(scale=10, size=(num_points, 16))
    return (centres[rng.integers(60, size=num_points)] + noise).astype(np.int64)


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 999),
    st.integers(1, 120),
    st.integers(1, 6),
    st.sampled_from([0, 1, 3, 1000, 10**9]),
    st.integers(1, 8),
)
def test_search_is_exact_with_ties_duplicates_and_large_values(
    seed, num_points, dimensions, max_abs, k
):
    points = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_points, dimensions)
    )
    assert_matches_brute_force(points, 3, k, leaf_size=4)


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 999),
    st.integers(5, 120),
    st.sampled_from([0, 1, 127, 128, 32_768, 10**9]),
    st.integers(1, 8),
    st.integers(1, 5),
)
def test_forest_search_is_exact_after_serialization(
    seed, num_points, max_abs, k, num_trees
):
    ids = np.arange(num_points)
    points = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_points, 3)
    )
    serialized_trees = [
        tree_to_bytes(build_tree(ids[n::num_trees], points[n::num_trees], 4))
        for n in range(num_trees)
    ]
    query_tree = build_tree(ids[::3], points[::3], 4)
    actual = search_forest(
        query_tree, map(tree_from_bytes, serialized_trees), k, exclude_self=True
    )
    expected = [
        (query_id, n, score)
        for query_id, _, n, score in brute_force_top_k(points, ids[::3], k)
    ]
    assert list(zip(*actual)) == expected


def test_bounds_from_previous_tree_prune_lower_scoring_tree_at_root():
    ids = np.arange(500)
    points = np.random.default_rng(0).integers(900, 1000, (500, 8))
    query_tree = build_tree(ids[:50], points[:50])
    first_search = DualTreeSearch(
        query_tree, build_tree(ids, points), 5, exclude_self=True
    )
    list(first_search.run())
    second_search = DualTreeSearch(
        query_tree, build_tree(ids + 500, points // 2), 5, True, first_search.floor
    )
    assert not list(second_search.run()) and second_search.scored <= 1 + 50


def test_forest_counts_stay_low_while_using_all_cores():
    assert forest_counts(320, 16_000, block_bytes=4 << 20, cores=8000) == (20, 1000)
    assert forest_counts(1, 40, block_bytes=4 << 20, cores=8) == (1, 8)
    assert forest_counts(1, 3, block_bytes=4 << 20, cores=8) == (1, 3)


def test_clustered_data_is_mostly_pruned():
    search = assert_matches_brute_force(
        generate_clustered_points(6000), 10, 5, leaf_size=32
    )
    assert search.scored < 0.1 * 6000 * 600


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(np.arange(500), generate_clustered_points(500), leaf_size=4)
    assert sorted(tree.ids) == list(range(500))
    for node, radius in enumerate(tree.radius):
        node_points = tree.points[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
        if children := list(range(tree.children[node], tree.children[node + 1])):
            assert tree.start[children[0]] == tree.start[node]
            assert tree.radius[children].max() <= radius / 1.3 + 1e-6
            centres = tree.points[tree.start[children]]
            assert all(
                np.linalg.norm(a - b) > radius / 1.3
                for a, b in combinations(centres, 2)
            )


@pytest.mark.parametrize("forest_bytes", [1, 20_000, 64 << 20])
def test_merges_results_across_query_and_corpus_blocks(
    spark, monkeypatch, forest_bytes
):
    monkeypatch.setattr("tallyhouse.llm.top_k.MAX_FOREST_BYTES", forest_bytes)
    points = generate_clustered_points(300) // 200
    points[100:200] = points[0]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, embedding array<int>"
    )
    result_df = top_k(vectors_df.where("vec_id % 2 = 0"), vectors_df, 3, block_rows=70)
    assert values(result_df) == brute_force_top_k(points, range(0, 300, 2), 3)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [np.nan]),
        (7, [np.inf]),
        (None, [9.0]),
    ]
    vectors_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<double>"
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS score")
    assert values(
        top_k(vectors_df.where("vec_id != 2"), vectors_df, 5, exclude_self=False)
    ) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (3, 3, 3, 0.0),
    ]
    assert (
        top_k(vectors_df, vectors_df.limit(0), 5).count()
        == top_k(vectors_df.limit(0), vectors_df, 5).count()
        == 0
    )


def test_sample_embeddings_match_reference_sql(spark, corpus_dir):
    result_df = queries.nearest_embeddings(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries_sql.NEAREST_EMBEDDINGS)
