"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plantlake.llm.jobs import embedding_neighbours
from plantlake.llm.neighbours import KdTree, chi_square_quantile, nearest_neighbours
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, stored


def reference_neighbours(rows: list[tuple], stride: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(np.float64)
    results = []
    for query_id, query in zip(
        ids[ids % stride == 0].tolist(), vectors[ids % stride == 0]
    ):
        scored = sorted(
            zip(np.linalg.norm(vectors - query, axis=1).tolist(), ids.tolist())
        )
        candidates = [(vec_id, score) for score, vec_id in scored if vec_id != query_id]
        results += [
            (query_id, rank, *match) for rank, match in enumerate(candidates[:10], 1)
        ]
    return results


def recall(actual: list[tuple], exact: list[tuple]) -> float:
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [
        math.isclose(scores.get((row[0], row[2]), -1), row[3], rel_tol=1e-12)
        for row in exact
    ]
    return sum(hits) / len(hits)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).integers(9, size=(1000, 3)).astype(float)
    tree = KdTree(points, 16)
    indices, distances = map(np.concatenate, zip(*tree.nearest_first(points[0] + 0.25)))
    exact = np.square(points - points[0] - 0.25).sum(axis=1)
    assert sorted(indices) == list(range(1000))
    assert distances.tolist() == exact[indices].tolist() == sorted(exact)
    assert all(
        tree.gaps(point)[leaf] == 0
        for point, leaf in zip(points, tree.leaves_of(points))
    )


def test_recall_on_sample_data(spark, learning_dir):
    exact = reference_neighbours(stored(learning_dir, "embeddings"), 100)
    assert recall(collect_rows(embedding_neighbours(spark, learning_dir)), exact) >= 0.9


@pytest.mark.parametrize("spread", [0, 6])
def test_recall_with_many_cells_and_duplicate_vectors(at_scale, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.normal(size=(1500, 32)) + spread * rng.choice(
        rng.normal(size=(20, 32)), 1500
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(at_scale, rows, "embeddings")
    queries_df = df.filter("vec_id % 10 = 0")
    exact = reference_neighbours(rows, 10)
    actual = collect_rows(
        nearest_neighbours(df, queries_df, shard_rows=100, sample_rows=400)
    )
    assert recall(actual, exact) >= 0.97
    assert_same_rows(
        *([row for row in result if row[0] % 3 == 0] for result in (actual, exact))
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [(0, [1, 0]), (1, [0, 1]), (2, [0, -1]), (3, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (2, [5, 5]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 4),
    ]
    df = make_df(spark, rows, "embeddings", clashing="id vector cell score")
    assert_same_rows(nearest_neighbours(df, df), reference_neighbours(valid_rows, 1))
