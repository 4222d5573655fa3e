"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from stipple.llm import neighbours, queries
from stipple.llm.projection_forest import Forest
from tests.llm import by_hand
from tests.llm.support import cluttered, read_table_rows, make_table, write_tables


def collect_neighbours(result_df) -> dict[int, list[tuple]]:
    matches_by_query = {}
    for row in sorted(result_df.collect()):
        matches_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def compute_recall(actual: dict, expected: dict) -> float:
    assert actual.keys() == expected.keys() and all(
        len(actual[q]) == len(expected[q]) for q in expected
    )
    assert all(
        matches == sorted(matches, key=lambda pair: (-pair[1], pair[0]))
        for matches in actual.values()
    )
    return np.mean(
        [
            pair in expected[query_id]
            for query_id, matches in actual.items()
            for pair in matches
        ]
    )


def search(spark, vectors: np.ndarray, k: int, **options) -> tuple[dict, dict]:
    vectors, ids = vectors.astype(np.float32), np.arange(len(vectors))
    vectors_df = make_table(spark, "embeddings", list(enumerate(vectors)))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k, **options
    )
    return collect_neighbours(result_df), by_hand.nearest_neighbours(
        ids, vectors, ids[::10], k
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = map(
        np.array, zip(*read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    expected = by_hand.nearest_neighbours(ids, vectors, ids[ids % 20 == 0], 20)
    assert (
        compute_recall(
            collect_neighbours(queries.nearest_embeddings(spark, data_dir)), expected
        )
        >= 0.9
    )


def test_recall_generalises_beyond_probes_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 12)) * rng.lognormal(0, 0.5, (4000, 1))
    assert (
        compute_recall(*search(spark, vectors, 10, sample_rows=1000, probes=60)) >= 0.9
    )


def test_hot_vector_is_tiled_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 32)
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    vectors[::3] = 3
    actual, expected = search(spark, vectors, 5)
    assert compute_recall(actual, expected) >= 0.9
    assert all(
        actual[query_id] == expected[query_id] for query_id in range(0, 1500, 30)
    )


def test_duplicate_rows_are_indexed_and_queried_once(spark, monkeypatch):
    leaf_counts = []
    original_rows_per_leaf = neighbours._rows_per_leaf

    def rows_per_leaf_spy(*args) -> np.ndarray:
        leaf_counts.append(original_rows_per_leaf(*args))
        return leaf_counts[-1]

    monkeypatch.setattr(neighbours, "_rows_per_leaf", rows_per_leaf_spy)
    vectors_df = make_table(
        spark, "embeddings", [(0, [1, 0])] * 3000 + [(1, [2, 1]), (2, [1, 1])]
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 5, trees=4
    )
    index_counts, query_counts = leaf_counts
    assert index_counts.sum() == 3 * 4 and query_counts.max() == 1
    assert collect_neighbours(result_df) == {0: [(1, 2), (2, 1)]}


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (-20, [-1, 0]),
        (1, [0, 2]),
        (1, [0, 2]),
        (2, [0, 1]),
        (None, [9, 9]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    vectors_df = cluttered(make_table(spark, "embeddings", rows))
    actual = collect_neighbours(
        neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
        )
    )
    assert actual == {0: [(1, 0), (2, 0), (-20, -1)], -20: [(1, 0), (2, 0), (0, -1)]}


@pytest.mark.parametrize(
    "rows", [[], [(0, [1, 2])], [(1, [1, 2]), (2, [2, 1])], [(0, None)]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    result_df = queries.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_forest_traversal_starts_at_query_leaves_and_visits_every_leaf():
    vectors = np.random.default_rng(2).normal(size=(512, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(vectors, 1.0, trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(vectors)
    visited = list(forest.walk(vectors[0]))
    assert visited[:3] == list(leaves[0]) and sorted(visited) == list(range(48))
    assert set(np.bincount(leaves.ravel())) == {32}
