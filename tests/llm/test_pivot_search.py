"""Tests for pivot index top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from planloom.llm.pivot_search import build_index, quantise, top_k
from tests.llm.samples import with_conflicting_columns
from tests.support import rows_of


def brute_force_top_k(rows, query_stride: int, k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    neighbours = []
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        costs = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(neighbours)


def index_and_search(spark, rows, query_stride: int, k: int, **options):
    embeddings = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = quantise(with_conflicting_columns(embeddings, "vector", "score", "_x"))
    index = build_index(vectors, **options)
    return index, rows_of(
        top_k(index, vectors.filter(f"vec_id % {query_stride} = 0"), k)
    )


def test_search_on_clustered_vectors_is_exact_and_prunes_most_annuli(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(4, 8)), 400, axis=0) + rng.normal(
        0, 0.1, (1600, 8)
    )
    rows = list(enumerate(points.tolist()))
    index, actual = index_and_search(spark, rows, 50, 5, max_sample=300)
    assert actual == brute_force_top_k(rows, 50, 5)

    bounds, _ = index.annuli.bounds(np.floor(256 * points[::50]))
    kth_scores = np.array([[score] for _, rank, _, score in actual if rank == 5])
    assert (bounds < kth_scores).mean() > 0.5


def test_search_is_exact_and_blocks_stay_small_with_skew_ties_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (900, 3)) * rng.choice([0.01, 1, 30], (900, 1))
    points[::3] = [9, 9, -9]
    rows = list(enumerate(points.tolist(), -400))
    index, actual = index_and_search(spark, rows, 7, 3, block_vectors=20)
    assert actual == brute_force_top_k(rows, 7, 3)
    assert index.blocks.selectExpr("max(size(members))").first()[0] < 50


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [(0, [1.0, -0.001]), (1, []), (2, [0.0, 0.0]), (3, [2.0]), (3, [2.0])]
    valid_rows += [(4, [4e6 + 0.004, 3e6, 1.0]), (5, [4e6 + 0.004, -1e6])]
    invalid_rows = [
        (6, None),
        (8, [None, 1.0]),
        (10, [math.nan]),
        (12, [-math.inf]),
        (None, [1.0]),
    ]
    _, actual = index_and_search(
        spark, [*valid_rows, *invalid_rows, (14, [1e30])], 2, 10
    )
    assert actual == brute_force_top_k(valid_rows, 2, 10)


@pytest.mark.parametrize("rows", [[(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert index_and_search(spark, rows, 2, 5)[1] == []
