"""Test pivot-table search against brute-force scoring of every candidate."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import embeddings, with_conflicting_columns
from tickwright.llm.pivot_search import (
    PivotTable,
    top_k_with_pruning,
    quantize_vector,
    top_inner_products,
)

SMALL_BLOCKS = PivotTable(pivots=5, sample_rows=20, block_rows=150, query_block_rows=7)


def brute_force(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("table", [PivotTable(), SMALL_BLOCKS])
@pytest.mark.parametrize(("dimension", "spread"), [(2, 3), (3, 10**9), (40, 100)])
def test_integer_scores_and_ties_are_exact(spark, table, dimension, spread):
    vectors = np.random.default_rng(dimension).integers(
        -spread, spread, (600, dimension)
    )
    rows = list(enumerate(vectors.tolist()))
    queries_df, candidates_df = (
        embeddings(spark, subset, pa.int64()) for subset in (rows[::30], rows)
    )
    result_df = top_inner_products(queries_df, candidates_df, 5, table)
    assert sorted(collect_rows(result_df)) == brute_force(rows[::30], rows, 5)


def test_clustered_double_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(8, 16))[rng.integers(8, size=500)] + rng.normal(
        0, 0.01, (500, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    queries_df = embeddings(spark, rows[:9])
    candidates_df = embeddings(spark, rows)
    result_df = top_inner_products(queries_df, candidates_df, 3, SMALL_BLOCKS)
    assert_same_rows(result_df, brute_force(rows[:9], rows, 3))


def test_scoring_stops_at_first_upper_bound_below_kth_score():
    vectors = np.arange(1000)[:, None]
    order = np.arange(1000)[::-1]
    top_ids, _, num_scored = top_k_with_pruning(
        np.ones(1, int), vectors, -order, order, order + 40, 2
    )
    assert (top_ids.tolist(), num_scored) == ([0, -1], 42)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.5]),
        (3, [0.0, 1.0, 9.0]),
    ]
    vectors_df = embeddings(
        spark,
        [*valid_rows, (2, [0.5]), (None, [9.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = with_conflicting_columns(
        vectors_df.withColumn("embedding", quantize_vector("embedding", 256))
    )
    result_df = top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5)
    assert_same_rows(
        result_df, [(0, 1, 2, 32768), (0, 2, 2, 32768), (0, 3, 1, 0), (0, 4, 3, -256)]
    )


@pytest.mark.parametrize(("asked", "offered"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, asked, offered):
    input_dfs = (embeddings(spark, [(1, [1.0])] * count) for count in (asked, offered))
    assert collect_rows(top_inner_products(*input_dfs, 5)) == []
