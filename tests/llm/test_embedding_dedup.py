"""Test embedding deduplication against exact all-pairs cosines, and binary code statistics."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tickwright.llm.binary_codes import Quantizer, required_table_count
from tickwright.llm.embedding_dedup import CodeSearch, near_duplicate_vectors


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, rng: np.random.Generator
) -> np.ndarray:
    base = normalize_vectors(rng.normal(size=(count, 48)))
    noise = rng.normal(size=(count, 48))
    orthogonal = normalize_vectors(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return np.concatenate([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])


def test_cosine_estimates_are_unbiased_and_match_predicted_error():
    pair = make_pairs_with_cosine(0.9, 1, np.random.default_rng(17))
    estimates = []
    predicted_errors = []
    for seed in range(400):
        quantizer = Quantizer.random(48, 64, 1, 0, seed)
        (first, second), variances = quantizer.estimates(*quantizer.encode(pair))
        estimates.append(first[0] @ second[1])
        predicted_errors.append(quantizer.error(variances[0, 0], variances[1, 1], 0.9))
    assert np.mean(estimates) == pytest.approx(0.9, abs=0.012)
    assert np.std(estimates) == pytest.approx(np.mean(predicted_errors), rel=0.12)


@pytest.mark.parametrize("cell_bits", [5, 16])
def test_cells_reach_target_recall_with_fewer_tables_than_sign_bit_lsh(cell_bits):
    num_tables = required_table_count(48, cell_bits, 0.9, recall=0.999)
    pairs = make_pairs_with_cosine(0.9, 20_000, np.random.default_rng(21))
    left, right = np.split(
        Quantizer.random(48, 64, num_tables, cell_bits, seed=1).cells(pairs), 2
    )
    # The target recall allows 20 misses on average; add three standard deviations of tolerance.
    assert np.count_nonzero((left != right).all(axis=1)) <= 20 + 3 * math.sqrt(20)
    assert 0 <= left.min() and left.max() < 2**cell_bits
    sign_collision_prob = (1 - math.acos(0.9) / math.pi) ** cell_bits
    assert num_tables < math.log(0.001) / math.log1p(-sign_collision_prob)


def test_one_dimensional_vectors_are_grouped_by_sign(spark):
    vectors_df = embeddings(spark, [(n, [float(n)]) for n in (-3, -2, -1, 1, 2, 3)])
    result_df = near_duplicate_vectors(vectors_df, CodeSearch(cell_rows=1))
    assert collect_column(result_df, "component_id", "vec_id") == [-3, -3, -3, 1, 1, 1]


@pytest.mark.parametrize(
    "search", [CodeSearch(), CodeSearch(cell_rows=64, tile_rows=50)]
)
def test_link_counts_and_components_match_brute_force(spark, search):
    rng = np.random.default_rng(18)
    cluster = rng.normal(size=48) + rng.normal(0, 0.1, (150, 48))
    arc = np.zeros((20, 48))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(20) * 0.25), np.sin(np.arange(20) * 0.25)
    vectors = np.concatenate(
        [
            make_pairs_with_cosine(0.8999, 60, rng),
            arc,
            cluster,
            cluster[:9],
            5 * cluster[:3],
        ]
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = near_duplicate_vectors(embeddings(spark, enumerate(vectors)), search)
    assert_same_rows(
        result_df,
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_recall_just_above_threshold_with_small_cells(spark):
    vectors = make_pairs_with_cosine(0.9001, 1000, np.random.default_rng(19))
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), CodeSearch(cell_rows=32)
    )
    n_links = np.array(collect_column(result_df, "n_links"))
    assert n_links.max() == 1 and n_links.mean() >= 0.99


def test_handles_edge_case_vectors(spark, tiny_sizes):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    near_duplicates = [
        (None, [1.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0, 0.0]),
        *[(23, [2.0, 0.1])] * 2,
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *near_duplicates, (None, None)])
    )
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))] + [
        (None, 0, None, False)
    ]
    expected += [(n, 4, 21, n == 21) for n, _ in near_duplicates]
    assert_same_rows(near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_vectors(embeddings(spark, []))) == []
