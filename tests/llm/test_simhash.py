"""Test SimHash grouping against brute force, and the Golay bucket collision guarantee."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tickwright.llm import golay
from tickwright.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = corpus.lowercase_words(text)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_collide_in_a_home_bucket(seed):
    masks = [
        sum(1 << b for b in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    original = np.random.default_rng(seed).integers(-(2**63), 2**63, 1)
    variants = original ^ np.array(masks, np.uint64).view(np.int64)
    original_buckets, _, is_original_home = golay.compute_bucket_keys(original)
    buckets, variant_indices, is_home = golay.compute_bucket_keys(variants)
    collides = np.isin(buckets, original_buckets[is_original_home]) | (
        is_home & np.isin(buckets, original_buckets)
    )
    assert len(np.unique(variant_indices[collides])) == len(masks)


def test_unrelated_fingerprints_rarely_collide():
    buckets, _, is_home = golay.compute_bucket_keys(
        np.random.default_rng(0).integers(2**63, size=20_000)
    )
    assert np.isin(buckets[~is_home], buckets[is_home]).sum() < 50


def test_groups_match_brute_force_reference(spark):
    rng = random.Random(11)
    originals = [corpus.random_text(rng, 300) for _ in range(6)]
    variants = [
        f"{text.upper()}\n{corpus.random_text(rng, n)}"
        for text in originals
        for n in range(12)
    ]
    rows = list(
        enumerate([*variants, *corpus.EDGE_CASE_TEXTS, corpus.random_text(rng, 20_000)])
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component_ids = corpus.reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    groups_df = near_duplicate_groups(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    unsigned_rows = [
        (doc_id, fp % 2**64, group) for doc_id, fp, group in collect_rows(groups_df)
    ]
    assert_same_rows(
        unsigned_rows,
        [
            (doc_id, fingerprints[doc_id], component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("tile_rows", [64, 4096])
def test_spanning_edges_preserve_components_of_skewed_buckets_with_fewer_edges(
    spark, tile_rows
):
    rng = random.Random(12)
    dense = range(512)
    sparse = (rng.getrandbits(22) << 23 | 0x7FFFFF for _ in range(400))
    fingerprints = {fp: fp for fp in (*dense, *sparse)}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = set(
        collect_rows(spanning_edges(fingerprints_df, SimHash(tile_rows=tile_rows)))
    )
    pairs = find_near_duplicate_pairs(fingerprints)
    assert corpus.reference_connected_components(
        fingerprints, edges
    ) == corpus.reference_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 4


def test_drop_near_duplicates_keeps_one_row_per_group(spark, tiny_sizes):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  b"),
        (7, "a B"),
        (None, "c"),
        (8, None),
        (9, " "),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, (5, "other words")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, "a b"), (5, "other words"), (None, "c"), (8, None)]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(corpus.documents(spark, []))) == []
