"""SimHash near-duplicate detection, with candidate pairs from Golay-code fuzzy hashing.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated and assigned
to ``golay`` buckets, and skewed buckets are split into tiles. Each tile verifies its candidate
pairs and emits a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, struct

from tickwright.llm import arrays, golay
from tickwright.llm.frames import (
    document_key,
    map_texts,
    unnest_columns,
    with_tiles,
    nest_columns,
)
from tickwright.scaling.components import connected_components
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage

_SHINGLE_SEED = 42
_PAIRS_PER_BATCH = 1 << 20
# Bucket sizes only affect load balancing, so estimate them from about this many rows per full tile.
_PROBES_PER_TILE = 32


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash over shingles of ``shingle_words`` words.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``tile_rows`` is the
    approximate maximum number of fingerprints per tile and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_rows < 1:
            raise ValueError("shingle_words and tile_rows must be positive")
        if not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Texts are ASCII-lowercased, and a fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text shorter than the shingle width forms one shingle. A text with no
    words has fingerprint zero and is matched like any other. ``component_id`` is the smallest id
    in the connected component, and no matching pair is missed. Duplicate rows each get a result.
    Rows with null ids are matched too, but are ignored when choosing the component id.
    """
    members, representatives = _build_groups(docs, config)
    joined = lookup(members, representatives, ["group"])
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group, with all its columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    _, representatives = _build_groups(docs, config)
    deduplicated = nest_columns(docs, leader=document_key()).dropDuplicates(["leader"])
    return unnest_columns(deduplicated.join(representatives, "leader", "left_semi"))


def _build_groups(docs: DataFrame, config: SimHash) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``fingerprint`` and ``group``, and each group's ``leader`` key."""
    fingerprint = map_texts(
        partial(_compute_fingerprints, width=config.shingle_words), "long"
    )
    fingerprinted = cut_lineage(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = cut_lineage(fingerprinted.select("fingerprint").distinct())
    components = connected_components(
        spanning_edges(distinct_fingerprints, config)
    ).toDF("fingerprint", "group")
    members = lookup(fingerprinted, components, ["fingerprint"], "left")
    members = members.withColumn("group", coalesce("group", "fingerprint"))
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    return members, members.groupBy("group").agg(min_key.alias("leader"))


def spanning_edges(distinct_fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all matching pairs."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            _assign_buckets, "bucket long, fingerprint long, is_home boolean"
        )

    sample_fraction = min(1.0, _PROBES_PER_TILE / config.tile_rows)
    sampled = explode_buckets(distinct_fingerprints.sample(sample_fraction, seed=0))
    bucket_sizes = sampled.groupBy("bucket").agg(
        (count("*") / sample_fraction).alias("count")
    )
    tiled = with_tiles(
        explode_buckets(distinct_fingerprints),
        bucket_sizes,
        "fingerprint",
        config.tile_rows,
    )
    return (
        tiled.select("bucket", "tile", "fingerprint", "is_home")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", desc("is_home"))
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=config.max_distance),
            "source long, target long",
        )
    )


def _compute_fingerprints(texts: pa.StringArray, width: int) -> pa.Array:
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = arrays.list_lengths(words)
    flat_words = words.flatten()
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingle_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words)[:-1], n_shingles
    )
    text_indices = arrays.parent_indices(n_shingles)
    text_lengths = n_words[text_indices]
    parts = [
        flat_words.take(pa.array(shingle_starts + i, mask=text_lengths <= i))
        for i in range(width)
    ]
    shingles = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    hash_bytes = (
        arrays.hash_strings(shingles, _SHINGLE_SEED).astype("<u8").view(np.uint8)
    )

    # A histogram of byte values is several times cheaper than summing individual bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    majority = np.zeros((len(texts), 8, 8), bool)
    for byte in range(8):
        histogram = np.bincount(
            text_indices * 256 + hash_bytes[byte::8], minlength=len(texts) * 256
        )
        majority[:, byte] = (
            2 * (histogram.reshape(-1, 256) @ byte_to_bits) > n_shingles[:, None]
        )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = golay.compute_bucket_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch(list(columns), ["bucket", "fingerprint", "is_home"])


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each ``is_home`` row with later rows in its tile and yield spanning forest edges."""
    for tiles in arrays.rebatch_by_group(batches, ["bucket", "tile"]):
        starts, lengths = arrays.find_runs(
            tiles["bucket"].to_numpy(), tiles["tile"].to_numpy()
        )
        n_candidates = np.repeat(starts + lengths, lengths) - np.arange(len(tiles)) - 1
        home_indices = np.flatnonzero(tiles["is_home"].to_numpy() & (n_candidates > 0))
        fingerprints = tiles["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        for chunk in (
            home_indices[span]
            for span in arrays.chunk_slices(
                n_candidates[home_indices], _PAIRS_PER_BATCH
            )
        ):
            left = np.repeat(chunk, n_candidates[chunk])
            right = arrays.concat_ranges(chunk + 1, n_candidates[chunk])
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            arrays.union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[has_parent], nodes[roots[has_parent]]], ["source", "target"]
        )
