"""Find near-duplicate embeddings by filtering with ``binary_codes`` and verifying exactly.

Identical vectors are deduplicated first. The codes of the distinct vectors are bucketed into LSH
cells, where similarity estimates and confidence bounds prune nearly all pairs. Full embeddings are
joined back only for vectors in a candidate pair, and only those pairs are verified by exact cosine
similarity. Skewed cells are split into tiles, and each tile emits link counts and a spanning forest
instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tickwright.llm import arrays
from tickwright.llm.binary_codes import Quantizer, required_table_count
from tickwright.llm.frames import broadcast, with_tiles
from tickwright.llm.vectors import as_matrix, as_vectors, is_finite_vector
from tickwright.scaling.components import connected_components
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage, get_shuffle_partitions

_TILE_KEYS = ("bucket", "tile")
_TILE_ENTRY_COLUMNS = (*_TILE_KEYS, "part", "pairs_within", "vector")
_STRIPE_ROWS = 256
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CodeSearch:
    """Search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    A pair exactly at the threshold shares a cell with probability ``recall``, and more similar
    pairs with higher probability. It is then pruned only if its estimate is more than
    ``confidence`` standard errors below the threshold. ``cell_rows`` is the target number of
    vectors per cell, and ``tile_rows`` is the maximum compared in one tile.
    """

    threshold: float = 0.9
    recall: float = 0.999
    confidence: float = 4.5
    code_bits: int = 256
    cell_rows: int = 2048
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
        if min(self.code_bits, self.cell_rows, self.tile_rows) < 1:
            raise ValueError("code_bits, cell_rows and tile_rows must be positive")


def near_duplicate_vectors(
    embeddings: DataFrame, search: CodeSearch = CodeSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``n_links`` counts the other rows linked to a row, including exact duplicates. Each connected
    component is identified by its minimum id, and rows with that id are kept; rows with a null id
    can be linked but are never kept. Every link meets the threshold in double precision. Null, zero
    and non-finite vectors are never linked, and shorter vectors are treated as zero-padded.
    """
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    # A 96-bit hash identifies each distinct vector.
    hash_key = struct(
        xxhash64("embedding").alias("high"), F.hash("embedding").alias("low")
    )
    hashed = embeddings.select(
        "vec_id", "embedding", when(is_valid, hash_key).alias("name")
    )
    deduped = (
        hashed.filter(isnotnull("name"))
        .groupBy("name")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    deduped = cut_lineage(deduped.withColumn("vector", monotonically_increasing_id()))

    links = cut_lineage(_find_links(deduped, search))
    components = connected_components(
        links.selectExpr("vector AS source", "root AS target")
    )
    vectors = cut_lineage(
        deduped.drop("embedding")
        .join(
            links.groupBy("vector").agg(F.sum("n_links").alias("n_links")),
            "vector",
            "left",
        )
        .join(components.toDF("vector", "group"), "vector", "left")
        .withColumn("group", coalesce("group", "vector"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
    )
    component_ids = vectors.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    labeled = lookup(vectors, component_ids, ["group"]).select(
        "name", "n_links", "component_id"
    )
    return lookup(hashed.drop("embedding"), labeled, ["name"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def _find_links(deduped: DataFrame, search: CodeSearch) -> DataFrame:
    """Return each linked ``vector`` with its per-tile ``n_links`` and spanning tree ``root``."""
    spark = deduped.sparkSession
    n_rows, max_dim = deduped.agg(count("*"), F.max(size("embedding"))).first()
    dimension = max_dim or 1
    cell_bits = math.ceil(math.log2(max(n_rows / search.cell_rows, 1)))
    n_tables = required_table_count(
        dimension, cell_bits, search.threshold, search.recall
    )
    quantizer = Quantizer.random(
        dimension, search.code_bits, n_tables, cell_bits, search.seed
    )
    quantizer_bc = broadcast(spark, quantizer)

    def encode(vectors: pa.Array) -> pa.Array:
        return _encode(vectors, quantizer_bc.value)

    def map_tiles(df: DataFrame, func: Callable[..., pa.Table], schema) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in arrays.rebatch_by_group(batches, _TILE_KEYS):
                for start, length in zip(
                    *arrays.find_runs(*(tiles[k].to_numpy() for k in _TILE_KEYS))
                ):
                    yield from func(
                        tiles.slice(start, length), quantizer_bc.value, search
                    ).to_batches()

        # Tiles are compute-heavy for their size, so set the partition count to prevent coalescing.
        shuffled = df.repartition(get_shuffle_partitions(spark), *_TILE_KEYS)
        return shuffled.sortWithinPartitions(*_TILE_KEYS, "vector").mapInArrow(
            process_batches, schema
        )

    encode_udf = arrow_udf(
        encode, "codes binary, factors array<float>, cells array<long>"
    )
    index = deduped.select(
        "vector", "copies", "embedding", encode_udf("embedding").alias("coded")
    )
    index = cut_lineage(index.select("vector", "copies", "embedding", "coded.*"))
    entries = index.select(
        "vector", "codes", "factors", posexplode("cells").alias("at", "cell")
    )
    entries = entries.selectExpr(
        "vector", "codes", "factors", f"cell * {n_tables} + at AS bucket"
    )
    tiled = with_tiles(
        entries, entries.groupBy("bucket").count(), "vector", search.tile_rows
    )
    candidates = map_tiles(
        tiled, _filter_candidates, tiled.select(*_TILE_ENTRY_COLUMNS).schema
    )
    return map_tiles(
        candidates.join(index, "vector"),
        _verify_candidates,
        "vector long, root long, n_links long",
    )


def _scaled(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms, scaled by powers of two so squares do not overflow or underflow."""
    matrix = as_matrix(vectors, width).astype(float)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _encode(vectors: pa.Array, quantizer: Quantizer) -> pa.StructArray:
    matrix, norms = _scaled(vectors, quantizer.rotations.shape[1])
    codes, factors = quantizer.encode(matrix / norms[:, None])
    packed = arrays.to_binary_array(codes.ravel(), np.full(len(codes), codes.shape[1]))
    columns = [packed, as_vectors(factors), as_vectors(quantizer.cells(matrix))]
    return pa.StructArray.from_arrays(columns, ["codes", "factors", "cells"])


def iter_candidate_pairs(
    tile: pa.Table, quantizer: Quantizer, search: CodeSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the tile's index pairs whose upper confidence bound meets the threshold."""
    codes, _ = arrays.string_bytes(tile["codes"].combine_chunks())
    (left_vectors, right_vectors), variances = quantizer.estimates(
        codes, as_matrix(tile["factors"])
    )
    part = tile["part"].to_numpy()
    pairs_within = tile["pairs_within"].to_numpy()

    def get_cutoff(*variance: np.ndarray) -> np.ndarray:
        margin = (
            search.confidence * quantizer.error(*variance, search.threshold)
            + _ROUNDING_TOLERANCE
        )
        return search.threshold - margin

    min_cutoff = get_cutoff(*variances.max(axis=1))
    for start in range(0, len(tile), _STRIPE_ROWS):
        estimates = left_vectors[start : start + _STRIPE_ROWS] @ right_vectors[start:].T
        indices = np.flatnonzero(estimates >= min_cutoff)
        left, right = np.add(np.divmod(indices, estimates.shape[1]), start)
        meets_cutoff = estimates.flat[indices] >= get_cutoff(
            variances[0, left], variances[1, right]
        )
        mask = (
            meets_cutoff
            & (left < right)
            & ((part[left] != part[right]) | pairs_within[left])
        )
        yield left[mask], right[mask]


def _filter_candidates(
    tile: pa.Table, quantizer: Quantizer, search: CodeSearch
) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for left, right in iter_candidate_pairs(tile, quantizer, search):
        is_candidate[left] = is_candidate[right] = True
    return tile.select(_TILE_ENTRY_COLUMNS).filter(is_candidate)


def _verify_candidates(
    tile: pa.Table, quantizer: Quantizer, search: CodeSearch
) -> pa.Table:
    matrix, norms = _scaled(tile["embedding"], quantizer.rotations.shape[1])
    earlier_cells = as_matrix(tile["cells"]).T[
        : tile["bucket"][0].as_py() % len(quantizer.frames)
    ]
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    copies = tile["copies"]
    for left, right in iter_candidate_pairs(tile, quantizer, search):
        # Count each pair only in the first hash table where it collides.
        for cells in earlier_cells:
            no_collision = cells[left] != cells[right]
            left, right = left[no_collision], right[no_collision]
        (rows, row_idx), (cols, col_idx) = (
            np.unique(x, return_inverse=True) for x in (left, right)
        )
        dot_products = (matrix[rows] @ matrix[cols].T)[row_idx, col_idx]
        is_match = dot_products / (norms[left] * norms[right]) >= search.threshold
        left, right = left[is_match], right[is_match]
        np.add.at(
            n_links, np.append(left, right), copies.to_numpy()[np.append(right, left)]
        )
        arrays.union_sets(roots, left, right)
    result = {
        "vector": tile["vector"],
        "root": tile["vector"].take(roots),
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)
