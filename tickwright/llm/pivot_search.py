"""Exact top-k inner-product search with pivot-based pruning.

The distances from each candidate to a set of pivots are precomputed. By the triangle inequality,
the largest difference between a query's and a candidate's distance to any pivot is a lower bound on
the distance between them, which gives an upper bound on their inner product. Candidates are scored
in descending order of that bound, until it falls below the k-th best score.

Queries and candidates are both partitioned into blocks of bounded size, and each pair of blocks is
searched independently, so neither side is broadcast. Pruning depends on the data: it skips nearly
all candidates if vectors are clustered or of low intrinsic dimension, and few in uniform noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from tickwright.functions import ColumnOrName
from tickwright.llm.vectors import as_matrix, as_vectors, is_finite_vector, squared_norm
from tickwright.session import cut_lineage

# Inner products cannot overflow if both squared norms are below these limits.
_NORM_LIMITS = {"long": 9.2e18, "double": 1e72}
# Relax the bounds by far more than the rounding error of float32 distances.
_BOUND_TOLERANCE = 1e-5
_INITIAL_BATCH_SIZE = 32
_MIN_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class PivotTable:
    """Tuning parameters for the search. They affect performance but not results.

    ``pivots`` pivots are selected farthest-first from a sample of ``sample_rows`` candidates.
    """

    pivots: int = 32
    sample_rows: int = 2048
    block_rows: int = 32_768
    query_block_rows: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(self.pivots, self.sample_rows, self.block_rows, self.query_block_rows)
            < 1
        ):
            raise ValueError("all sizes of a pivot table must be positive")


def quantize_vector(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each element to ``floor(scale * x)``, or return null if the vector is not finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), quantized)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, config: PivotTable = PivotTable()
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact longs if both sides have integer elements, otherwise doubles. Ties go to the
    smaller id, and a query gets fewer than ``k`` results if there are too few candidates.
    Candidates with the same id as the query are excluded, and candidates are not deduplicated.
    Queries are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors
    are treated as zero-padded. Rows are dropped if the id is null, or if the vector is null, is not
    finite or has a norm large enough that scores could overflow.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_candidates = cut_lineage(_filter_valid_vectors(candidates, numeric_type))
    unique_queries = (
        _filter_valid_vectors(queries, numeric_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    unique_queries = cut_lineage(unique_queries)

    n_candidates = valid_candidates.count()
    sample = valid_candidates.sample(
        min(1.0, config.sample_rows / max(n_candidates, 1)), seed=0
    )
    vectors = as_matrix(sample.limit(config.sample_rows).toArrow()["embedding"])
    add_distances = partial(
        _with_distances,
        pivots=_select_farthest_pivots(vectors.astype(float), config.pivots),
    )
    schema = f"vec_id long, embedding array<{numeric_type}>, norm double, distances array<float>"

    parallelism = valid_candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        1,
        math.ceil(n_candidates / config.block_rows),
        min(parallelism, n_candidates // _MIN_BLOCK_ROWS),
    )
    n_query_blocks = max(1, math.ceil(unique_queries.count() / config.query_block_rows))

    def group_by_cell(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        # Assign blocks round-robin in stored order, so even duplicate rows do not cause skew.
        row_index = monotonically_increasing_id() + spark_partition_id()
        blocked_df = df.mapInArrow(add_distances, schema).withColumn(
            block_col, (row_index % n_blocks).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        cell = col("block").cast("long") * n_query_blocks + col("query_block")
        n_partitions = min(2 * n_candidate_blocks * n_query_blocks, 1000 * parallelism)
        return (
            replicated_df.withColumn("cell", cell)
            .repartition(n_partitions, "cell")
            .groupBy("cell")
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_cell(query_block, candidate_block, k)

    cell_results = (
        group_by_cell(
            unique_queries, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            group_by_cell(
                valid_candidates,
                "block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, f"query_id long, vec_id long, score {numeric_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return cell_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", f"embedding::array<{numeric_type}> AS embedding"
    )
    return typed_df.filter(
        isnotnull("vec_id") & (squared_norm("embedding") < _NORM_LIMITS[numeric_type])
    )


def _pivot_distances(
    vectors: np.ndarray, norms: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    n_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :n_dims] @ pivots[:, :n_dims].T
    return np.sqrt(
        np.maximum(norms[:, None] ** 2 + (pivots**2).sum(axis=1) - 2 * products, 0)
    )


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = norms = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, norms, pivots[-1][None])[:, 0]
        )
    return np.array(pivots)


def _with_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = as_matrix(batch["embedding"]).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        distances = as_vectors(
            _pivot_distances(vectors, norms, pivots).astype(np.float32)
        )
        yield batch.append_column("norm", pa.array(norms)).append_column(
            "distances", distances
        )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    norms = candidates["norm"].to_numpy()
    vectors = as_matrix(candidates["embedding"])
    all_query_distances = as_matrix(queries["distances"])
    distances = np.ascontiguousarray(
        as_matrix(candidates["distances"], all_query_distances.shape[1]).T
    )
    max_distances = distances.max(axis=0, initial=0)
    diffs = np.empty_like(distances)

    results = [(ids[:0], ids[:0], np.zeros(0, vectors.dtype))]
    query_vectors = as_matrix(queries["embedding"], vectors.shape[1])
    query_rows = zip(
        queries["vec_id"].to_numpy(),
        query_vectors,
        queries["norm"].to_numpy(),
        all_query_distances,
    )
    for query_id, query, query_norm, query_distances in query_rows:
        np.abs(np.subtract(distances, query_distances[:, None], out=diffs), out=diffs)
        distance_lower_bounds = np.maximum(
            diffs.max(axis=0)
            - _BOUND_TOLERANCE * (max_distances + query_distances.max()),
            0,
        ).astype(float)
        score_upper_bounds = (
            (norms**2 + query_norm**2) * (1 + _BOUND_TOLERANCE)
            - distance_lower_bounds**2
        ) / 2
        order = np.argsort(-score_upper_bounds)
        order = order[ids[order] != query_id]
        top_ids, top_scores, _ = top_k_with_pruning(
            query, vectors, ids, order, score_upper_bounds[order], k
        )
        results.append((np.full(len(top_ids), query_id), top_ids, top_scores))
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def top_k_with_pruning(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    order: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` rows in ``order``, and the number of rows scored.

    ``upper_bounds`` must be aligned with ``order`` and sorted descending. Rows are scored in
    batches that double in size. A row whose bound equals the k-th score is still scored, because it
    could win the tie-break.
    """
    top_ids = ids[:0]
    top_scores = np.zeros(0, vectors.dtype)
    n_scored = 0
    n_to_score = len(order)
    while n_scored < n_to_score:
        batch_rows = order[
            n_scored : min(2 * n_scored + _INITIAL_BATCH_SIZE, n_to_score)
        ]
        n_scored += len(batch_rows)
        batch_scores = vectors.take(batch_rows, axis=0) @ query
        meets_threshold = (
            batch_scores >= top_scores[-1] if len(top_scores) == k else slice(None)
        )
        top_ids = np.append(top_ids, ids[batch_rows[meets_threshold]])
        top_scores = np.append(top_scores, batch_scores[meets_threshold])
        ranking = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[ranking]
        top_scores = top_scores[ranking]
        if len(top_scores) == k:
            n_to_score = np.count_nonzero(upper_bounds[:n_to_score] >= top_scores[-1])
    return top_ids, top_scores, n_scored
