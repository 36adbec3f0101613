"""Mix data sources according to target weights that change over the course of training.

Each source has a piecewise-linear weight schedule with evenly spaced knots. Its integral sets the
source's share of all words, and the integral up to a position is its cumulative demand there.
A source's documents are shuffled and repeated for as many epochs as its target requires. Each is
assigned the position where cumulative demand reaches its midpoint, and the mix is sorted by it.

Running totals are computed per bucket of the shuffled order to avoid skew from large sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickwright.llm import arrays
from tickwright.llm.frames import document_key, map_texts, unnest_columns, nest_columns
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage, get_shuffle_partitions

_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class MixBudget:
    """Budget of ``share`` times the corpus word count, capped at ``max_epochs`` per document."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replace ``text`` with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``docs`` must have a ``source`` column. ``schedules`` has one row per source, including null,
    with an array of two or more ``weights``; sources without a schedule are not sampled. Sizes are
    word counts. If a source cannot meet its share within ``max_epochs``, the shortfall is
    redistributed to the others by weight. Each source's sampled word count is within half a
    document of its target.

    A document gets a position from 0 to 1 each time it is sampled; documents with no words are
    never sampled. Duplicate rows count as separate documents. The result is deterministic given
    the rows and the seed. The text column is never shuffled.
    """
    positioned = _assign_positions(docs, schedules, budget, carry_text=False)
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    sampled_size = size("positions") * col("size")
    return unnest_columns(
        positioned, **size_columns, taken=sampled_size, positions=col("positions")
    )


def training_order(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return each row of ``docs`` as often as ``plan_mix`` samples it, range-sorted by position."""
    samples = _assign_positions(docs, schedules, budget).withColumn(
        "position", explode("positions")
    )
    return unnest_columns(samples.orderBy("position", "source", "draw"))


def _count_words(texts: pa.StringArray) -> pa.Array:
    return pc.list_value_length(arrays.split_words(texts)).cast(pa.int64())


def _assign_positions(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget, carry_text: bool = True
) -> DataFrame:
    bucket_bits = (
        get_shuffle_partitions(docs.sparkSession) * _BUCKETS_PER_TASK
    ).bit_length()
    nested = nest_columns(
        docs,
        # Wrap the source in a struct to make grouping and joins null-safe.
        source=struct("source"),
        size=map_texts(_count_words, "long"),
        draw=xxhash64(document_key(), lit(budget.seed)),
    ).withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    if not carry_text:
        nested = nested.withColumn("row", col("row").dropFields("text"))

    buckets = cut_lineage(
        nested.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    )
    source_sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    offsets = buckets.select(
        "source", "bucket", _words_before(["source"], "bucket").alias("start")
    )
    bucket_metadata = lookup(
        offsets, _with_targets(source_sizes, schedules, budget), ["source"]
    )

    with_offsets = nested.withColumn(
        "within", _words_before(["source", "bucket"], "draw")
    )
    midpoint = col("start") + col("within") + col("size") / 2
    midpoints = array(
        *(midpoint + n * col("source_size") for n in range(budget.max_epochs))
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled, lambda offset: _inverse_demand_cdf(offset / col("target"))
    )
    # The window already partitioned the documents by the join keys, so they are not reshuffled.
    return with_offsets.join(bucket_metadata, ["source", "bucket"]).withColumn(
        "positions", positions
    )


def _words_before(keys: list[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Add each source's ``weights``, their cumulative ``areas`` and its ``target`` word count."""
    is_valid = (
        "size(weights) > 1 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    checks = schedules.groupBy("source").agg(
        expr(f"count(*) = 1 AND any({is_valid}) AS ok")
    )
    if not checks.filter("ok IS NOT TRUE").isEmpty():
        raise ValueError(
            "a source needs one schedule of two or more finite weights, none negative"
        )
    areas_sql = """transform(weights, (w, i) ->
        aggregate(slice(weights, 1, i + 1), 0D, (a, x) -> a + x) - (weights[0] + w) / 2)"""
    curves = schedules.selectExpr(
        "struct(source) AS source", "weights::array<double> AS weights"
    )
    curves = curves.withColumn("areas", expr(areas_sql))
    weighted = cut_lineage(source_sizes.join(curves, "source", "left"))
    weight = coalesce(array_max("areas") / (size("weights") - 1), lit(0.0))
    cap = col("source_size") * float(budget.max_epochs)

    # Water-filling: increase the words per unit weight until no more sources hit their cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * budget.share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_scale = weighted.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return weighted.withColumn("target", least(weight * scale, cap))
        scale = new_scale


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the position where a source's cumulative demand reaches ``fraction`` of its target.

    Within each linear segment of the schedule, the cumulative area is quadratic in position.
    """
    weights, areas = col("weights"), col("areas")
    target_area = fraction * array_max(areas)
    knot = size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[knot]
    w0 = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    offset = (
        2 * residual / (w0 + sqrt(greatest(w0 * w0 + 2 * slope * residual, lit(0.0))))
    )
    return (knot + offset) / (size(weights) - 1)
