"""Window functions over long ordered series, without sorting any series in a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task. These functions operate within
slices of a series (see ``slices``) and propagate only what subsequent slices need: a few boundary
rows or a one-row summary. The results match those of a regular window.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from tickwright.functions.numbers import floor_div
from tickwright.scaling.slices import SLICE, SeriesSpec, with_fixed_slices

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Maximum ratio between weights within one slice of a decayed sum, set well below overflow.
_WEIGHT_RANGE = 1e30


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_window(
    sliced_df: DataFrame,
    series: SeriesSpec,
    build_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    Adjacent rows may be any distance apart in time. Interior rows are evaluated within their own
    slice. Rows near a boundary are evaluated over a reduced series containing only the boundary
    rows of each slice. The sort key must be unique within a series.
    """
    boundary_size = before + after
    slice_window = series.within_slice()

    def is_near_end(offset: int) -> Column:
        return (
            lead(lit(True), offset).over(slice_window).isNull()
            if offset
            else lit(False)
        )

    row_number = F.row_number().over(slice_window)
    flags = {
        "_is_cut_off": (row_number <= before) | is_near_end(after),
        "_is_border": (row_number <= boundary_size) | is_near_end(boundary_size),
    }
    boundary_window = Window.partitionBy(*series.keys).orderBy(*series.order)
    interior_df = sliced_df.withColumns(
        {**flags, **build_columns(slice_window)}
    ).filter(~col("_is_cut_off"))
    boundary_df = (
        sliced_df.withColumns(flags)
        .filter("_is_border")
        .withColumns(dict(build_columns(boundary_window)))
    )
    return interior_df.unionByName(boundary_df.filter("_is_cut_off")).drop(*flags)


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    build_columns: WindowColumns,
    lookback: int,
    slice_width: int,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` along an integer ``position``.

    Rows within ``lookback`` of a slice's end are replicated into the next slice, so only one
    shuffle is needed. ``lag`` may or may not return a row beyond that range, so check its distance.
    """
    width = max(slice_width, lookback)
    source_slice = floor_div(position, width)
    target_slices = sequence(source_slice, floor_div(col(position) + lookback, width))
    window = Window.partitionBy(*keys, SLICE).orderBy(position)
    return (
        df.withColumn(SLICE, explode(target_slices))
        .withColumns(dict(build_columns(window)))
        .filter(col(SLICE) == source_slice)
        .drop(SLICE)
    )


def _compute_prefix_aggregates(
    sliced_df: DataFrame,
    series: SeriesSpec,
    slice_agg: Column,
    accumulate: Callable[[str], Column],
) -> DataFrame:
    """Return one row per slice, with ``slice_agg`` accumulated over prior slices as ``_carry``."""
    return (
        sliced_df.groupBy(*series.keys, SLICE)
        .agg(slice_agg.alias("_carry"))
        .withColumn(
            "_carry",
            accumulate("_carry").over(rows_before_current(series.across_slices())),
        )
    )


def with_running_max(
    sliced_df: DataFrame,
    series: SeriesSpec,
    output_col: str,
    value: Column,
    lookaheads: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the running maximum of ``value`` within each series, ignoring nulls.

    With a struct whose first field is the timestamp, this forward-fills the latest observation,
    turning a union into an as-of join. If the sort key is a single integer, ``lookaheads`` may map
    additional output columns to lookahead distances. A lookahead never extends past its slice.
    """
    slice_window = series.within_slice()
    windows = {output_col: rows_through_current(slice_window)}
    for lookahead_col, distance in (lookaheads or {}).items():
        windows[lookahead_col] = slice_window.rangeBetween(
            Window.unboundedPreceding, distance
        )
    return (
        sliced_df.withColumns(
            {name: F.max(value).over(window) for name, window in windows.items()}
        )
        .join(
            _compute_prefix_aggregates(sliced_df, series, F.max(value), F.max),
            [*series.keys, SLICE],
        )
        .withColumns({name: greatest(name, "_carry") for name in windows})
        .drop("_carry")
    )


def with_row_number(
    sliced_df: DataFrame, series: SeriesSpec, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each series, as a long."""
    return (
        sliced_df.withColumn(output_col, F.row_number().over(series.within_slice()))
        .join(
            _compute_prefix_aggregates(sliced_df, series, count("*"), F.sum),
            [*series.keys, SLICE],
        )
        .withColumn(output_col, col(output_col) + coalesce("_carry", lit(0)))
        .drop("_carry")
    )


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], position: str, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column ``x`` in ``decays`` with ``y``, where ``y = decay * previous y + x``.

    This is the recurrence behind exponential smoothing. ``position`` must be an integer that is
    unique within a series; gaps in it cause no extra decay. Within a slice, the recurrence is a
    running sum of rescaled terms. Contributions from earlier slices are added from their final
    values, looking back until the weights would underflow a double.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("every decay must lie strictly between 0 and 1")
    series = SeriesSpec(tuple(keys), (position,))
    width = max(1, int(math.log(_WEIGHT_RANGE) / -math.log(min(decays.values()))))
    step = col("_step")
    slice_window = series.within_slice()

    def sum_within_slice(name: str) -> Column:
        weight = F.pow(decays[name], step - 1)
        return (
            F.sum(col(name) / weight).over(rows_through_current(slice_window)) * weight
        )

    def add_carry(name: str) -> Column:
        return col(name) + col("_carry")[name] * F.pow(decays[name], step)

    partial_sums = (
        with_fixed_slices(df, position, width)
        .withColumn("_step", F.row_number().over(slice_window))
        .withColumns({name: sum_within_slice(name) for name in decays})
    )
    return (
        partial_sums.join(
            _compute_decayed_prefix_sums(partial_sums, series, decays, width),
            [*keys, SLICE],
        )
        .withColumns({name: add_carry(name) for name in decays})
        .drop(SLICE, "_step", "_carry")
    )


def _compute_decayed_prefix_sums(
    partial_sums: DataFrame, series: SeriesSpec, decays: Mapping[str, float], width: int
) -> DataFrame:
    """Return one row per slice, with the decayed sums of prior slices as ``_carry``."""
    lookback = width + math.ceil(
        math.log(sys.float_info.min) / math.log(max(decays.values()))
    )
    lookback_window = (
        Window.partitionBy(*series.keys).orderBy("_end").rangeBetween(-lookback, -1)
    )
    final_values = (max_by(name, "_step").alias(name) for name in decays)

    def compute_carry(name: str) -> Column:
        start = col("_end") - col("_steps")
        return aggregate(
            "_past",
            lit(0.0),
            lambda acc, prior: acc
            + prior[name] * F.pow(decays[name], start - prior["_end"]),
        ).alias(name)

    return (
        partial_sums.groupBy(*series.keys, SLICE)
        .agg(F.max("_step").alias("_steps"), *final_values)
        .withColumn(
            "_end", F.sum("_steps").over(rows_through_current(series.across_slices()))
        )
        .withColumn(
            "_past", collect_list(struct("_end", *decays)).over(lookback_window)
        )
        .select(
            *series.keys, SLICE, struct(*map(compute_carry, decays)).alias("_carry")
        )
    )
