"""Define ordered series and range-partition them into slices of bounded size.

Slice IDs are non-decreasing along a series, which is the only requirement of the operators in
``series`` and ``episodes``. Slice boundaries affect how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    unix_micros,
)

from tickwright.functions import ColumnOrName
from tickwright.functions.numbers import floor_div
from tickwright.schemas import TIMESTAMP
from tickwright.session import SLICE_ROWS, get_shuffle_partitions

SLICE, _WEIGHT = "_slice", "_weight"

# At this limit, slices grow in size instead, which bounds the sample used to choose boundaries.
MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 20
_DENSE_SAMPLE_SIZE = 4_000
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_MIN_SLICE_ROWS = 1_000


@dataclass(frozen=True)
class SeriesSpec:
    """The non-null key columns that identify a series, and the columns that order its rows."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def within_slice(self) -> WindowSpec:
        """Return an ordered window over the rows of each slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return an ordered window over the slices of each series. Expects one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)


def with_fixed_slices(df: DataFrame, position: ColumnOrName, width: int) -> DataFrame:
    """Assign one slice per ``width`` positions. Use for series with few rows per position."""
    return df.withColumn(SLICE, floor_div(position, width))


def with_balanced_slices(
    df: DataFrame,
    series: SeriesSpec,
    like: DataFrame | None = None,
    target_slices: int | None = None,
    also_by: Mapping[str, SeriesSpec] | None = None,
) -> DataFrame:
    """Assign evenly sized slices to series ordered by timestamps and numbers, even under skew.

    The series are concatenated and split into equally sized ranges, so a short series stays intact
    and a long one is split as often as needed, even within one timestamp. Boundaries are sampled
    as in ``orderBy`` range partitioning, but become constants in the query plan: a row gets the
    same slice in every branch that reads it and on every retry.

    If given, ``like`` is sampled instead of ``df``. It should have a similar distribution and be
    cheaper to scan, such as the same rows before deduplication. ``target_slices`` requests an
    approximate number of slices instead of deriving it from the session settings.
    ``also_by`` names additional columns that hold each row's slice ID under other orderings.
    """
    coordinates = _sort_coordinates(df, series)
    boundaries = _choose_boundaries(
        (df if like is None else like).select(*coordinates), target_slices
    )
    for output_col, other_series in (also_by or {}).items():
        df = _with_slice_id(
            df, output_col, _sort_coordinates(df, other_series), boundaries
        )
    return _with_slice_id(df, SLICE, coordinates, boundaries)


def _with_slice_id(
    df: DataFrame, output_col: str, coordinates: list[Column], boundaries: np.ndarray
) -> DataFrame:
    """Add the slice ID: the number of boundaries at or before each row's coordinates."""
    if not len(boundaries):
        return df.withColumn(output_col, lit(0).cast("long"))

    # Fold row and boundary coordinates into one sort key until all boundary keys are distinct.
    sort_key = coordinates[0]
    boundary_keys = boundaries[:, 0]
    base = 2 * len(boundaries) + 1
    for coordinate, boundary_values in zip(coordinates[1:], boundaries.T[1:]):
        if len(np.unique(boundary_keys)) == len(boundaries):
            break
        df, major = _with_ordinal_encoding(df, "_major", sort_key, boundary_keys)
        df, minor = _with_ordinal_encoding(df, "_minor", coordinate, boundary_values)
        sort_key = col("_major") * base + col("_minor")
        boundary_keys = major * base + minor
    return _with_rank(df, output_col, sort_key, boundary_keys).drop("_major", "_minor")


def _sort_coordinates(df: DataFrame, series: SeriesSpec) -> list[Column]:
    """Build double-typed sort columns that keep each series contiguous and ordered."""
    timestamp_cols = {field.name for field in df.schema if field.dataType == TIMESTAMP}
    sort_exprs = {"_series": F.hash(*series.keys)} if series.keys else {}
    sort_exprs |= {
        c: unix_micros(c) if c in timestamp_cols else col(c) for c in series.order
    }
    return [expr.cast("double").alias(name) for name, expr in sort_exprs.items()]


def _choose_boundaries(
    coordinates_df: DataFrame, target_slices: int | None
) -> np.ndarray:
    """Return the distinct, sorted start coordinates of every slice after the first."""
    spark = coordinates_df.sparkSession
    samples = _sample_coordinates(
        coordinates_df, _SAMPLES_PER_SLICE / SLICE_ROWS.get(spark)
    )
    samples = samples.sort_by([(name, "ascending") for name in coordinates_df.columns])
    cumulative_rows = np.cumsum(samples[_WEIGHT].to_numpy())
    total_rows = cumulative_rows.max(initial=0)
    slices_for_parallelism = min(
        get_shuffle_partitions(spark) * _SLICES_PER_TASK,
        math.ceil(total_rows / _MIN_SLICE_ROWS),
    )
    slices_for_size = math.ceil(total_rows / SLICE_ROWS.get(spark))
    num_slices = min(
        target_slices or max(slices_for_parallelism, slices_for_size), MAX_SLICES
    )
    indices = cumulative_rows.searchsorted(
        np.arange(1, num_slices) * total_rows / max(num_slices, 1), "right"
    )
    return np.unique(
        np.column_stack(samples.columns[:-1])[indices[indices > 0]], axis=0
    )


def _sample_coordinates(coordinates_df: DataFrame, min_fraction: float) -> pa.Table:
    """Sample in one pass without a count, weighting each sample by the rows it represents.

    Early rows of early partitions are sampled at a higher rate so small inputs yield enough samples.
    """
    row_number = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) + 1
    fraction = _DENSE_SAMPLE_SIZE / (row_number * (spark_partition_id() + 1))
    weight = 1 / least(greatest(fraction, lit(min_fraction)), lit(1.0))
    sampled_df = coordinates_df.withColumn(_WEIGHT, weight).filter(
        rand(0) * col(_WEIGHT) < 1
    )
    samples = sampled_df.limit(MAX_SLICES * _SAMPLES_PER_SLICE).toArrow()
    is_complete = len(samples) < MAX_SLICES * _SAMPLES_PER_SLICE
    return (
        samples
        if is_complete
        else _sample_coordinates(coordinates_df, min_fraction / 16)
    )


def _with_ordinal_encoding(
    df: DataFrame, output_col: str, value: Column, boundary_values: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Encode rows and boundaries as small integers that preserve row-to-boundary comparisons."""
    edges = np.union1d(boundary_values, np.nextafter(boundary_values, math.inf))
    return _with_rank(df, output_col, value, edges), edges.searchsorted(
        boundary_values, "right"
    )


def _with_rank(
    df: DataFrame, output_col: str, value: Column, edges: np.ndarray
) -> DataFrame:
    """Add the number of ascending bucket ``edges`` at or below ``value``, using binary search."""
    splits = [-math.inf, *map(float, edges), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_rank", handleInvalid="keep"
    )
    ranked_df = bucketizer.transform(df.withColumn("_value", value))
    return ranked_df.withColumn(output_col, col("_rank").cast("long")).drop(
        "_value", "_rank"
    )
