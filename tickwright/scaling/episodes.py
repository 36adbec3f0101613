"""Segment series into consecutive episodes, where each boundary depends on the previous one.

Range bars, trades with a trailing stop and alert cool-downs all follow this pattern, which window
functions cannot express. They can still be computed without processing a series in a single task:

1. For each slice, compute the end state for every position at which an episode carried over from
   the previous slice could stop.
2. Chain these outcomes to resolve each slice's actual start state. If a series has too many for
   one task, as in a long steady rise, first compose adjacent slices with a tree reduction.
3. Segment each slice from its start state, then merge episodes that span multiple slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by
from pyspark.sql.pandas.types import to_arrow_schema

from tickwright.functions.numbers import floor_div
from tickwright.scaling.episode_slices import (
    INITIAL_STATE,
    EpisodeRule,
    SliceOutcomes,
    Slice,
    EpisodeStates,
)
from tickwright.scaling.slices import SLICE, SeriesSpec
from tickwright.schemas import BOOLEAN, DOUBLE, LONG, build_schema
from tickwright.session import SLICE_ROWS, cut_lineage

_STATE = build_schema(started=LONG, low=DOUBLE, high=DOUBLE)
_OUTCOME = build_schema(
    build_schema(seen_low=DOUBLE, seen_high=DOUBLE, is_forced=BOOLEAN), _STATE
)
_PIECE = build_schema(
    episode=LONG, low=DOUBLE, high=DOUBLE, row_count=LONG, is_stopped=BOOLEAN
)
_FAN_IN = 4


def find_episodes(
    sliced_df: DataFrame, series: SeriesSpec, rule: EpisodeRule
) -> DataFrame:
    """Return one row per series and ``episode``, numbered from 1.

    Each row has the value's ``low`` and ``high``, the ``row_count``, and every other input column
    ``x`` from the episode's first and last rows as ``first_x`` and ``last_x``. For rules that
    include the stopping row, ``is_stopped`` is false only if the series ended mid-episode.
    """
    sliced_df = cut_lineage(sliced_df)
    start_states = _resolve_start_states(
        _compute_slice_outcomes(sliced_df, series, rule), series, rule
    )
    payload_cols = sliced_df.drop(*series.keys, SLICE).columns
    return (
        _extract_episode_segments(sliced_df, start_states, series, rule)
        .groupBy(*series.keys, "episode")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("row_count").alias("row_count"),
            F.max("is_stopped").alias("is_stopped"),
            *(
                min_by(f"first_{name}", SLICE).alias(f"first_{name}")
                for name in payload_cols
            ),
            *(
                max_by(f"last_{name}", SLICE).alias(f"last_{name}")
                for name in payload_cols
            ),
        )
    )


def _build_slice(
    rows: pa.Table, series: SeriesSpec, rule: EpisodeRule
) -> tuple[pa.Table, Slice]:
    sorted_rows = rows.sort_by([(name, "ascending") for name in series.order])
    can_start = sorted_rows[rule.starts].to_numpy() if rule.starts else True
    return sorted_rows, Slice(
        sorted_rows[rule.value].to_numpy().astype(float), can_start, rule
    )


def _outcomes_to_table(
    key_source: pa.Table, series: SeriesSpec, number: int, found: SliceOutcomes
) -> pa.Table:
    """Convert a slice's outcomes to a table, with series keys from ``key_source``'s first row."""
    ranks = np.arange(len(found.low))
    keys = {name: key_source[name].take(0 * ranks) for name in series.keys}
    return pa.table(
        keys | {SLICE: 0 * ranks + number} | found._asdict() | {"rank": ranks}
    )


def _by_slice(rows: pa.Table) -> Iterator[tuple[int, SliceOutcomes]]:
    """Iterate over the ``(slice_id, outcomes)`` pairs of one series in slice order."""
    sorted_rows = rows.sort_by([(SLICE, "ascending"), ("rank", "ascending")])
    slice_ids, offsets = np.unique(sorted_rows[SLICE].to_numpy(), return_index=True)
    columns = (
        np.split(sorted_rows[name].to_numpy(), offsets[1:])
        for name in SliceOutcomes._fields
    )
    return zip(slice_ids, map(SliceOutcomes, *columns))


def _compute_slice_outcomes(
    sliced_df: DataFrame, series: SeriesSpec, rule: EpisodeRule
) -> DataFrame:
    """Compute the possible end states of each slice."""

    def compute_outcomes(rows: pa.Table) -> pa.Table:
        _, series_slice = _build_slice(rows, series, rule)
        return _outcomes_to_table(
            rows, series, rows[SLICE][0].as_py(), series_slice.outcomes()
        )

    schema = build_schema(
        sliced_df.select(*series.keys, SLICE).schema, _OUTCOME, rank=LONG
    )
    return sliced_df.groupBy(*series.keys, SLICE).applyInArrow(compute_outcomes, schema)


def _resolve_start_states(
    outcomes: DataFrame, series: SeriesSpec, rule: EpisodeRule
) -> DataFrame:
    """Resolve the actual start state of each slice."""
    outcomes = cut_lineage(outcomes)
    schema = build_schema(outcomes.select(*series.keys, SLICE).schema, _STATE)
    exceeds_fan_in = F.max(SLICE) - F.min(SLICE) >= _FAN_IN
    is_oversized = exceeds_fan_in & (count("*") > SLICE_ROWS.get(outcomes.sparkSession))
    if (
        outcomes.groupBy(*series.keys)
        .agg(is_oversized.alias("crowded"))
        .where("crowded")
        .isEmpty()
    ):
        by_series = outcomes.groupBy(*series.keys)
        return by_series.applyInArrow(
            lambda rows: _propagate_states(rows, INITIAL_STATE, series, rule), schema
        )

    def compose_outcomes(rows: pa.Table) -> pa.Table:
        composed = reduce(
            lambda acc, x: acc.then(x, rule),
            (outcome for _, outcome in _by_slice(rows)),
        )
        return _outcomes_to_table(rows, series, rows["group"][0].as_py(), composed)

    def propagate_group(rows: pa.Table, start_state: pa.Table) -> pa.Table:
        return _propagate_states(rows, _states_from_table(start_state), series, rule)

    groups = outcomes.withColumn("group", floor_div(SLICE, _FAN_IN)).groupBy(
        *series.keys, "group"
    )
    parent_states = _resolve_start_states(
        groups.applyInArrow(compose_outcomes, outcomes.schema), series, rule
    )
    return groups.cogroup(parent_states.groupBy(*series.keys, SLICE)).applyInArrow(
        propagate_group, schema
    )


def _states_from_table(table: pa.Table) -> EpisodeStates:
    return EpisodeStates(*(table[name].to_numpy() for name in EpisodeStates._fields))


def _propagate_states(
    rows: pa.Table, state: EpisodeStates, series: SeriesSpec, rule: EpisodeRule
) -> pa.Table:
    """Compute the start states of consecutive slices, given the start state of the first."""
    slice_ids, states = [], []
    for slice_id, outcomes in _by_slice(rows):
        slice_ids.append(slice_id)
        states.append(state)
        state = outcomes.advance(state, rule)
    keys = {name: rows[name].take([0] * len(slice_ids)) for name in series.keys}
    return pa.table(
        keys
        | {SLICE: slice_ids}
        | EpisodeStates(*map(np.concatenate, zip(*states)))._asdict()
    )


def _extract_episode_segments(
    sliced_df: DataFrame, start_states: DataFrame, series: SeriesSpec, rule: EpisodeRule
) -> DataFrame:
    """Return one segment per episode and slice, including its first and last rows."""
    slice_key = [*series.keys, SLICE]
    payload_schema = sliced_df.drop(*slice_key).schema
    endpoint_fields = {
        f"{prefix}_{field.name}": field.dataType
        for prefix in ("first", "last")
        for field in payload_schema
    }
    schema = build_schema(
        sliced_df.select(*slice_key).schema, _PIECE, **endpoint_fields
    )

    def segment_slice(rows: pa.Table, start_state: pa.Table) -> pa.Table:
        sorted_rows, series_slice = _build_slice(rows, series, rule)
        first_indices, last_indices, *measures = series_slice.pieces(
            _states_from_table(start_state)
        )
        first = sorted_rows.take(first_indices)
        last = sorted_rows.take(last_indices)
        columns = [first[name] for name in slice_key] + measures
        columns += [
            endpoint[name]
            for endpoint in (first, last)
            for name in payload_schema.names
        ]
        return pa.table(columns, names=schema.names).cast(to_arrow_schema(schema))

    cogrouped = sliced_df.groupBy(*slice_key).cogroup(start_states.groupBy(*slice_key))
    return cogrouped.applyInArrow(segment_slice, schema)
