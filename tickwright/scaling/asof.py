"""As-of join implemented as a union and a running maximum, without generating row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwright.functions.times import MICROS_PER_SECOND, add_seconds
from tickwright.scaling.series import with_running_max
from tickwright.scaling.slices import SLICE, SeriesSpec, with_balanced_slices

# Salt buckets per join side, so that rows with the same timestamp can be split across slices.
_SALT_BUCKETS = 1024


def asof_join(
    left: DataFrame,
    right: DataFrame | Column,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    like: DataFrame | None = None,
    delays: Sequence[int] | None = None,
) -> DataFrame:
    """Join each left row to the maximum ``value_col`` for its key at or before its timestamp.

    Both sides must have non-null ``keys`` and the timestamp ``time_col``. Make ``value_col`` a
    struct whose leading fields define "latest"; it is null for left rows with no match. ``like``
    may be a cheaper DataFrame with a similar key and time distribution to both sides combined.

    For a self-join, pass as ``right`` the column holding each left row's value at its own
    timestamp. With ``delays``, each left row is returned once per delay, matched as of
    ``delay_seconds`` later. In both cases a row is shuffled once per slice that needs it, not
    once per use.
    """
    payload_cols = [name for name in left.columns if name not in (*keys, time_col)]
    salted_left = left.withColumns(
        {"_turn": _turn([time_col, *payload_cols]), "_asks": lit(True)}
    )
    if isinstance(right, Column):
        events = salted_left.withColumn(value_col, right)
    else:
        salted_right = right.select(
            *keys, time_col, value_col, _turn([value_col]).alias("_turn")
        )
        events = salted_right.unionByName(salted_left, allowMissingColumns=True)

    keys, offsets = tuple(keys), sorted(set(delays or [0]))
    sliced = _replicate_to_slices(
        events, keys, time_col, value_col, offsets, events if like is None else like
    )
    with_micros = sliced.withColumn(time_col, unix_micros(time_col))
    lookaheads = {f"_answer_{offset}": offset * MICROS_PER_SECOND for offset in offsets}
    joined = with_running_max(
        with_micros,
        SeriesSpec(keys, (time_col,)),
        value_col,
        col(value_col),
        lookaheads,
    )

    delay = col("_delay")
    delay_array = lit([0] if delays is None else list(delays))
    delay_cols = [] if delays is None else [delay.alias("delay_seconds")]

    def select_for_delay(prefix: str) -> Column:
        return coalesce(
            *(when(delay == offset, col(f"{prefix}_{offset}")) for offset in offsets)
        )

    return (
        joined.withColumn("_delay", explode(delay_array.cast("array<int>")))
        .filter(select_for_delay("_asked_in") == col(SLICE))
        .withColumns(
            {
                time_col: timestamp_micros(time_col),
                value_col: select_for_delay("_answer"),
            }
        )
        .select(*left.columns, *delay_cols, value_col)
    )


def _replicate_to_slices(
    events: DataFrame,
    keys: tuple[str, ...],
    time_col: str,
    value_col: str,
    offsets: list[int],
    like: DataFrame,
) -> DataFrame:
    """Copy each row once to every slice where it provides a value or looks one up at an offset.

    Slice boundaries are computed from both the original and offset timestamps, so the delayed
    lookups that follow a burst are balanced too.
    """
    time_distribution = (
        like.withColumn("_turn", 2 * _turn(like.columns))
        .withColumn("_wait", explode(lit(sorted({0, *offsets}))))
        .withColumn(time_col, add_seconds(time_col, "_wait"))
    )
    lookup_times = {
        f"_due_{offset}": add_seconds(time_col, lit(offset)) for offset in offsets
    }
    with_lookups = events.withColumns(
        {**lookup_times, "_due_turn": _SALT_BUCKETS + col("_turn")}
    )
    lookup_specs = {
        f"_asked_in_{offset}": SeriesSpec(keys, (f"_due_{offset}", "_due_turn"))
        for offset in offsets
    }
    target_slices = {name: when(col("_asks"), col(name)) for name in lookup_specs}
    target_slices["_stated_in"] = when(isnotnull(value_col), col(SLICE))
    return (
        with_balanced_slices(
            with_lookups,
            SeriesSpec(keys, (time_col, "_turn")),
            time_distribution,
            also_by=lookup_specs,
        )
        .withColumns(target_slices)
        .withColumn(SLICE, explode(array_distinct(array(*target_slices))))
        .filter(isnotnull(SLICE))
        .withColumn(value_col, when(col(SLICE) == col("_stated_in"), col(value_col)))
    )


def _turn(columns: Sequence[str]) -> Column:
    return pmod(F.hash(*columns), lit(_SALT_BUCKETS))
