"""Check that sliced operators match a window over the full series for any slice boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from tests.builders import at
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tickwright.scaling import series
from tickwright.scaling.asof import asof_join
from tickwright.scaling.groups import lookup
from tickwright.scaling.slices import (
    SLICE,
    SeriesSpec,
    with_balanced_slices,
    with_fixed_slices,
)
from tickwright.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    SLICE_ROWS,
    session_settings,
)

SERIES = SeriesSpec(("key",), ("position",))
WIDTHS = [1, 7, 10_000]


def series_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def points(spark):
    """Return dense, sparse and single-row series, with negative and positive positions."""
    rng = random.Random(3)
    rows = [
        (key, position, rng.uniform(-5, 5))
        for key, count in (("dense", 250), ("sparse", 12), ("single", 1))
        for position in rng.sample(range(-150, 150), count)
    ]
    return spark.createDataFrame(
        rows, "key string, position long, value double"
    ).cache()


@pytest.mark.parametrize("width", WIDTHS)
def test_row_window_spans_multiple_slices(points, width):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rowsBetween(-3, 2))}

    sliced = with_fixed_slices(points, "position", width)
    actual = series.with_row_window(sliced, SERIES, build_columns, before=3, after=2)
    assert_same_rows(
        actual.drop(SLICE), points.withColumns(build_columns(series_window()))
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_range_window_includes_rows_from_previous_slice(points, width):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rangeBetween(-5, 0))}

    actual = series.with_range_window(
        points, ["key"], "position", build_columns, 5, width
    )
    assert_same_rows(actual, points.withColumns(build_columns(series_window())))


@pytest.mark.parametrize("width", WIDTHS)
def test_running_aggregates_include_all_earlier_slices(points, width):
    sparse_value = expr("IF(value > 4, value, NULL)")
    numbered = series.with_row_number(
        with_fixed_slices(points, "position", width), SERIES, "n"
    )
    actual = series.with_running_max(numbered, SERIES, "top", sparse_value)
    window = series_window()
    expected = points.select(
        "*", row_number().over(window), F.max(sparse_value).over(window)
    )
    assert_same_rows(actual.select(*points.columns, "n", "top"), expected)


@pytest.mark.parametrize("decay", [1e-4, 0.5, 0.999])
def test_decayed_sums_match_recurrence(points, decay):
    expected, totals = [], {}
    for key, position, value in sorted(collect_rows(points)):
        totals[key] = decay * totals.get(key, 0) + value
        expected.append((key, position, totals[key]))
    actual = series.with_decayed_sums(points, ["key"], "position", {"value": decay})
    assert_same_rows(actual.select(*points.columns), expected)


SKEW_CASES = {
    "even": ("id", "0"),
    "slowing": ("id * id", "0"),
    "one far outlier": ("IF(id = 0, -1000000000000, id)", "0"),
    "a third at one instant": ("IF(id % 3 = 0, 500, id)", "-id"),
    "ties close together": (
        "IF(id % 3 = 0, 500, id)",
        "IF(id % 3 = 0, 1D / (1 + id), id)",
    ),
    "a third are copies": ("IF(id % 3 = 0, 500, id)", "IF(id % 3 = 0, 7, -id)"),
    "few instants": ("id % 5", "id % 7"),
}


@pytest.mark.parametrize(("position", "tie"), SKEW_CASES.values(), ids=SKEW_CASES)
def test_balanced_slices_are_bounded_and_ordered(spark, position, tie):
    df = spark.range(60_000).selectExpr(
        f"{position} AS position", f"{tie} AS tie", "id"
    )
    with session_settings(spark, {SLICE_ROWS.key: 1000}):
        sliced = with_balanced_slices(df, SeriesSpec((), tuple(df.columns)))
    slice_ids = sliced.orderBy(*df.columns).toArrow()[SLICE].to_pylist()
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 2000


def test_only_long_series_are_split(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id AS position"
    )
    with session_settings(spark, {SLICE_ROWS.key: 500}):
        sliced = with_balanced_slices(df, SERIES)
    slice_keys = collect_rows(sliced.orderBy("key", "position").select("key", SLICE))
    assert slice_keys == sorted(slice_keys)
    assert max(Counter(slice_keys).values()) <= 1000
    assert len(set(slice_keys)) <= 1001 + 60_000 / 500


def test_asof_join_returns_latest_value_at_or_before_timestamp(spark, tiny_sizes):
    rng = random.Random(4)
    left_rows = [(rng.choice("aab?"), at(rng.randrange(40)), n) for n in range(200)]
    right_rows = [
        (rng.choice("aab!"), at(second), second)
        for second in rng.choices(range(5, 40), k=60)
    ]
    joined = asof_join(
        spark.createDataFrame(left_rows, "key string, at timestamp, id long"),
        spark.createDataFrame(right_rows, "key string, at timestamp, fact long"),
        ["key"],
        "at",
        "fact",
    )

    def get_asof_value(key, time):
        return max(
            (
                value
                for row_key, ts, value in right_rows
                if row_key == key and ts <= time
            ),
            default=None,
        )

    assert_same_rows(
        joined,
        [(key, time, n, get_asof_value(key, time)) for key, time, n in left_rows],
    )


@pytest.mark.parametrize("delays", [(0, 2, 25), (-7, 3, 3), ()])
def test_asof_self_join_returns_latest_value_at_each_delay(spark, tiny_sizes, delays):
    rng = random.Random(5)
    seconds = [*rng.choices(range(60), k=150), *[20] * 100]
    rows = [
        (rng.choice("aab"), s, rng.choice([None, s + rng.random()])) for s in seconds
    ]
    input_df = spark.createDataFrame(
        [(key, at(second), value) for key, second, value in rows],
        "key string, at timestamp, value double",
    )

    def get_asof_value(key, second):
        candidates = (
            value for row_key, ts, value in rows if row_key == key and ts <= second
        )
        return max(filter(None, candidates), default=None)

    assert_same_rows(
        asof_join(input_df, col("value"), ["key"], "at", "fact", delays=delays),
        [
            (key, at(s), value, d, get_asof_value(key, s + d))
            for key, s, value in rows
            for d in delays
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [2, 100], ids=["salted", "broadcast"])
def test_lookup_matches_join_above_and_below_broadcast_threshold(
    spark, points, how, broadcast_rows
):
    lookup_df = spark.createDataFrame(
        [("dense", 1), ("single", 2), (None, 3)], "key string, code int"
    )
    with session_settings(
        spark, {BROADCAST_ROWS.key: broadcast_rows, SLICE_ROWS.key: 20}
    ):
        assert_same_rows(
            lookup(points, lookup_df, ["key"], how), points.join(lookup_df, "key", how)
        )


def test_lookup_table_over_byte_limit_is_not_broadcast(spark, points):
    lookup_df = spark.createDataFrame(
        [("dense", ["x" * 100])], "key string, notes array<string>"
    )
    assert "_salt" not in explain_plan(lookup(points, lookup_df, ["key"]))
    with session_settings(spark, {BROADCAST_BYTES.key: 100}):
        assert "_salt" in explain_plan(lookup(points, lookup_df, ["key"]))
