"""Tests for physical plan properties that matter at scale: scans, shuffles, pushdown and pruning."""

import re

import pytest

from tests.builders import NOON, at, bar, bar_frame, frame, tick, tick_frame
from tests.compare import collect_column, explain_plan, count_shuffled_rows
from tickwright.analytics.candles import range_bars
from tickwright.analytics.microstructure import quote_drift_by_delay
from tickwright.analytics.viewers import filter_requested_bars
from tickwright.operators.dashboard import LOOKBACK, candles_view
from tickwright.plans import bars, dashboard, estimates, feed, log, ticks
from tickwright.scaling.slices import SeriesSpec, with_balanced_slices
from tickwright.schemas import CHART_REQUEST
from tickwright.sources.stores import read_bars, serving_table


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (feed.reshape_feed_tickers, 0),
        (log.parse_tick_log, 0),
        (ticks.quality_gate, 0),
        (ticks.dedupe_ticks, 1),
        (bars.bars, 2),
        (bars.multi_resolution_bars, 3),
        (dashboard.dashboard_candles, 1),
        (dashboard.dashboard_snapshot, 1),
        (dashboard.dashboard_ladder, 1),
    ],
)
def test_core_queries_have_one_scan_and_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    plan = explain_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_feed_json_is_parsed_once_when_filtering_on_multiple_fields(spark, sample_dir):
    assert explain_plan(feed.drop_incomplete(spark, sample_dir)).count("from_json") == 1


def test_bars_push_down_validity_filters_and_prune_columns(spark, sample_dir):
    plan = explain_plan(bars.bars(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters:.*GreaterThan\(price,0.0\)", plan)
    assert "open_24h" not in plan


def test_candles_view_prunes_partitions_by_resolution_and_date(spark, tmp_path):
    serving = serving_table(spark, str(tmp_path))
    serving.upsert(bar_frame(spark, bar(NOON)))
    plan = explain_plan(candles_view(read_bars(serving, "1m"), NOON), "formatted")
    (partition_filters,) = re.findall("PartitionFilters:.*", plan)
    assert "= 1m" in partition_filters and "make_date" in partition_filters
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(window_start_ts", plan)


def test_viewer_queries_read_only_requested_dates_and_charts(spark, tmp_path):
    serving = serving_table(spark, str(tmp_path))
    serving.upsert(
        bar_frame(spark, bar(NOON), bar(at(-60)), bar(NOON, product_id="BBB-ORV"))
    )
    request = {"requested_at": at(7200), "symbol": "AAA-ORV", "resolution": "1m"}
    requested_bars = filter_requested_bars(
        serving.read(), frame(spark, CHART_REQUEST, [request]), LOOKBACK
    )
    assert collect_column(requested_bars, "doc_id") == ["AAA-ORV_2026-03-02T12:00:00"]
    plan = explain_plan(requested_bars, "formatted")
    assert re.search(r"PartitionFilters:.*make_date.* >= 2026-03-02", plan)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(window_start_ts,2026-03-02T12", plan
    )


@pytest.mark.parametrize(
    ("step", "scans"),
    [
        (lambda df: with_balanced_slices(df, SeriesSpec((), ("tick_id",))).limit(0), 1),
        (quote_drift_by_delay, 1),
        (range_bars, 2),
    ],
)
def test_step_has_expected_scan_count_across_all_jobs(spark, step, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = tick_frame(spark, *(tick(second) for second in range(50)))
    step(input_df.mapInArrow(count_rows, input_df.schema)).collect()
    assert rows_read.value == 50 * scans


def test_quotes_are_shuffled_once_for_all_delays(spark):
    input_df = tick_frame(spark, *(tick(second) for second in range(3000)))
    assert 3000 <= count_shuffled_rows(quote_drift_by_delay(input_df)) < 1.25 * 3000
