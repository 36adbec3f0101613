"""Tests for streaming analytics across batches, including recovery from a post-write crash."""

from tests.builders import StreamInput, at, crash_and_resume, tick
from tests.compare import assert_same_rows, collect_column, collect_rows
from tickwright.schemas import INT, STORED_TICK, build_schema
from tickwright.streaming.dedupe import UniqueTicksJob
from tickwright.streaming.lateness import LateTicksJob
from tickwright.streaming.ordered import (
    ConvertedPricesJob,
    PriceJumpAlertsJob,
    SilenceAlertsJob,
)
from tickwright.streaming.runtime import await_all
from tickwright.streaming.windows import BarRevisionsJob, ClosedBarsJob, SlidingStatsJob

DELIVERED_TICK = build_schema(STORED_TICK, delivery=INT)


def test_removes_duplicates_at_out_of_order_limit(spark, tmp_path, ticks):
    job = UniqueTicksJob(spark, str(tmp_path))
    job.drain(ticks.deliver(tick(0), tick(120, delay=-60)))
    crash_and_resume(job, ticks.deliver(tick(0, delay=60), tick(1, delay=59)))
    last_batch = ticks.deliver(
        tick(0, delay=60), tick(1, delay=59), tick(0, 101.0, delay=60)
    )
    assert collect_column(job.drain(last_batch), "tick_id") == [0, 1, 3, 6]


def test_only_changed_bars_are_emitted_again(spark, tmp_path):
    job = BarRevisionsJob(spark, str(tmp_path))
    ticks = StreamInput(spark, tmp_path / "in", DELIVERED_TICK)
    job.drain(ticks.deliver(tick(-1, delivery=1), tick(0, delivery=1)))
    second_batch = ticks.deliver(
        tick(-1, delay=5, delivery=2), tick(5, 102.0, delivery=2)
    )
    assert_same_rows(
        crash_and_resume(job, second_batch).select(
            "delivery", "window_start", "avg_price"
        ),
        [(1, at(-900), 100.0), (1, at(0), 100.0), (2, at(0), 101.0)],
    )


def test_bar_is_appended_once_after_allowed_lateness_expires(spark, tmp_path, ticks):
    job = ClosedBarsJob(spark, str(tmp_path))
    assert job.drain(ticks.deliver(tick(0), tick(0), tick(299), tick(659))).isEmpty()
    closed_bars_df = crash_and_resume(job, ticks.deliver(tick(660)))
    assert collect_rows(closed_bars_df.select("window_start", "tick_count")) == [
        (at(0), 2)
    ]


def test_tick_updates_all_five_overlapping_sliding_windows(spark, tmp_path, ticks):
    job = SlidingStatsJob(spark, str(tmp_path))
    job.drain(ticks.deliver(tick(59)))
    windows_df = crash_and_resume(job, ticks.deliver(tick(59, delay=9), tick(60)))
    assert collect_column(windows_df, "tick_count", "window_start") == [
        1,
        2,
        2,
        2,
        2,
        1,
    ]


def test_lateness_uses_max_event_time_of_all_previous_batches(spark, tmp_path):
    job = LateTicksJob(spark, str(tmp_path))
    ticks = StreamInput(spark, tmp_path / "in", DELIVERED_TICK)
    job.drain(ticks.deliver(tick(1000.0009, delivery=1), tick(0, delivery=1)))
    crash_and_resume(
        job, ticks.deliver(tick(940, delivery=2), tick(940.0005, delivery=2))
    )
    late_df = job.drain(ticks.deliver(tick(640, delivery=3), tick(5000, delivery=3)))
    assert_same_rows(
        late_df.drop("event_time"), [("1m", 2, 2), ("1m", 4, 3), ("5m", 4, 3)]
    )
    assert job.table.read().filter("outcome = 'admitted'").count() == 3 * 6 - 3


def test_silence_alert_opens_during_gap_and_closes_when_ticks_resume(
    spark, tmp_path, ticks
):
    job = SilenceAlertsJob(spark, str(tmp_path))
    other_ticks = [tick(second, product_id="BBB-ORV") for second in (200, 300, 301)]
    assert job.drain(ticks.deliver(tick(0), *other_ticks[:2])).isEmpty()
    assert collect_rows(job.drain(ticks.deliver(other_ticks[2]))) == [
        ("AAA-ORV", at(0), None)
    ]
    alerts_df = crash_and_resume(job, ticks.deliver(tick(400), tick(500)))
    assert collect_rows(alerts_df) == [("AAA-ORV", at(0), at(400))]


def test_late_tick_retracts_false_silence_alert(spark, tmp_path, ticks):
    job = SilenceAlertsJob(spark, str(tmp_path))
    assert job.drain(ticks.deliver(tick(0), tick(310))).count() == 1
    assert job.drain(ticks.deliver(tick(295, delay=25))).isEmpty()


def test_alert_cooldown_persists_across_batches(spark, tmp_path, ticks):
    job = PriceJumpAlertsJob(spark, str(tmp_path))
    job.drain(
        ticks.deliver(
            tick(0), tick(10, 110.0), tick(40), tick(80, product_id="BBB-ORV")
        )
    )
    crash_and_resume(job, ticks.deliver(tick(69, 110.0, delay=15), tick(70, delay=15)))
    alerts_df = job.drain(ticks.deliver(tick(129, 110.0), tick(429), tick(730, 110.0)))
    assert collect_column(alerts_df, "event_time") == [at(10), at(70), at(429)]


def test_conversion_uses_late_arriving_rate(spark, tmp_path, ticks):
    job = ConvertedPricesJob(spark, str(tmp_path))
    job.drain(ticks.deliver(tick(0, 100.0), tick(20, 0.5, product_id="BBB-AAA")))
    second_batch = ticks.deliver(
        tick(15, 120.0, delay=25), tick(900, 0.5, product_id="BBB-AAA")
    )
    assert collect_column(
        crash_and_resume(job, second_batch), "cash_price", "tick_id"
    ) == [60, None]
    assert collect_column(job.tail.into(2), "tick_id") == [3]


def test_conversion_reads_each_tick_once_and_unpersists_batch(spark, tmp_path, ticks):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    job = ConvertedPricesJob(spark, str(tmp_path))
    rdd_ids_before = set(get_persistent_rdds())
    query = job.start(
        ticks.deliver(tick(0), tick(20, 0.5, product_id="BBB-AAA"), tick(900))
    )
    await_all([query])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_conversion_keeps_duplicates_and_skips_invalid_ticks(spark, tmp_path, ticks):
    job = ConvertedPricesJob(spark, str(tmp_path))
    trade = tick(20, 0.5, product_id="BBB-AAA")
    invalid_ticks = [
        tick(product_id=None),
        tick(product_id=""),
        tick(event_time=None),
        tick(9, None),
    ]
    assert job.drain(ticks.deliver(*invalid_ticks)).isEmpty()
    job.drain(ticks.deliver(tick(0), tick(0, 120.0), *[trade | {"tick_id": 50}] * 2))
    converted_df = job.drain(ticks.deliver(*invalid_ticks))
    assert (
        collect_rows(converted_df.select("tick_id", "cash_price")) == [(50, 60.0)] * 2
    )


def test_tick_older_than_finalized_results_is_routed_to_out_of_order_table(
    spark, tmp_path, ticks
):
    job = SilenceAlertsJob(spark, str(tmp_path))
    job.drain(ticks.deliver(tick(0), tick(400), tick(600)))
    assert collect_rows(job.drain(ticks.deliver(tick(200)))) == [
        ("AAA-ORV", at(0), at(400))
    ]
    assert collect_column(job.out_of_order.read(), "event_time") == [at(200)]
