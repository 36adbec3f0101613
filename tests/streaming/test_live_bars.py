"""Tests for the bar job across batches, restarts and failures. Each ``catch_up`` restarts it."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import NOON, frame, record, tick
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.config import FIVE_MINUTES, ONE_MINUTE
from tickwright.schemas import LOG_RECORD
from tickwright.session import REPLAY_BYTES_PER_CORE, SLICE_ROWS, session_settings
from tickwright.sources import files
from tickwright.sources.log import FileLog
from tickwright.sources.sinks import fan_out
from tickwright.sources.stores import BarStores, history_sink, serving_sink
from tickwright.streaming.backlog import Backlog
from tickwright.streaming.live_bars import BarJob, valid_log_ticks
from tickwright.streaming.runtime import await_all, stop_all


@pytest.fixture
def stores(spark, tmp_path):
    return BarStores.under(spark, str(tmp_path))


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


def fail(*_):
    raise ConnectionError("the store is away")


def test_aggregation_and_deduplication_state_survive_restart(records, stores, state):
    job = BarJob(stores.sink, state, [FIVE_MINUTES])
    first_batch = [
        tick(10, 101.0),
        tick(10, 101.0),
        tick(20, 102.0),
        tick(product_id="BBB-ORV"),
    ]
    job.catch_up(records.deliver(*map(record, first_batch)))
    job.catch_up(
        records.deliver(record(tick(10, 101.0, delay=0)), record(tick(30, 106.0)))
    )
    serving_df = stores.serving.read().select("tick_count", "avg_price")
    assert_same_rows(serving_df, [(3, 103.0), (1, 100.0)])
    history_df = stores.history.read().select("product_id", "tick_count")
    assert_same_rows(history_df, [("AAA-ORV", 2), ("BBB-ORV", 1), ("AAA-ORV", 3)])


def test_deduplication_keeps_first_log_record_regardless_of_read_order(
    records, stores, state
):
    out_of_order = [record(tick(0, delay=2)), record(tick(0, delay=1, bid=50.0))]
    tied = [
        record(tick(1, volume_24h=5.0), log_partition=1),
        record(tick(1, volume_24h=7.0)),
    ]
    BarJob(stores.sink, state, [ONE_MINUTE]).catch_up(
        records.deliver(*out_of_order, *tied)
    )
    serving_row = collect_single_row(stores.serving.read())
    assert (serving_row["tick_count"], serving_row["total_volume"]) == (1, 7)


def test_allowed_lateness_is_per_resolution(records, stores, state, caplog):
    caplog.set_level("INFO", "tickwright")
    job = BarJob(stores.sink, state)
    job.catch_up(records.deliver(record(tick(800)), record(tick(-9000))))
    job.catch_up(
        records.deliver(*(record(tick(800 - n)) for n in (59, 60, 359, 360, 659, 660)))
    )
    totals_df = stores.serving.read().groupBy("resolution").sum("tick_count")
    assert_same_rows(totals_df, [("1m", 3), ("5m", 5), ("15m", 7)])
    assert all(
        f"6 rows read, {count} dropped as late" in caplog.text for count in (5, 3, 1)
    )


def test_lateness_cutoff_has_microsecond_precision(records, stores, state):
    job = BarJob(stores.sink, state, [FIVE_MINUTES])
    job.catch_up(records.deliver(record(tick(520.0009))))
    job.catch_up(records.deliver(record(tick(200))))
    job.catch_up(records.deliver(record(tick(160.0009, 7.0)), record(tick(160.000901))))
    serving_df = stores.serving.read().select("tick_count", "min_price")
    assert_same_rows(serving_df, [(1, 100.0), (2, 100.0)])


@pytest.mark.parametrize("can_date_files", [True, False])
def test_backlog_replay_in_small_batches_loses_no_ticks(
    spark, records, stores, state, monkeypatch, can_date_files
):
    if not can_date_files:
        monkeypatch.setattr(files, "set_time", lambda *_: False)
    records.deliver(record(tick(10**8, product_id="EARLY-ORV", delay=-(10**8))))
    for product in ("AAA-ORV", "BBB-ORV", "AAA-ORV"):
        records.deliver(*(record(tick(20 * n, product_id=product)) for n in range(40)))
    stream_reader = spark.readStream.schema(LOG_RECORD).option("maxFilesPerTrigger", 1)
    size_settings = {
        SLICE_ROWS.key: 32 if can_date_files else 8,
        REPLAY_BYTES_PER_CORE.key: 1,
    }
    with session_settings(spark, size_settings):
        BarJob(stores.sink, state, [ONE_MINUTE]).catch_up(
            stream_reader.parquet(str(records.folder))
        )
    totals_df = stores.serving.read().groupBy("product_id").sum("tick_count")
    assert_same_rows(totals_df, [("AAA-ORV", 40), ("BBB-ORV", 40), ("EARLY-ORV", 1)])
    assert len(set(collect_column(stores.history.read(), "batch_id"))) > 1


def test_backlog_replay_keeps_state_size_bounded(spark, stores, state):
    ticks = valid_log_ticks(
        frame(spark, LOG_RECORD, (record(tick(-20 * n)) for n in range(120)))
    )
    metric_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with session_settings(
        spark, metric_settings | {SLICE_ROWS.key: 30, REPLAY_BYTES_PER_CORE.key: 1}
    ):
        (delivery,) = Backlog(spark, f"{state}/backlog").deliver(ticks, 0)
        (query,) = BarJob(stores.sink, state, [ONE_MINUTE]).start(delivery, live=False)
        await_all([query])
    state_sizes = [
        op.numRowsTotal for batch in query.recentProgress for op in batch.stateOperators
    ]
    assert [batch.numInputRows for batch in query.recentProgress] == [30] * 4
    assert 0 < max(state_sizes) < 40


def test_trigger_interval_is_per_resolution(records, stores, state):
    queries = BarJob(stores.sink, state).start(
        valid_log_ticks(records.stream), live=True
    )
    try:
        intervals = [
            query._jsq.streamingQuery().trigger().intervalMs() for query in queries
        ]
    finally:
        stop_all(queries)
    assert intervals == [2000, 5000, 10_000]


def test_expired_ticks_and_closed_bars_are_evicted_from_state(records, stores, state):
    ticks = valid_log_ticks(
        records.deliver(*(record(tick(second)) for second in (0, 1, 600)))
    )
    (query,) = BarJob(stores.sink, state, [ONE_MINUTE]).start(ticks, live=False)
    await_all([query])
    assert sorted(op.numRowsRemoved for op in query.lastProgress.stateOperators) == [
        1,
        2,
    ]


def test_failure_between_sink_writes_does_not_double_count(records, stores, state):
    job = BarJob(stores.sink, state, [FIVE_MINUTES])
    job.catch_up(records.deliver(record(tick(0))))
    failing_job = BarJob(
        lambda _: fan_out(serving_sink(stores.serving), fail), state, [FIVE_MINUTES]
    )
    with pytest.raises(StreamingQueryException, match="the store is away"):
        failing_job.catch_up(records.deliver(record(tick(0)), record(tick(1))))
    serving_row = collect_single_row(stores.serving.read())
    assert collect_column(stores.history.read(), "tick_count") == [1]

    job.catch_up(records.stream)
    assert collect_single_row(stores.serving.read()) == serving_row
    assert (
        collect_column(stores.history.read(), "tick_count")
        == [1, serving_row["tick_count"]]
        == [1, 2]
    )


def test_recomputed_batch_produces_same_bars(records, stores, state):
    def evict_cached_blocks(bars, _):
        bars.unpersist(blocking=True)

    sinks = serving_sink(stores.serving), history_sink(stores.history, FIVE_MINUTES)
    job = BarJob(
        lambda _: fan_out(sinks[0], evict_cached_blocks, sinks[1]),
        state,
        [FIVE_MINUTES],
    )
    job.catch_up(records.deliver(record(tick(0))))
    job.catch_up(records.deliver(record(tick(0)), record(tick(1))))
    assert collect_single_row(stores.serving.read())["tick_count"] == 2
    assert collect_column(stores.history.read(), "tick_count") == [1, 2]


def test_failure_in_one_resolution_stops_all_queries(records, stores, state):
    def get_sink(resolution):
        return fail if resolution == FIVE_MINUTES else stores.sink(resolution)

    ticks = valid_log_ticks(records.deliver(record(tick())))
    queries = BarJob(get_sink, state).start(ticks, live=True)
    with pytest.raises(StreamingQueryException, match="the store is away"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_follow_skips_backlog_and_drops_stale_ticks_by_wall_clock(
    spark, tmp_path, stores, state
):
    now = (datetime.now(timezone.utc) - NOON).total_seconds()
    log = FileLog(spark, str(tmp_path / "log"))
    log.publish(frame(spark, LOG_RECORD, [record(tick(now + 600, 101.0))]), 0)
    queries = BarJob(stores.sink, state, [ONE_MINUTE]).follow(log)
    try:
        fresh = record(tick(now + 600), log_offset=8)
        stale = record(tick(now - 31), log_offset=9)
        log.publish(frame(spark, LOG_RECORD, [fresh, stale]), 1)
        queries[0].processAllAvailable()
    finally:
        stop_all(queries)
    serving_row = collect_single_row(stores.serving.read())
    assert (serving_row["tick_count"], serving_row["avg_price"]) == (1, 100)


def test_starting_query_preserves_session_settings(spark, records, stores, state):
    settings_before = spark.conf.getAll
    BarJob(stores.sink, state, [ONE_MINUTE]).catch_up(records.stream)
    assert spark.conf.getAll == settings_before
