"""Test the build, backfill, compaction, restore and repair jobs, including idempotent reruns."""

from datetime import date, datetime, timezone

import pytest

from tests.builders import NOON, at, bar, bar_frame, tick, tick_frame
from tests.compare import (
    assert_same_rows,
    collect_column,
    collect_single_row,
    collect_rows,
)
from tickwright.functions.times import DAY
from tickwright.jobs import bar_tables, maintenance, repair
from tickwright.schemas import BAR_MEASURES
from tickwright.sources.stores import BarStores, bar_table, serving_table


@pytest.fixture
def stores(spark, tmp_path):
    return BarStores.under(spark, str(tmp_path))


@pytest.fixture
def originals(spark, tmp_path):
    return repair.originals_table(spark, str(tmp_path / "originals"))


def test_build_bar_tables_is_idempotent(spark, tmp_path):
    target = bar_table(spark, str(tmp_path))
    for _ in range(2):
        bar_tables.build_bar_tables(tick_frame(spark, tick(0), tick(60)), target)
        counts_df = target.read().select("resolution", "tick_count")
        assert_same_rows(counts_df, [("1m", 1), ("1m", 1), ("5m", 2), ("15m", 2)])
    assert any((tmp_path / "resolution=5m/year=2026/month=3/day=2").glob("*.parquet"))


def test_backfill_overwrites_date_range_including_dates_without_ticks(spark, stores):
    stores.history.append(
        bar_frame(spark, *(bar(at(n * DAY), 7.0) for n in (-1, -1, 0, 1, 2)))
    )
    ticks_df = tick_frame(spark, tick(-DAY), tick(600), tick(2 * DAY))
    run_results = []
    for _ in range(2):
        bar_tables.backfill_history(
            ticks_df, stores.history, date(2026, 3, 2), date(2026, 3, 3)
        )
        run_results.append(collect_rows(stores.history.read()))
    assert_same_rows(*run_results)
    prices_df = stores.history.read().select("day", "avg_price")
    assert_same_rows(prices_df, [(1, 7.0)] * 2 + [(2, 100.0)] * 3 + [(4, 7.0)])


def test_backfill_rejects_empty_date_range(spark, stores):
    date_range = date(2026, 3, 3), date(2026, 3, 2)
    with pytest.raises(ValueError, match="empty"):
        bar_tables.backfill_history(tick_frame(spark), stores.history, *date_range)


def test_upsert_keeps_latest_version_even_with_fewer_ticks(spark, stores):
    stores.serving.upsert(
        bar_frame(spark, bar(NOON, tick_count=9), bar(at(60), tick_count=None))
    )
    versions_df = bar_frame(
        spark, bar(NOON, tick_count=2, batch_id=1), bar(NOON, tick_count=5)
    )
    for _ in range(2):
        maintenance.upsert_versions(versions_df, stores.serving)
        assert collect_column(
            stores.serving.read(), "tick_count", "window_start_ts"
        ) == [2, None]


def test_history_compaction_can_skip_active_date_partitions(spark, stores):
    versions = [
        bar(at(day * DAY), tick_count=n, batch_id=n)
        for day in (0, 1)
        for n in (1, 2, 2)
    ]
    stores.history.append(bar_frame(spark, *versions))
    maintenance.compact_history(stores.history, before=date(2026, 3, 3))
    assert collect_column(stores.history.read(), "day") == [2, 3, 3, 3]
    maintenance.compact_history(stores.history)
    assert_same_rows(stores.history.read(), bar_frame(spark, versions[1], versions[4]))


def test_restore_ignores_versions_emitted_after_cutoff(spark, stores):
    versions = [
        bar(NOON, tick_count=n, batch_id=n, emitted_at=at(10 * n)) for n in (1, 2, 3)
    ]
    maintenance.restore_serving(
        bar_frame(spark, *versions, bar(at(60))), stores.serving, at(20)
    )
    assert collect_single_row(stores.serving.read())["tick_count"] == 2


def test_merge_delayed_ticks_is_idempotent(spark, stores, originals):
    existing_bars = [
        bar(at(0), 96.0, tick_count=3),
        bar(at(60), tick_count=0),
        bar(at(180)),
    ]
    stores.serving.upsert(bar_frame(spark, *existing_bars))
    delayed_ticks = [tick(second, delay=30) for second in (0, 60, 120)]
    ticks_df = tick_frame(
        spark, *delayed_ticks, tick(1, delay=29), tick(2, delay=30, bid=50.0)
    )
    for _ in range(2):
        repair.merge_delayed_ticks(ticks_df, stores, originals)
    assert_same_rows(
        repair.repaired_bars(stores.serving, originals).select(
            "merge_action", *BAR_MEASURES
        ),
        [
            ("merged", 97.0, 95.0, 100.0, 4, 20.0),
            ("replaced", 100.0, 100.0, 100.0, 1, 10.0),
            ("inserted", 100.0, 100.0, 100.0, 1, 10.0),
        ],
    )
    assert stores.serving.read().count() == 4


def test_repairs_persist_after_sync_compaction_and_restore(
    spark, tmp_path, stores, originals
):
    invalid_bar = bar(at(60), float("nan"), tick_count=9)
    stores.history.append(
        bar_frame(spark, bar(NOON, tick_count=3, batch_id=70), invalid_bar)
    )
    maintenance.upsert_versions(stores.history.read(), stores.serving)
    delayed_df = tick_frame(spark, tick(0, delay=90), tick(60, delay=90))
    repair.merge_delayed_ticks(delayed_df, stores, originals)

    maintenance.compact_history(stores.history)
    maintenance.upsert_versions(stores.history.read(), stores.serving)
    restored_table = serving_table(spark, str(tmp_path / "restored"))
    maintenance.restore_serving(
        stores.history.read(), restored_table, datetime.now(timezone.utc)
    )
    for table in (stores.serving, restored_table):
        assert collect_column(table.read(), "tick_count", "window_start_ts") == [4, 1]


def test_serving_compaction_only_rewrites_closed_time_blocks(spark, stores):
    for count in (1, 2):
        stores.serving.upsert(
            bar_frame(spark, *(bar(at(n), tick_count=count) for n in (-60, 0)))
        )
    maintenance.compact_serving(stores.serving, until=at(7199))
    assert collect_column(stores.serving.revisions.read(), "tick_count") == [1, 2, 2]
    stores.serving.upsert(bar_frame(spark, bar(at(-60), tick_count=3)))
    assert collect_column(stores.serving.read(), "tick_count", "window_start_ts") == [
        3,
        2,
    ]


def test_repair_recovers_from_partial_failure_on_next_run(
    spark, stores, originals, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the store is away")

    stores.serving.upsert(bar_frame(spark, bar(NOON, tick_count=3)))
    first_tick = tick(0, delay=60)
    second_tick = tick(1, delay=600)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(repair, "upsert_bars", raise_connection_error)
        repair.merge_delayed_ticks(tick_frame(spark, first_tick), stores, originals)
    repair.merge_delayed_ticks(
        tick_frame(spark, first_tick, second_tick), stores, originals
    )
    assert collect_single_row(stores.serving.read())["tick_count"] == 5
