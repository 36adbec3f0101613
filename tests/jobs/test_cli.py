"""CLI tests that run in the shared test session on small synthetic feed frames and ticks."""

import pytest

from tests.builders import NOON, StreamInput, bar, bar_frame, message, tick, ticker
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.analytics.transport import log_offset_gaps
from tickwright.cli import main
from tickwright.plans.catalog import all_queries
from tickwright.schemas import FEED_MESSAGE, STORED_TICK
from tickwright.sources.log import FileLog
from tickwright.sources.stores import BarStores, bar_table, serving_table
from tickwright.streaming.dedupe import UniqueTicksJob
from tickwright.streaming.log_monitors import LatestQuotesJob


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``."""

    def run_command(command: str) -> None:
        args = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        main(["--log-level", "WARNING", *args], spark)

    return run_command


def test_ingest_stream_bars_and_view_produce_snapshot(spark, tmp_path, run):
    frames = [message(ticker(price=price)) for price in ("100", "0", "102")]
    StreamInput(spark, tmp_path / "frames", FEED_MESSAGE).deliver(*frames)
    run("ingest --frames ~/frames --products AAA-ORV --log ~/log --state ~/ingest")
    assert log_offset_gaps(FileLog(spark, f"{tmp_path}/log").read()).isEmpty()
    run("stream-bars --log ~/log --stores ~ --state ~/bars --resolutions 5m")
    run(
        "view snapshot --stores ~ --as-of 2026-03-02T13:00 --symbol AAA-ORV --output ~/strip"
    )
    snapshot = collect_single_row(spark.read.parquet(f"{tmp_path}/strip"))
    assert (snapshot["resolution"], snapshot["price"], snapshot["tick_count"]) == (
        "5m",
        101,
        2,
    )


def test_end_to_end_processes_new_frames_incrementally(spark, tmp_path, run):
    frame_input = StreamInput(spark, tmp_path / "frames", FEED_MESSAGE)
    for price, expected_mean in (("100", 100), ("102", 101)):
        frame_input.deliver(message(ticker(price=price)))
        run(
            "end-to-end --frames ~/frames --products AAA-ORV --stores ~/system"
            f" --resolutions 1m --as-of 2026-03-02T13:00 --output ~/{price}"
        )
        assert (
            collect_single_row(spark.read.parquet(f"{tmp_path}/{price}"))["close_price"]
            == expected_mean
        )


def test_thresholds_and_resolutions_are_configurable(spark, tmp_path, run):
    StreamInput(spark, tmp_path / "ticks", STORED_TICK).deliver(
        tick(0, delay=90), tick(1, delay=200)
    )
    run(
        "build-bars --ticks ~/ticks --target ~/bars --resolutions 2h:7200:0:1 --tiers 60:100:1"
    )
    bar_row = collect_single_row(bar_table(spark, f"{tmp_path}/bars").read())
    assert (bar_row["window_end_ts"], bar_row["tick_count"]) == (
        "2026-03-02T14:00:00",
        1,
    )


@pytest.mark.parametrize("history_format", ["parquet", "orc"])
def test_maintenance_commands_operate_on_shared_stores(
    spark, tmp_path, run, history_format
):
    stores = BarStores.under(spark, str(tmp_path), history_format)
    store_args = f"--stores ~ --history-format {history_format}"
    stores.history.append(bar_frame(spark, bar(NOON, 7.0), *[bar(NOON, 7.0, "5m")] * 2))
    StreamInput(spark, tmp_path / "ticks", STORED_TICK).deliver(
        tick(0), tick(1, delay=90)
    )
    run(f"backfill 2026-03-02 2026-03-02 --ticks ~/ticks {store_args} --resolutions 1m")
    run(f"compact {store_args}")
    assert collect_column(stores.history.read(), "avg_price") == [7, 100]
    run(f"sync {store_args}")
    run(f"restore {store_args} --target ~/restored --as-of 2026-03-03")
    assert_same_rows(
        serving_table(spark, f"{tmp_path}/restored").read(), stores.serving.read()
    )
    for command in ("repair --ticks ~/ticks", "sync", "compact"):
        run(f"{command} {store_args}")
        assert collect_column(stores.serving.read(), "tick_count", "resolution") == [
            2,
            1,
        ]


def test_stored_ticks_can_be_watched_republished_and_monitored(spark, tmp_path, run):
    StreamInput(spark, tmp_path / "ticks", STORED_TICK).deliver(
        tick(0), tick(0), tick(1, 101.0)
    )
    run("watch unique-ticks --ticks ~/ticks --state ~/unique")
    assert UniqueTicksJob(spark, f"{tmp_path}/unique").result().count() == 2
    run("republish --ticks ~/ticks --log ~/log --batch march")
    run(
        "monitor latest-quotes --log ~/log --log-option maxFilesPerTrigger=8 --state ~/quotes"
    )
    assert (
        collect_single_row(LatestQuotesJob(spark, f"{tmp_path}/quotes").result())[
            "price"
        ]
        == 101
    )


def test_queries_are_listed_and_run_by_name(spark, tmp_path, run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    StreamInput(spark, tmp_path / "ticks.parquet", STORED_TICK).deliver(tick())
    run("query bars --data ~")
    assert "AAA-ORV_2026-03-02T12:00:00" in capsys.readouterr().out


@pytest.mark.parametrize("mistake", ["--resolutions 7m", "--tiers 100:5"])
def test_invalid_option_fails_fast(run, capsys, mistake):
    with pytest.raises(SystemExit):
        run(f"build-bars --ticks ~/ticks --target ~/bars {mistake}")
    assert "invalid" in capsys.readouterr().err
