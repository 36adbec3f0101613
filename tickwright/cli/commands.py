"""CLI command handlers: thin wrappers that pass parsed options to library jobs."""

from __future__ import annotations

import signal
import threading
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.cli import options
from tickwright.cli.options import Option, option, rules_from_args
from tickwright.config import Resolution
from tickwright.jobs import bar_tables, end_to_end, maintenance, repair, republish
from tickwright.operators import dashboard
from tickwright.operators.feed import Products
from tickwright.plans.catalog import all_queries
from tickwright.schemas import FEED_MESSAGE, STORED_TICK, SUBSCRIPTION
from tickwright.sources.log import TickLog, open_log
from tickwright.sources.sinks import BatchSink, fan_out, search_index_sink
from tickwright.sources.stores import (
    BarStores,
    bar_table,
    history_sink,
    read_bars,
    read_indexed_bars,
    serving_table,
)
from tickwright.streaming import dedupe, log_monitors, ordered, windows
from tickwright.streaming.ingest import FeedIngestJob
from tickwright.streaming.live_bars import BarJob
from tickwright.streaming.runtime import await_all, stop_all

CommandHandler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[CommandHandler, tuple[Option, ...]]] = {}

# Well above the allowed lateness of any standard resolution.
_SETTLING_TIME = timedelta(minutes=30)

VIEWS = {
    "candles": dashboard.candles_view,
    "snapshot": dashboard.snapshot_view,
    "ladder": dashboard.ladder_view,
}
LOG_MONITORS = {
    "dead-letters": log_monitors.DeadLettersJob,
    "latest-quotes": log_monitors.LatestQuotesJob,
    "reject-rates": log_monitors.RejectRatesJob,
}
TICK_MONITORS = {
    "unique-ticks": dedupe.UniqueTicksJob,
    "closed-bars": windows.ClosedBarsJob,
    "sliding-stats": windows.SlidingStatsJob,
    "silences": ordered.SilenceAlertsJob,
    "price-jumps": ordered.PriceJumpAlertsJob,
    "converted-prices": ordered.ConvertedPricesJob,
}


def _register_command(
    name: str, *command_options: Option
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = (handler, command_options)
        return handler

    return register


@_register_command("ingest", options.frames, options.log, options.state, options.every)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw exchange frames into a tick log keyed by product."""
    job = FeedIngestJob(
        spark, args.state, _load_products(spark, args), _open_tick_log(spark, args)
    )
    _run_until_stopped([job.start(_read_frames(spark, args), args.every)])


@_register_command(
    "stream-bars",
    options.log,
    options.state,
    options.stores,
    options.resolutions,
    options.gate,
    option("--follow", action="store_true", help="run live, from the newest offsets"),
    options.search,
)
def stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Keep the serving and history stores up to date from a tick log."""
    stores = _open_stores(spark, args)

    def build_search_and_history_sink(resolution: Resolution) -> BatchSink:
        index_name = args.index_prefix + resolution.label
        index_sink = search_index_sink(
            args.search_nodes, index_name, dict(args.search_option)
        )
        return fan_out(index_sink, history_sink(stores.history, resolution))

    sink_factory = build_search_and_history_sink if args.search_nodes else stores.sink
    job = BarJob(sink_factory, args.state, args.resolutions, rules_from_args(args))
    if args.follow:
        _run_until_stopped(job.follow(_open_tick_log(spark, args)))
    else:
        job.catch_up(_open_tick_log(spark, args).stream())


@_register_command(
    "end-to-end",
    options.frames,
    options.stores,
    options.as_of,
    options.resolutions,
    options.gate,
    options.output,
)
def run_end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Ingest new frames, update the bars and output the chart's candles."""
    frames = _read_frames(spark, args)
    products = _load_products(spark, args)
    rules = rules_from_args(args)
    candles = end_to_end.frames_to_candles(
        frames,
        products,
        args.stores,
        args.as_of,
        args.resolutions,
        rules,
        args.history_format,
    )
    _show_or_write(candles, args.output)


@_register_command(
    "monitor",
    option("kind", choices=LOG_MONITORS),
    options.log,
    options.state,
    options.every,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Quarantine bad records, track latest quotes or monitor reject rates on a tick log."""
    job = LOG_MONITORS[args.kind](spark, args.state)
    _run_until_stopped([job.start(_open_tick_log(spark, args).stream(), args.every)])


@_register_command(
    "watch",
    option("kind", choices=TICK_MONITORS),
    options.ticks,
    options.state,
    options.every,
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Run streaming analytics or alerts on a landing directory of raw ticks."""
    job = TICK_MONITORS[args.kind](spark, args.state)
    ticks = spark.readStream.schema(STORED_TICK).parquet(args.ticks)
    _run_until_stopped([job.start(ticks, args.every)])


@_register_command(
    "build-bars", options.ticks, options.target, options.resolutions, options.gate
)
def build_bars(spark: SparkSession, args: Namespace) -> None:
    """Write bar tables from stored raw ticks."""
    target = bar_table(spark, args.target)
    bar_tables.build_bar_tables(
        _read_ticks(spark, args), target, args.resolutions, rules_from_args(args)
    )


@_register_command(
    "backfill",
    option("first_day", type=date.fromisoformat),
    option("last_day", type=date.fromisoformat),
    options.ticks,
    options.stores,
    options.resolutions,
    options.gate,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of dates in the history store from stored raw ticks."""
    ticks = _read_ticks(spark, args)
    history = _open_stores(spark, args).history
    bar_tables.backfill_history(
        ticks,
        history,
        args.first_day,
        args.last_day,
        args.resolutions,
        rules_from_args(args),
    )


@_register_command("repair", options.ticks, options.stores, options.gate)
def repair_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge ticks rejected only for high latency into the serving store's one-minute bars."""
    stores = _open_stores(spark, args)
    originals = repair.originals_table(spark, f"{args.stores}/originals")
    repair.merge_delayed_ticks(
        _read_ticks(spark, args), stores, originals, rules_from_args(args)
    )


@_register_command("sync", options.stores)
def sync(spark: SparkSession, args: Namespace) -> None:
    """Upsert the last written version of every bar in history into the serving store."""
    stores = _open_stores(spark, args)
    maintenance.upsert_versions(stores.history.read(), stores.serving)


@_register_command(
    "compact", options.stores, option("--before", type=date.fromisoformat)
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact history to final versions and closed serving blocks to one row per bar."""
    stores = _open_stores(spark, args)
    maintenance.compact_history(stores.history, args.before)
    maintenance.compact_serving(
        stores.serving, datetime.now(timezone.utc) - _SETTLING_TIME
    )


@_register_command("restore", options.stores, options.target, options.as_of)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Build a new serving store from the history store as of a point in time."""
    versions = _open_stores(spark, args).history.read()
    maintenance.restore_serving(versions, serving_table(spark, args.target), args.as_of)


@_register_command(
    "republish",
    options.ticks,
    options.log,
    option(
        "--batch", required=True, help="a name for these ticks that is new to the log"
    ),
)
def republish_ticks(spark: SparkSession, args: Namespace) -> None:
    """Publish stored ticks to a log, preserving arrival order per product."""
    republish.republish_ticks(
        _read_ticks(spark, args), _open_tick_log(spark, args), args.batch
    )


@_register_command(
    "view",
    option("kind", choices=VIEWS),
    options.stores,
    options.search,
    options.as_of,
    option("--symbol"),
    option("--resolution"),
    options.output,
)
def view(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard view from the serving store or the search index."""
    if args.search_nodes:
        index = args.index_prefix + (args.resolution or "*")
        bars = read_indexed_bars(
            spark, args.search_nodes, index, dict(args.search_option)
        )
    else:
        bars = read_bars(_open_stores(spark, args).serving, args.resolution)
    if args.symbol is not None:
        bars = dashboard.filter_symbol(bars, args.symbol)
    _show_or_write(VIEWS[args.kind](bars, args.as_of), args.output)


@_register_command(
    "query",
    option("name", choices=all_queries(), metavar="NAME"),
    option("--data", required=True, help="the folder that holds the datasets"),
    options.output,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of datasets."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.output)


def _read_frames(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.readStream.format(args.frames_format)
        .schema(FEED_MESSAGE)
        .load(args.frames)
    )


def _load_products(spark: SparkSession, args: Namespace) -> Products:
    return args.products or spark.read.schema(SUBSCRIPTION).parquet(args.subscriptions)


def _open_tick_log(spark: SparkSession, args: Namespace) -> TickLog:
    return open_log(spark, args.log, dict(args.log_option))


def _open_stores(spark: SparkSession, args: Namespace) -> BarStores:
    return BarStores.under(spark, args.stores, args.history_format)


def _read_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(STORED_TICK).parquet(args.ticks)


def _run_until_stopped(queries: list[StreamingQuery]) -> None:
    """Await the queries, stopping them gracefully between batches on SIGINT or SIGTERM."""

    def stop(*_: object) -> None:
        threading.Thread(target=stop_all, args=(queries,)).start()

    previous_handlers = {
        sig: signal.signal(sig, stop) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        await_all(queries)
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_path)
