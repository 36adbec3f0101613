"""Queries that write, maintain and audit the bar stores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickwright.analytics import store_audits
from tickwright.config import ONE_MINUTE
from tickwright.functions.times import as_utc, format_label
from tickwright.jobs import bar_tables, maintenance, repair
from tickwright.plans import moments
from tickwright.plans.bars import bars as minute_bars
from tickwright.schemas import BAR_KEY, BAR_PARTITION_COLUMNS, BAR_MEASURES
from tickwright.session import scratch_dir
from tickwright.sources import stores
from tickwright.sources.datasets import read_dataset
from tickwright.sources.keyed_table import KeyedTable
from tickwright.sources.table import Table


def _create_scratch_stores(spark: SparkSession) -> stores.BarStores:
    return stores.BarStores.under(spark, scratch_dir(spark, "stores"))


def _copy_serving_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    serving = _create_scratch_stores(spark).serving
    serving.upsert(read_dataset(spark, data_dir, "serving_bars"))
    return serving


def _copy_history_table(spark: SparkSession, data_dir: str) -> Table:
    history = _create_scratch_stores(spark).history
    history.append(read_dataset(spark, data_dir, "bar_history"))
    return history


def ticks_to_bar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored raw ticks into bar tables at three resolutions."""
    target = stores.bar_table(spark, scratch_dir(spark, "bars"))
    bar_tables.build_bar_tables(read_dataset(spark, data_dir, "ticks"), target)
    return target.read()


def read_bars(
    spark: SparkSession, data_dir: str, resolution: str = ONE_MINUTE.label
) -> DataFrame:
    """Load the serving bars into a store and read the partition for one resolution."""
    return stores.read_bars(_copy_serving_table(spark, data_dir), resolution)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving store after upserting one-minute bars built from the stored ticks."""
    serving = _copy_serving_table(spark, data_dir)
    stores.upsert_bars(minute_bars(spark, data_dir), serving)
    return serving.read()


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-minute bars to both stores as one batch and return the contents of each."""
    bar_stores = _create_scratch_stores(spark)
    bar_stores.sink(ONE_MINUTE)(minute_bars(spark, data_dir), 0)
    serving_df = bar_stores.serving.read().selectExpr(
        "'serving' AS store", *BAR_KEY, *BAR_MEASURES
    )
    return serving_df.union(
        bar_stores.history.read().selectExpr("'history'", *BAR_KEY, *BAR_MEASURES)
    )


def upsert_serving_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving store after upserting all emitted bar versions."""
    serving = _copy_serving_table(spark, data_dir)
    maintenance.upsert_versions(read_dataset(spark, data_dir, "bar_history"), serving)
    return serving.read()


def append_bar_history(
    spark: SparkSession,
    data_dir: str,
    second_from: datetime = moments.SECOND_APPEND_FROM,
) -> DataFrame:
    """Append bar versions to a history store in two writes and return per-partition statistics."""
    history = _create_scratch_stores(spark).history
    versions = read_dataset(spark, data_dir, "bar_history")
    in_first_write = col("emitted_at") < as_utc(second_from)
    stores.append_bar_history(versions.filter(in_first_write), history)
    stores.append_bar_history(versions.filter(~in_first_write), history)
    per_product = (
        history.read()
        .groupBy(*BAR_PARTITION_COLUMNS, "product_id")
        .agg(
            count("*").alias("rows"),
            count_distinct("window_start_ts").alias("bars"),
            F.min("window_start_ts").alias("first"),
            F.max("window_start_ts").alias("last"),
        )
    )
    return per_product.groupBy(*BAR_PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("bars").alias("bar_count"),
        count("*").alias("product_count"),
        F.min("first").alias("first_window_ts"),
        F.max("last").alias("last_window_ts"),
    )


def backfill_bar_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = moments.BACKFILL_FIRST_DAY,
    last_day: date = moments.BACKFILL_LAST_DAY,
) -> DataFrame:
    """Return the history store after backfilling a date range from the raw ticks."""
    history = _copy_history_table(spark, data_dir)
    ticks = read_dataset(spark, data_dir, "ticks")
    bar_tables.backfill_history(ticks, history, first_day, last_day)
    return history.read().select(*BAR_KEY, *BAR_MEASURES)


def compact_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history store after compacting it to each bar's final version."""
    history = _copy_history_table(spark, data_dir)
    maintenance.compact_history(history)
    return history.read()


def restore_serving_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = moments.RESTORE_POINT
) -> DataFrame:
    """Restore a serving store from history to a point in time and flag the bars still open then."""
    serving = _create_scratch_stores(spark).serving
    maintenance.restore_serving(
        read_dataset(spark, data_dir, "bar_history"), serving, as_of
    )
    return serving.read().withColumn(
        "is_open", col("window_end_ts") > format_label(as_of)
    )


def merge_delayed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ticks rejected for high latency and return the one-minute serving bars that changed."""
    serving = _copy_serving_table(spark, data_dir)
    originals = repair.originals_table(spark, scratch_dir(spark, "originals"))
    bar_stores = stores.BarStores(serving, _create_scratch_stores(spark).history)
    repair.merge_delayed_ticks(
        read_dataset(spark, data_dir, "ticks"), bar_stores, originals
    )
    measures = ("avg_price", "min_price", "max_price", "tick_count")
    repaired = repair.repaired_bars(serving, originals)
    return repaired.select("product_id", "window_start_ts", "merge_action", *measures)


def reconcile_bar_stores(
    spark: SparkSession, data_dir: str, copied_at: datetime = moments.SERVING_COPIED_AT
) -> DataFrame:
    """Return the bars that differ between the serving and history stores."""
    serving = read_dataset(spark, data_dir, "serving_bars")
    history = read_dataset(spark, data_dir, "bar_history")
    return store_audits.reconcile_bar_stores(serving, history, copied_at)


def resolution_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5- and 15-minute bars that are inconsistent with their one-minute bars."""
    return store_audits.resolution_consistency(
        read_dataset(spark, data_dir, "bar_history")
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each product's one-minute bars, with the outage minutes in each gap."""
    return store_audits.bar_gaps(read_dataset(spark, data_dir, "serving_bars"))


def bar_settling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often bars were written and how long after window end they were still updated."""
    return store_audits.bar_settling_report(
        read_dataset(spark, data_dir, "bar_history")
    )
