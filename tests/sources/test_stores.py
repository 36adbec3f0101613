"""Tests for bar store layout and behaviour under repeated or partial writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.builders import NOON, at, bar, bar_frame
from tests.compare import assert_same_rows, collect_column
from tickwright.functions.times import DAY, HOUR
from tickwright.schemas import BAR
from tickwright.sources import stores
from tickwright.sources.sinks import ConnectorSink, fan_out, search_index_sink


def list_data_files(directory: Path) -> set[Path]:
    return {path.relative_to(directory) for path in directory.rglob("part-*")}


def test_unwritten_store_reads_as_empty(spark, tmp_path):
    serving_df = stores.serving_table(spark, str(tmp_path / "serving")).read()
    assert serving_df.schema == BAR
    assert serving_df.isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path, file_format):
    serving = stores.serving_table(spark, str(tmp_path), file_format)
    initial_df = bar_frame(
        spark, bar(NOON, 1.0), bar(NOON, 2.0, "5m"), bar(at(60), 3.0)
    )
    stores.upsert_bars(initial_df, serving)
    for _ in range(2):
        stores.upsert_bars(bar_frame(spark, bar(NOON, 4.0), bar(at(DAY), 5.0)), serving)
        assert collect_column(serving.read(), "avg_price") == [2, 3, 4, 5]
    assert serving.read().schema == BAR
    assert collect_column(stores.read_bars(serving, "5m"), "avg_price") == [2]


def test_upsert_preserves_files_from_earlier_hours(spark, tmp_path):
    serving = stores.serving_table(spark, str(tmp_path))
    stores.upsert_bars(bar_frame(spark, bar(at(-6 * HOUR))), serving)
    files_before = list_data_files(tmp_path)
    stores.upsert_bars(bar_frame(spark, bar(NOON)), serving)
    assert files_before < list_data_files(tmp_path)


def test_single_bar_upsert_writes_one_row_without_affecting_existing_readers(
    spark, tmp_path
):
    serving = stores.serving_table(spark, str(tmp_path))
    initial_bars = [bar(NOON, product_id=f"P{n}-ORV") for n in range(200)]
    stores.upsert_bars(bar_frame(spark, *initial_bars), serving)
    snapshot_df = serving.read()
    stores.upsert_bars(
        bar_frame(spark, bar(NOON, 7.0, product_id="P0-ORV")), serving, "1m"
    )
    assert serving.revisions.read().count() == 201
    assert collect_column(snapshot_df, "avg_price") == [100] * 200
    assert collect_column(serving.read(), "avg_price") == [7] + [100] * 199


def test_table_format_with_file_manifest_uses_root_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickwright.sources.table.PLAIN_FORMATS", {"parquet"})
    history = stores.history_table(spark, str(tmp_path), "orc")
    stores.append_bar_history(bar_frame(spark, bar(NOON), bar(at(DAY))), history, "1m")
    assert list(tmp_path.rglob("_SUCCESS")) == [tmp_path / "_SUCCESS"]
    first_day_partitions = history.partitions_of(bar_frame(spark, bar(NOON)))
    assert collect_column(history.read_partitions(first_day_partitions), "day") == [2]


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    history = stores.history_table(spark, str(tmp_path))
    history.append(bar_frame(spark, bar(NOON)))
    failing_df = history.read().withColumn(
        "avg_price", raise_error(lit("lost")).cast("double")
    )
    with pytest.raises(PySparkException):
        history.replace_partitions(failing_df)
    assert collect_column(history.read(), "avg_price") == [100]


def test_history_is_append_only_and_partitioned_by_resolution_and_date(spark, tmp_path):
    history = stores.history_table(spark, str(tmp_path))
    versions_df = bar_frame(spark, bar(NOON), bar(at(DAY)))
    stores.append_bar_history(versions_df, history)
    stores.append_bar_history(versions_df, history, "1m")
    written_files = list_data_files(tmp_path)
    stores.append_bar_history(versions_df.limit(0), history)
    assert list_data_files(tmp_path) == written_files
    partition_dirs = {path.parent.as_posix() for path in written_files}
    assert partition_dirs == {
        f"resolution=1m/year=2026/month=3/day={day}" for day in (2, 3)
    }
    assert_same_rows(history.read(), versions_df.union(versions_df))


def test_replace_partition_requires_full_partition_spec(spark, tmp_path):
    history = stores.history_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="named by all"):
        history.replace_partition(bar_frame(spark), resolution="1m")


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        stores.history_table(spark, str(tmp_path / "history[1]"))


def test_fan_out_passes_same_rows_to_each_sink_in_order(spark):
    calls = []

    def make_recording_sink(name):
        return lambda df, batch_id: calls.append((name, batch_id, df.collect()))

    batch_df = spark.range(3).selectExpr("reflect('java.lang.Math', 'random') AS drawn")
    fan_out(make_recording_sink("first"), make_recording_sink("second"))(batch_df, 7)
    assert calls == [("first", 7, calls[0][2]), ("second", 7, calls[0][2])]
    assert not batch_df.is_cached


def test_connector_sink_applies_options_and_writes_every_batch(spark, tmp_path):
    sink = ConnectorSink("csv", str(tmp_path), {"sep": "|"})
    for batch_id in range(2):
        sink(bar_frame(spark, bar(NOON)).select("resolution", "tick_count"), batch_id)
    assert collect_column(spark.read.text(str(tmp_path)), "value") == ["1m|1"] * 2


def test_search_index_is_keyed_by_doc_id():
    sink = search_index_sink("search.example", "bars_1m")
    assert (sink.target, sink.options["es.mapping.id"]) == ("bars_1m", "doc_id")
