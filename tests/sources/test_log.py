"""Tests for the file and Kafka tick logs. Kafka is tested up to the connector, without a broker."""

import pytest

from tests.builders import NOON, at, frame, record, tick, tick_frame
from tests.compare import assert_same_rows, collect_column, collect_rows
from tickwright.schemas import LOG_RECORD
from tickwright.sources import log
from tickwright.sources.replay import replay_at_cutoffs
from tickwright.streaming.runtime import await_all, start_query, build_update_writer


def records(spark, *offsets, **overrides):
    return frame(
        spark, LOG_RECORD, [record(tick(), log_offset=n, **overrides) for n in offsets]
    )


def read_new_values(stream, column_name, checkpoint) -> list:
    """Resume the stream from its checkpoint and collect one column of the new rows."""
    values = []
    writer = build_update_writer(
        stream, lambda batch, _: values.extend(collect_column(batch, column_name))
    )
    await_all([start_query(stream.sparkSession, writer, str(checkpoint))])
    return values


def test_republishing_a_batch_is_idempotent(spark, tmp_path):
    topic = log.FileLog(spark, str(tmp_path / "tick log"))
    assert read_new_values(topic.stream(), "log_offset", tmp_path / "reader") == []
    topic.publish(records(spark, 0, 1), 0)
    assert read_new_values(topic.stream(), "log_offset", tmp_path / "reader") == [0, 1]
    topic.publish(records(spark, 0, 1), 0)
    topic.publish(records(spark, 2), 1)
    assert read_new_values(topic.stream(), "log_offset", tmp_path / "reader") == [2]
    assert_same_rows(topic.read(), records(spark, 0, 1, 2))


def test_tail_skips_backlog_only_on_first_start(spark, tmp_path):
    topic = log.FileLog(spark, str(tmp_path / "log"))
    state_dir = str(tmp_path / "state")
    topic.publish(records(spark, 4, 5), 0)
    # Add a deliberately corrupt file so that any attempt to read the backlog fails.
    (tmp_path / "log" / "batch=0" / "part-damaged.parquet").write_bytes(b"not parquet")
    assert (
        read_new_values(topic.tail(state_dir), "log_offset", tmp_path / "reader") == []
    )
    topic.publish(records(spark, 9).union(records(spark, 0, log_partition=1)), 1)
    assert read_new_values(
        topic.tail(state_dir), "log_offset", tmp_path / "reader"
    ) == [0, 9]


def test_tail_of_new_log_reads_all_records(spark, tmp_path):
    topic = log.FileLog(spark, str(tmp_path / "log"))
    state_dir = str(tmp_path / "state")
    assert (
        read_new_values(topic.tail(state_dir), "log_offset", tmp_path / "reader") == []
    )
    topic.publish(records(spark, 0), "first")
    assert read_new_values(
        topic.tail(state_dir), "log_offset", tmp_path / "reader"
    ) == [0]


def test_tail_ignores_files_deleted_before_read(spark, tmp_path):
    topic = log.FileLog(spark, str(tmp_path / "log"))
    offsets = []
    tail = topic.tail(str(tmp_path / "state"))
    topic.publish(records(spark, 0), "lost")
    topic.publish(records(spark, 1), "kept")

    def delete_files_then_read(batch, _):
        for file in (tmp_path / "log" / "batch=lost").glob("part-*"):
            file.unlink()
        offsets.extend(collect_column(batch, "log_offset"))

    await_all(
        [
            start_query(
                spark,
                build_update_writer(tail, delete_files_then_read),
                str(tmp_path / "reader"),
            )
        ]
    )
    assert offsets == [1]


def test_publish_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name"):
        log.FileLog(spark, str(tmp_path)).publish(records(spark, 0), "0/../..")


def test_replay_assigns_tick_at_cutoff_to_next_batch(spark, tmp_path):
    ticks = tick_frame(spark, *(tick(second, delay=0) for second in (9, 10, 11, 40)))
    streams = replay_at_cutoffs(ticks, [at(10), at(20), at(30)])
    batches = [read_new_values(stream, "tick_id", tmp_path) for stream in streams]
    assert batches == [[0], [1, 2], [], [3]]


def test_open_log_resolves_uri_to_kafka_or_file_log(spark):
    assert log.open_log(spark, "kafka://a:1,b:2/ticks") == log.KafkaLog(
        spark, "a:1,b:2", "ticks"
    )
    assert log.open_log(spark, "hdfs:///log") == log.FileLog(spark, "hdfs:///log")
    with pytest.raises(ValueError, match="servers/topic"):
        log.open_log(spark, "kafka://a:1")


def test_only_tail_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    topic = log.open_log(spark, "kafka://a:1/ticks", {"maxOffsetsPerTrigger": "9"})
    tail_options = topic.reader_options(from_newest=True)
    full_options = topic.reader_options(from_newest=False)
    assert (tail_options["startingOffsets"], tail_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert (full_options["startingOffsets"], full_options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )
    assert tail_options["maxOffsetsPerTrigger"] == "9"
    assert topic.writer_options()["kafka.acks"] == "all"


def test_records_are_sent_in_offset_order_per_key(spark):
    shuffled = [
        record(tick(), log_offset=n, record_value=bytes([n])) for n in (2, 0, 3, 1)
    ]
    kafka_df = log.to_kafka_rows(frame(spark, LOG_RECORD, shuffled).repartition(4))
    assert collect_rows(kafka_df) == [(b"AAA-ORV", bytes([n])) for n in range(4)]


def test_hot_key_is_split_into_bounded_ordered_batches(spark, tiny_sizes):
    hot_key_df = records(spark, *range(99, -1, -1))
    null_key_df = records(spark, 500, 501, record_key=None)
    batches = [
        collect_column(batch, "log_offset")
        for batch in log.split_into_send_batches(hot_key_df.union(null_key_df))
    ]
    assert batches == [
        [*range(40), 500, 501],
        list(range(40, 80)),
        list(range(80, 100)),
    ]


def test_kafka_source_rows_are_converted_to_log_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = log.from_kafka_rows(
        spark.createDataFrame([(b"k", b"v", 1, 7, NOON)], schema)
    )
    assert records_df.schema == LOG_RECORD
    assert collect_rows(records_df) == [(1, 7, NOON, b"k", b"v")]
