"""Tests for ingest and log monitor jobs, with post-write crashes and synthetic invalid input."""

from tests.builders import (
    StreamInput,
    at,
    crash_and_resume,
    message,
    record,
    tick,
    ticker,
)
from tests.compare import assert_same_rows, collect_column, collect_single_row
from tickwright.schemas import FEED_MESSAGE
from tickwright.sources.log import FileLog
from tickwright.streaming.ingest import FeedIngestJob
from tickwright.streaming.log_monitors import (
    DeadLettersJob,
    LatestQuotesJob,
    RejectRatesJob,
)


def test_ingest_publishes_tickers_exactly_once_and_records_notices(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "tickwright")
    feed = StreamInput(spark, tmp_path / "in", FEED_MESSAGE)
    log = FileLog(spark, f"{tmp_path}/log")
    job = FeedIngestJob(spark, str(tmp_path), ["AAA-ORV"], log)
    job.drain(feed.deliver(message('{"type": "subscriptions"}'), message(ticker())))
    error_payload = '{"type": "error", "message": "slow"}'
    payloads = [
        ticker(),
        ticker(price="0"),
        ticker(product_id="BBB-ORV"),
        error_payload,
        "{",
    ]
    notices_df = crash_and_resume(job, feed.deliver(*map(message, payloads)))
    assert collect_column(log.read(), "log_offset") == [1, 2]
    assert_same_rows(
        notices_df.select("message_id", "notice", "error_message"),
        [
            (0, "subscriptions", None),
            (3, "incomplete_ticker", None),
            (5, "error", "slow"),
        ],
    )
    assert "batch 1: 1 notices of kind error" in caplog.text


def test_two_ingest_jobs_can_share_a_log(spark, tmp_path):
    feed = StreamInput(spark, tmp_path / "in", FEED_MESSAGE)
    log = FileLog(spark, f"{tmp_path}/log")
    feed.deliver(message(ticker(product_id="A")), message(ticker(product_id="B")))
    for product in ("A", "B"):
        FeedIngestJob(spark, str(tmp_path / product), [product], log).drain(feed.stream)
    assert collect_column(log.read(), "record_key") == [b"A", b"B"]


def test_each_record_is_routed_to_exactly_one_table(spark, tmp_path, records):
    job = DeadLettersJob(spark, str(tmp_path))
    job.drain(records.deliver(record(tick()), record(tick(), record_value=b"\xff{")))
    crash_and_resume(job, records.deliver(record(tick(bid=101.0)), record(tick())))
    assert collect_column(job.valid_ticks.read(), "log_offset") == [0, 3]
    assert collect_column(job.result(), "reason", "log_offset") == [
        "malformed",
        "crossed_quote",
    ]
    quarantined_row = collect_single_row(job.quarantine.read().filter("log_offset = 1"))
    assert (quarantined_row["record_key"], quarantined_row["record_value"]) == (
        b"AAA-ORV",
        b"\xff{",
    )


def test_late_record_does_not_overwrite_newer_quote(spark, tmp_path, records):
    def make_records(*entries):
        return [
            record(tick(second, price, product_id=product))
            for product, second, price in entries
        ]

    job = LatestQuotesJob(spark, str(tmp_path))
    job.drain(
        records.deliver(*make_records(("A", 50, 1.0), ("B", 50, 2.0), ("C", 50, 3.0)))
    )
    second_batch = records.deliver(
        *make_records(("a", 49, 4.0), ("B", 50, 5.0), ("D", -90_000, 6.0))
    )
    assert collect_column(
        crash_and_resume(job, second_batch), "price", "product_id"
    ) == [1, 5, 3, 6]


def test_reject_counts_accumulate_across_batches_but_not_retries(
    spark, tmp_path, records
):
    job = RejectRatesJob(spark, str(tmp_path))
    valid = record(tick())
    invalid = record(tick(price=0.0))
    initial_rates_df = job.drain(records.deliver(invalid, valid, record(tick(600))))
    assert collect_column(initial_rates_df, "is_alert") == [False, False]
    rates_df = crash_and_resume(job, records.deliver(invalid, *[valid] * 7))
    assert_same_rows(rates_df, [(0, at(0), 10, 2, True), (0, at(600), 1, 0, False)])
