"""Test parsing feed messages into ticks. All messages, including malformed ones, are synthetic."""

import math

import pytest

from tests.builders import frame, message, ticker
from tests.compare import collect_column, collect_single_row
from tickwright.operators import feed
from tickwright.schemas import FEED_MESSAGE, SUBSCRIPTION


def route_payloads(spark, *payloads):
    return feed.route_feed_messages(frame(spark, FEED_MESSAGE, map(message, payloads)))


def ticks(spark, *payloads):
    return feed.feed_to_ticks(feed.tickers(route_payloads(spark, *payloads)))


def test_routing_requires_exact_top_level_type(spark):
    routes = {
        ticker(): "ticker",
        '{"type": "subscriptions", "channels": []}': "subscriptions",
        ' {"type": "\\u0065rror"} ': "error",
        '{"type": "heartbeat"}': "ignored",
        '{"type": "Ticker"}': "ignored",
        '{"Type": "ticker"}': "ignored",
        '{"type": null}': "ignored",
        '{"inner": {"type": "ticker"}}': "ignored",
        "{}": "ignored",
    }
    assert collect_column(
        route_payloads(spark, *routes), "route", "message_id"
    ) == list(routes.values())


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    payloads = [
        None,
        "",
        "null",
        "7",
        f"[{ticker()}]",
        "{'type': 'ticker'}",
        ticker()[:-1],
    ]
    payloads += [
        ticker() + suffix for suffix in (" x", "}", "]", ",{}", ticker(), ', "more": 1')
    ]
    assert collect_column(route_payloads(spark, *payloads), "route", "message_id") == [
        "malformed"
    ] * len(payloads)


def test_error_details_are_set_only_for_error_messages(spark):
    details = '"message": "too \\"slow\\"", "reason": null'
    messages = route_payloads(
        spark,
        *(
            f'{{"type": "{message_type}", {details}}}'
            for message_type in ("error", "status")
        ),
    )
    assert collect_column(messages, "error_message", "message_id") == [
        'too "slow"',
        None,
    ]
    assert collect_column(messages, "error_reason") == [None, None]


def test_ticker_is_mapped_to_tick_schema(spark):
    tick = collect_single_row(
        ticks(spark, ticker(price=" 1.015e2 ", best_bid=99, best_ask=math.inf))
    )
    assert (tick["price"], tick["bid"], tick["ask"]) == (101.5, 99.0, math.inf)
    assert tick["event_time"] == "2026-03-02T12:00:00.000001Z"
    assert tick["defaulted_count"] == 0


def test_unparseable_numbers_default_to_zero_and_are_counted(spark):
    payload = ticker(
        price="0", best_bid=..., best_ask=None, volume_24h="1,5", low_24h={"amount": 1}
    )
    tick = collect_single_row(ticks(spark, payload))
    assert [
        tick[name] for name in ("price", "bid", "ask", "volume_24h", "low_24h")
    ] == [0] * 5
    assert tick["defaulted_count"] == 4


@pytest.mark.parametrize(
    ("changes", "is_kept"),
    [
        ({"price": "abc"}, False),
        ({"price": "-0"}, False),
        ({"product_id": ""}, False),
        ({"product_id": ...}, False),
        ({"time": ""}, False),
        ({"time": None}, False),
        ({"price": "-1"}, True),
        ({"price": "NaN"}, True),
        ({"best_bid": ...}, True),
        ({"product_id": " "}, True),
        ({"time": "soon"}, True),
    ],
)
def test_drop_incomplete_requires_only_product_time_and_nonzero_price(
    spark, changes, is_kept
):
    assert feed.drop_incomplete(ticks(spark, ticker(**changes))).count() == is_kept


def test_select_products_matches_exactly_with_list_or_dataframe(spark):
    ticks_df = ticks(
        spark,
        *(ticker(product_id=name) for name in ("AAA-ORV", "aaa-orv", "B-C", None)),
    )
    subscriptions_df = frame(spark, SUBSCRIPTION, [{"product_id": "AAA-ORV"}] * 2)
    for products in (["AAA-ORV"], subscriptions_df):
        assert collect_column(
            feed.select_products(ticks_df, products), "message_id"
        ) == [0]
    assert feed.select_products(ticks_df, []).isEmpty()
