"""From the frames an exchange sends to typed ticks. Every step also works on a stream."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, isnull, lit, when

from tickwright.functions.json_text import parse_object
from tickwright.functions.numbers import parse_decimal
from tickwright.schemas import STRING, TICK_NUMERIC_FIELDS, build_schema

# The name of each field in a ticker frame, and its name in a tick.
TICKER_FIELDS = {
    "product_id": "product_id",
    "price": "price",
    "best_bid": "bid",
    "best_ask": "ask",
    "volume_24h": "volume_24h",
    "open_24h": "open_24h",
    "high_24h": "high_24h",
    "low_24h": "low_24h",
    "time": "event_time",
}
# Frame types that have a route of their own. All others are ignored.
ROUTED_TYPES = ("ticker", "subscriptions", "error")

_FRAME_SCHEMA = build_schema(
    **dict.fromkeys(("type", "message", "reason", *TICKER_FIELDS), STRING)
)

# Read into a text field, a bare non-finite JSON number comes out wrapped in quotes.
_BARE_NON_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')

Products = DataFrame | Collection[str]


def route_feed_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` by its route, the details of an error and the ticker fields as text.

    The route is ``ticker``, ``subscriptions`` or ``error`` for exactly that type, ``ignored``
    for any other JSON object and ``malformed`` for everything else. No message is dropped.
    """
    others = [name for name in messages.columns if name != "payload"]
    frame, kind = col("frame"), col("frame.type")
    route = (
        when(frame.isNull(), "malformed")
        .when(kind.isin(*ROUTED_TYPES), kind)
        .otherwise("ignored")
    )
    return messages.select(
        *others, parse_object(col("payload"), _FRAME_SCHEMA).alias("frame")
    ).select(
        *others,
        route.alias("route"),
        when(kind == "error", frame["message"]).alias("error_message"),
        when(kind == "error", frame["reason"]).alias("error_reason"),
        *(f"frame.{name}" for name in TICKER_FIELDS),
    )


def tickers(routed: DataFrame) -> DataFrame:
    """The routed messages that carry a trade."""
    return routed.filter(col("route") == "ticker").drop(
        "route", "error_message", "error_reason"
    )


def select_products(feed: DataFrame, products: Products) -> DataFrame:
    """Keep the subscribed products, given as symbols or as a table with a ``product_id``."""
    if isinstance(products, DataFrame):
        return feed.join(products.select("product_id"), "product_id", "left_semi")
    return feed.filter(col("product_id").isin(list(products)))


def _parse_feed_number(name: str) -> Column:
    text = col(name).cast("string")
    unwrapped = btrim(text, lit('"')).try_cast("double")
    return when(text.isin(*_BARE_NON_FINITE), unwrapped).otherwise(parse_decimal(text))


def coerce_numbers(
    frame: DataFrame, columns: Sequence[str], default: float = 0.0
) -> DataFrame:
    """Turn text columns into doubles, with ``default`` for what is missing or unreadable.

    ``defaulted_count`` tells how many of a row's columns fell back, since afterwards a default
    looks like a real number.
    """
    unreadable = sum(isnull(name).cast("int") for name in columns)
    return frame.withColumns(
        {name: _parse_feed_number(name) for name in columns}
    ).withColumns(
        {name: coalesce(name, lit(default)) for name in columns}
        | {"defaulted_count": unreadable}
    )


def feed_to_ticks(feed: DataFrame) -> DataFrame:
    """Give ticker fields their tick names and types. ``event_time`` stays the text as sent."""
    return coerce_numbers(feed.withColumnsRenamed(TICKER_FIELDS), TICK_NUMERIC_FIELDS)


def is_complete() -> Column:
    """Whether a tick has a product, a time and a price other than zero. Never null.

    This is only the bar for publishing: blank symbols, unreadable times and negative prices
    pass, and are left to the validation downstream.
    """
    has_product = col("product_id") != ""
    has_time = col("event_time").cast("string") != ""
    return coalesce(has_product & has_time & (col("price") != 0), lit(False))


def drop_incomplete(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that are complete enough to publish."""
    return ticks.filter(is_complete())
