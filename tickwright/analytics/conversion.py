"""Currency conversion over the trading pair graph: rates, cheapest routes and cross-rate gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from tickwright.analytics.selection import (
    TRADE_SERIES,
    minute_prices,
    filter_valid_quotes,
)
from tickwright.config import CASH_ASSET
from tickwright.functions.numbers import percent_change
from tickwright.functions.symbols import base_asset, is_pair, quote_asset
from tickwright.functions.times import minute_to_label, seconds_between
from tickwright.scaling.asof import asof_join
from tickwright.scaling.groups import first_by, last_by, lookup
from tickwright.scaling.paths import find_shortest_paths, add_reverse_edges
from tickwright.session import cut_lineage

MAX_RATE_AGE_SECONDS = 60


def _with_asset_edges(pairs: DataFrame) -> DataFrame:
    """Represent each pair as an edge from its quote (``source``) to its base (``target``)."""
    return pairs.filter(is_pair()).withColumns(
        {"source": quote_asset(), "target": base_asset()}
    )


def _routes_to_cash(pairs: DataFrame, cash_asset: str) -> DataFrame:
    """Return each asset as a ``node`` with its shortest path to cash, or nulls if unreachable."""
    edges = cut_lineage(add_reverse_edges(pairs))
    assets = edges.selectExpr("source AS node").distinct()
    routes = find_shortest_paths(
        edges, origins=assets.filter(col("node") == cash_asset)
    )
    return assets.join(routes, "node", "left")


def conversion_rates(bars: DataFrame, cash_asset: str = CASH_ASSET) -> DataFrame:
    """Compute each asset's ``cash_value`` at the latest prices, via the path with the fewest hops.

    Ties between paths are broken at each hop by the lowest asset symbol. If two products connect
    the same assets, the one with the lower ``product_id`` is used.
    """
    latest_price = max_by("price", "minute").alias("factor")
    latest_prices = minute_prices(bars).groupBy("product_id").agg(latest_price)
    edges = _with_asset_edges(latest_prices).selectExpr(
        "*", "array_sort(array(source, target)) AS assets", "1D AS step_cost"
    )
    return _routes_to_cash(
        first_by(edges, ["assets"], ["product_id"]), cash_asset
    ).selectExpr(
        "node AS asset", "int(cost) AS hops", "via AS via_asset", "value AS cash_value"
    )


def cheapest_conversion_routes(
    ticks: DataFrame, cash_asset: str = CASH_ASSET
) -> DataFrame:
    """Find each asset's minimum spread cost of converting to cash, and the route's first hop.

    Each edge costs half the log spread of the pair's latest quote, in either direction.
    """
    unlocked_quotes = (
        filter_valid_quotes(ticks)
        .filter("bid < ask")
        .select("product_id", *TRADE_SERIES.order, "bid", "ask")
    )
    latest_quotes = _with_asset_edges(
        last_by(unlocked_quotes, ["product_id"], TRADE_SERIES.order)
    )
    edges = latest_quotes.selectExpr(
        "source", "target", "ln(ask / bid) / 2 AS step_cost", "1D AS factor"
    )
    return _routes_to_cash(edges, cash_asset).selectExpr(
        "node AS asset", "cost AS route_cost", "via AS next_asset"
    )


def _find_triangles(products: DataFrame) -> DataFrame:
    """For each pair A-C (``product_id``), find every ``via_asset`` B where A-B and B-C exist.

    A cash asset appears in most pairs, so a self-join on the shared asset would be quadratic.
    Instead, each pair is joined to the neighbours of its lower-degree endpoint.
    """
    pairs = cut_lineage(
        products.select(base_asset().alias("base"), quote_asset().alias("quote"))
    )
    out_degrees = pairs.groupBy("base").agg(count("*").alias("ways_out"))
    in_degrees = pairs.groupBy("quote").agg(count("*").alias("ways_in"))
    pairs_with_degrees = pairs.join(out_degrees, "base").join(in_degrees, "quote")
    first_legs = pairs.withColumnRenamed("quote", "via_asset")
    second_legs = pairs.withColumnRenamed("base", "via_asset")
    from_base = (
        pairs_with_degrees.filter("ways_out <= ways_in")
        .join(first_legs, "base")
        .join(second_legs, ["via_asset", "quote"])
    )
    from_quote = (
        pairs_with_degrees.filter("ways_out > ways_in")
        .join(second_legs, "quote")
        .join(first_legs, ["base", "via_asset"])
    )
    return from_base.unionByName(from_quote).selectExpr(
        "base || '-' || quote AS product_id",
        "via_asset",
        "base || '-' || via_asset AS first_leg",
        "via_asset || '-' || quote AS second_leg",
    )


def cross_rate_gaps(bars: DataFrame, limit_pct: float = 0.1) -> DataFrame:
    """Find minutes where A-C deviates from its cross rate, A-B times B-C, by over ``limit_pct``.

    Triangles are computed once from the distinct products, then joined to prices by key.
    """
    prices = minute_prices(bars)
    triangles = _find_triangles(
        prices.select("product_id").distinct().filter(is_pair())
    )

    def select_leg_prices(leg: str) -> DataFrame:
        return prices.selectExpr(
            f"product_id AS {leg}_leg", "minute", f"price AS {leg}_price"
        )

    return (
        lookup(prices, triangles, ["product_id"])
        .join(select_leg_prices("first"), ["first_leg", "minute"])
        .join(select_leg_prices("second"), ["second_leg", "minute"])
        .select(
            "product_id",
            "via_asset",
            minute_to_label("minute").alias("window_start_ts"),
            col("price").alias("direct_price"),
            expr("first_price * second_price AS implied_price"),
        )
        .withColumn("gap_pct", percent_change("direct_price", "implied_price"))
        .filter(F.abs("gap_pct") > limit_pct)
    )


def convert_prices(
    pair_trades: DataFrame,
    cash_asset: str = CASH_ASSET,
    max_age_seconds: int = MAX_RATE_AGE_SECONDS,
) -> DataFrame:
    """Return trades not quoted in cash, with ``cash_price``, ``rate`` and ``rate_time`` added.

    The rate is the price of the quote asset's latest trade against cash, as of the trade's event
    time. All three columns are null if there is no rate within ``max_age_seconds``.
    """
    is_cash_quoted = quote_asset() == cash_asset
    keyed = pair_trades.withColumn(
        "asset", when(is_cash_quoted, base_asset()).otherwise(quote_asset())
    )
    rates = keyed.filter(is_cash_quoted).withColumn(
        "latest", struct(*TRADE_SERIES.order, "price")
    )
    non_cash_trades = keyed.filter(~is_cash_quoted)
    rate_age = seconds_between("latest.event_time", "event_time")
    fresh_rate = when(rate_age <= max_age_seconds, col("latest"))
    return asof_join(
        non_cash_trades, rates, ["asset"], "event_time", "latest", like=keyed
    ).select(
        *pair_trades.columns,
        fresh_rate["event_time"].alias("rate_time"),
        fresh_rate["price"].alias("rate"),
        (col("price") * fresh_rate["price"]).alias("cash_price"),
    )
