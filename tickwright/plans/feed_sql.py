"""DuckDB reference SQL for the queries in ``feed``."""

from tickwright.plans.sql_parts import TICK_FIELDS, parse_timestamp, with_json_body

_NUMERIC_FIELDS = (
    "price",
    "best_bid",
    "best_ask",
    "volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
)
_FRAMES = with_json_body("feed_messages", "payload")
_TICKERS = f"(SELECT * FROM {_FRAMES} WHERE (body ->> 'type') = 'ticker')"
_IS_COMPLETE = "coalesce(product_id <> '' AND event_time <> '' AND price <> 0, false)"


def _coerce_numeric_fields(field_names: tuple[str, ...]) -> str:
    cast_exprs = {
        name: f"try_cast(body ->> '{name}' AS DOUBLE)" for name in field_names
    }
    select_list = ", ".join(
        f"coalesce({expr}, 0) AS {name}" for name, expr in cast_exprs.items()
    )
    defaulted_count_expr = " + ".join(
        f"({expr} IS NULL)::INT" for expr in cast_exprs.values()
    )
    return f"{select_list}, {defaulted_count_expr} AS defaulted_count"


FEED_TICKS = f"""(
    SELECT * RENAME (best_bid AS bid, best_ask AS ask) FROM (
        SELECT message_id, received_at, body ->> 'product_id' AS product_id, {_coerce_numeric_fields(_NUMERIC_FIELDS)},
            body ->> 'time' AS event_time
        FROM {_TICKERS}
    )
)"""
IS_SUBSCRIBED = "product_id IN (SELECT product_id FROM subscribed_products)"

ROUTE_FEED_MESSAGES = f"""
SELECT message_id,
    CASE WHEN body IS NULL THEN 'malformed'
        WHEN (body ->> 'type') IN ('ticker', 'subscriptions', 'error') THEN body ->> 'type'
        ELSE 'ignored' END AS route,
    CASE WHEN route = 'error' THEN body ->> 'message' END AS error_message,
    CASE WHEN route = 'error' THEN body ->> 'reason' END AS error_reason
FROM {_FRAMES}
"""

SELECT_PRODUCTS = f"""
SELECT *
FROM (SELECT message_id, connection_id, body ->> 'product_id' AS product_id FROM {_TICKERS})
WHERE {IS_SUBSCRIBED}
"""

COERCE_NUMBERS = (
    f"SELECT message_id, {_coerce_numeric_fields(_NUMERIC_FIELDS[:3])} FROM {_TICKERS}"
)

FEED_TO_TICKS = f"SELECT message_id, {TICK_FIELDS} FROM {FEED_TICKS}"

DROP_INCOMPLETE = f"""
SELECT message_id, product_id, price, event_time FROM {FEED_TICKS} WHERE {_IS_COMPLETE}
"""

RESHAPE_FEED_TICKERS = f"""
SELECT * REPLACE ({parse_timestamp("event_time")} AS event_time) FROM (
    SELECT message_id, {TICK_FIELDS}, defaulted_count, {_IS_COMPLETE} AS is_complete
    FROM {FEED_TICKS}
)
"""

FEED_TO_TICK_LOG = f"""
SELECT product_id AS record_key, {TICK_FIELDS} FROM {FEED_TICKS}
WHERE {_IS_COMPLETE} AND {IS_SUBSCRIBED}
"""

FEED_CONNECTION_HEALTH = f"""
SELECT connection_id, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS message_count,
    count(*) FILTER (kind = 'ticker') AS ticker_count,
    count(*) FILTER (kind = 'error') AS error_count,
    count(*) FILTER (kind = 'subscriptions') > 0 AS is_confirmed,
    last(body ->> 'message' ORDER BY received_at, message_id) FILTER (kind = 'error') AS last_error,
    max(silence) / 1e6 AS longest_silence_seconds
FROM (
    SELECT *, body ->> 'type' AS kind,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
            PARTITION BY connection_id ORDER BY received_at, message_id
        ) AS silence
    FROM {_FRAMES}
)
GROUP BY connection_id
"""

FEED_SCHEMA_DRIFT = f"""
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS message_count, count(*) / (SELECT count(*) FROM {_TICKERS}) AS message_share,
    min(received_at) AS first_at, max(received_at) AS last_at,
    field_name IN {("type", "product_id", "time", *_NUMERIC_FIELDS)} AS is_known
FROM (
    SELECT received_at, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM {_TICKERS}
)
GROUP BY 1, 2
"""

SUBSCRIPTION_COVERAGE = f"""
SELECT product_id,
    CASE WHEN count(channel_name) = 0 THEN 'unsubscribed' WHEN count(message_id) = 0 THEN 'silent'
        WHEN bool_or({_IS_COMPLETE}) THEN 'flowing' ELSE 'incomplete' END AS status,
    count(message_id) AS ticker_count, count(*) FILTER ({_IS_COMPLETE}) AS complete_count,
    max(received_at) AS last_at
FROM {FEED_TICKS} FULL JOIN subscribed_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
"""
