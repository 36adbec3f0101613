"""Shared DuckDB SQL fragments, all independent of the session time zone."""

from __future__ import annotations

TICK_FIELDS = (
    "product_id, price, bid, ask, volume_24h, open_24h, high_24h, low_24h, event_time"
)
BAR_KEY = "resolution, product_id, window_start_ts"
BAR_MEASURES = "avg_price, min_price, max_price, tick_count, total_volume"
BAR_COLUMNS = f"""resolution, product_id, {BAR_MEASURES},
    window_start_ts, window_end_ts, year, month, day, doc_id"""
RESOLUTIONS = """(
    VALUES ('1m', 60, 60), ('5m', 300, 360), ('15m', 900, 660)
) resolutions(resolution, seconds, lateness)"""

SYMBOL = "upper(trim(product_id, ' '))"
IS_VALID = """product_id IS NOT NULL AND event_time IS NOT NULL
    AND price > 0 AND bid > 0 AND bid <= ask AND volume_24h >= 0"""
IS_PAIR = """regexp_full_match(product_id, '[^-]+-[^-]+')
    AND split_part(product_id, '-', 1) <> split_part(product_id, '-', 2)"""
SPREAD_PCT = "((ask - bid) / price * 100)"
BAR_START = "epoch(window_start_ts::TIMESTAMP)::BIGINT"


def epoch_seconds(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to whole epoch seconds."""
    return f"floor(epoch_us({timestamp_expr}) / 1e6)::BIGINT"


def window_start_seconds(timestamp_expr: str, window_seconds: int | str) -> str:
    """Build an expression for the start of a timestamp's tumbling window, in epoch seconds."""
    return f"(floor({epoch_seconds(timestamp_expr)} / {window_seconds})::BIGINT * {window_seconds})"


def label(epoch_expr: str) -> str:
    """Build an expression that formats epoch seconds as an ISO 8601 window label."""
    return f"strftime(make_timestamp(({epoch_expr}) * 1000000), '%Y-%m-%dT%H:%M:%S')"


def positive(*columns: str) -> str:
    """Build a predicate that requires all given columns to be finite and positive."""
    return " AND ".join(f"{column} > 0 AND isfinite({column})" for column in columns)


def filter_and_normalize(source: str, condition: str = IS_VALID) -> str:
    """Build a subquery that filters ``source`` by ``condition`` and normalises symbols."""
    return (
        f"(SELECT * REPLACE ({SYMBOL} AS product_id) FROM {source} WHERE {condition})"
    )


def deduplicate_trades(source: str, order: str = "ingestion_time, tick_id") -> str:
    """Build a subquery that deduplicates trades, keeping the first record by ``order``."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY product_id, event_time, price ORDER BY {order}) = 1
    )"""


LATENCY = f"({epoch_seconds('ingestion_time')} - {epoch_seconds('event_time')})"
PASSES_QUALITY_GATE = f"({SPREAD_PCT} < 10 AND {LATENCY} < 30)"
SCORE = f"""CASE WHEN {LATENCY} < 5 AND {SPREAD_PCT} < 1 THEN 100
    WHEN {LATENCY} < 10 AND {SPREAD_PCT} < 5 THEN 80
    WHEN {LATENCY} < 30 AND {SPREAD_PCT} < 10 THEN 50 ELSE 0 END"""


def aggregate_bars(source: str, condition: str = PASSES_QUALITY_GATE) -> str:
    """Build a subquery that aggregates matching ticks into bars at all three resolutions."""
    return f"""(
        SELECT resolution, product_id, avg(price) AS avg_price, min(price) AS min_price,
            max(price) AS max_price, count(*) AS tick_count, sum(volume_24h) AS total_volume,
            {label("start")} AS window_start_ts, {label("start + seconds")} AS window_end_ts,
            window_start_ts[1:4]::INT AS year, window_start_ts[6:7]::INT AS month,
            window_start_ts[9:10]::INT AS day, product_id || '_' || window_start_ts AS doc_id
        FROM (
            SELECT *, {window_start_seconds("event_time", "seconds")} AS start
            FROM {source}, {RESOLUTIONS} WHERE {condition}
        )
        GROUP BY resolution, seconds, product_id, start
    )"""


def with_json_body(source: str, text_expr: str) -> str:
    """Build a subquery that adds ``body``: ``text_expr`` if it is a JSON object, else null."""
    return f"""(
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
        FROM (SELECT *, {text_expr} AS text FROM {source})
    )"""


def parse_timestamp(text_expr: str) -> str:
    """Build an expression that parses an ISO 8601 timestamp, assuming UTC if it has no offset."""
    has_offset = rf"regexp_matches({text_expr}, '(Z|[+-]\d\d:\d\d)$')"
    return f"try_cast({text_expr} || CASE WHEN {has_offset} THEN '' ELSE 'Z' END AS TIMESTAMPTZ)"


def _json_number_field(name: str) -> str:
    is_number = f"json_type(body, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN try_cast(body ->> '{name}' AS DOUBLE) END AS {name}"


LOG_TICKS = f"""(
    SELECT log_partition, log_offset, appended_at AS ingestion_time, record_value,
        body IS NULL AS is_malformed,
        CASE WHEN json_type(body, '$.product_id') = 'VARCHAR' THEN body ->> 'product_id' END
            AS product_id,
        {", ".join(map(_json_number_field, TICK_FIELDS.split(", ")[1:-1]))},
        {parse_timestamp("(body ->> 'event_time')")} AS event_time
    FROM {with_json_body("tick_log", "try(decode(record_value))")}
)"""

VALID_TICKS = filter_and_normalize("ticks")
UNIQUE_TICKS = deduplicate_trades(VALID_TICKS)
TICK_BARS = aggregate_bars(UNIQUE_TICKS)

TICKS_WITH_KEYS = filter_and_normalize(
    "ticks", "product_id IS NOT NULL AND event_time IS NOT NULL"
)
TRADES = f"(SELECT * FROM {TICKS_WITH_KEYS} WHERE {positive('price')})"
DISTINCT_TRADES = deduplicate_trades(TRADES, "tick_id")

FINAL_VERSIONS = f"""(
    SELECT * FROM bar_history
    QUALIFY row_number() OVER (PARTITION BY {BAR_KEY} ORDER BY tick_count DESC, batch_id DESC) = 1
)"""


def latest_bar_versions(condition: str = "true") -> str:
    """Build a subquery that filters bar history, then keeps each bar's latest version by batch."""
    return f"""(
        SELECT * FROM bar_history WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {BAR_KEY} ORDER BY batch_id DESC) = 1
    )"""


def minute_prices(source: str) -> str:
    """Build a subquery for finite, positive one-minute prices, with ``start`` in epoch seconds."""
    return f"""(
        SELECT product_id, window_start_ts, {BAR_START} AS start, avg_price AS price, tick_count
        FROM {source} WHERE resolution = '1m' AND {positive("avg_price")}
    )"""


def minute_returns(source: str) -> str:
    """Build a subquery for log returns between consecutive minutes."""
    return f"""(
        SELECT now.product_id, now.start, ln(now.price / prior.price) AS log_return
        FROM {minute_prices(source)} now JOIN {minute_prices(source)} prior
            ON now.product_id = prior.product_id AND now.start = prior.start + 60
    )"""
