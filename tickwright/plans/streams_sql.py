"""DuckDB reference SQL for the queries in ``streams``."""

from tickwright.plans.sql_parts import (
    IS_PAIR,
    RESOLUTIONS,
    TRADES,
    VALID_TICKS,
    deduplicate_trades,
    window_start_seconds,
)

_OFFSET = "abs(epoch_us(ingestion_time) - epoch_us(event_time))"
_ON_TIME_TRADES = f"(SELECT * FROM {TRADES} WHERE {_OFFSET} <= 30000000)"
_UNIQUE_TRADES = deduplicate_trades(_ON_TIME_TRADES)
_PRICE_AGGREGATES = (
    "avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price"
)
_DELIVERY = """(1 + (ingestion_time >= TIMESTAMPTZ '2025-12-31 23:57:30Z')::INT
    + (ingestion_time >= TIMESTAMPTZ '2026-01-01 00:02:30Z')::INT
    + (ingestion_time >= TIMESTAMPTZ '2026-01-01 00:07:30Z')::INT)"""

STREAM_BAR_REVISIONS = f"""
SELECT delivery, product_id, to_timestamp({window_start_seconds("event_time", 900)}) AS window_start,
    {_PRICE_AGGREGATES}, count(*) AS tick_count
FROM {_UNIQUE_TRADES} JOIN unnest([1, 2, 3, 4]) deliveries(delivery) ON {_DELIVERY} <= delivery
GROUP BY 1, 2, 3
HAVING max({_DELIVERY}) = delivery
"""

STREAM_LATE_TICKS = f"""
WITH delivered AS (
    SELECT *, {_DELIVERY} AS delivery,
        max(epoch_us(event_time) // 1000 * 1000) OVER (
            ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS frontier
    FROM {VALID_TICKS}
)
SELECT resolution, tick_id, delivery, event_time FROM delivered, {RESOLUTIONS}
WHERE frontier - epoch_us(event_time) >= lateness * 1000000
"""

STREAM_CLOSED_BARS = f"""
SELECT product_id, to_timestamp({window_start_seconds("event_time", 300)}) AS window_start, {_PRICE_AGGREGATES},
    count(*) AS tick_count
FROM {_UNIQUE_TRADES}
WHERE ({window_start_seconds("event_time", 300)} + 300 + 360) * 1000000
    <= (SELECT max(epoch_us(event_time)) FROM {_ON_TIME_TRADES})
GROUP BY 1, 2
"""

STREAM_SLIDING_STATS = f"""
SELECT product_id, to_timestamp({window_start_seconds("event_time", 60)} - 60 * back) AS window_start,
    count(*) AS tick_count, {_PRICE_AGGREGATES}, (max_price - min_price) / avg_price * 100 AS range_pct
FROM {_UNIQUE_TRADES}, range(5) steps(back)
GROUP BY 1, 2
"""

STREAM_SILENCE_ALERTS = f"""
SELECT product_id, event_time AS silent_since,
    lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT product_id, event_time FROM {_ON_TIME_TRADES})
QUALIFY epoch_us(coalesce(resumed_at, max(event_time) OVER ())) - epoch_us(event_time) > 300000000
"""

STREAM_CONVERTED_PRICES = f"""
WITH pairs AS (SELECT *, epoch_us(event_time) AS micros FROM {_ON_TIME_TRADES} WHERE {IS_PAIR})
SELECT own.tick_id, own.product_id, rates.event_time AS rate_time, rates.price AS rate,
    own.price * rates.price AS price_orv
FROM pairs own
LEFT JOIN pairs rates ON rates.product_id = split_part(own.product_id, '-', 2) || '-ORV'
    AND rates.micros BETWEEN own.micros - 60000000 AND own.micros
WHERE split_part(own.product_id, '-', 2) <> 'ORV'
QUALIFY 1 = row_number() OVER (
    PARTITION BY own.tick_id ORDER BY rates.micros DESC, rates.tick_id DESC
)
"""
