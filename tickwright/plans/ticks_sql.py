"""DuckDB reference SQL for the queries in ``ticks``."""

from tickwright.plans.sql_parts import (
    DISTINCT_TRADES,
    LATENCY,
    PASSES_QUALITY_GATE,
    SCORE,
    SPREAD_PCT,
    SYMBOL,
    UNIQUE_TICKS,
    VALID_TICKS,
    window_start_seconds,
)

REQUIRE_FIELDS = """
SELECT * FROM ticks
WHERE product_id IS NOT NULL AND price IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
    AND event_time IS NOT NULL
"""

REQUIRE_VALID_RANGES = """
SELECT * FROM ticks WHERE price > 0 AND bid > 0 AND ask > 0 AND volume_24h >= 0
"""

DROP_CROSSED_QUOTES = "SELECT * FROM ticks WHERE bid <= ask"

NORMALIZE_SYMBOL = f"SELECT tick_id, {SYMBOL} AS product_id FROM ticks"

CLEAN_TICKS = f"SELECT * FROM {VALID_TICKS}"

DEDUPE_TICKS = f"""
SELECT tick_id, product_id, price, bid, ask, volume_24h, event_time, ingestion_time,
    count(*) OVER trade AS copy_count
FROM {VALID_TICKS}
WINDOW trade AS (PARTITION BY product_id, event_time, price)
QUALIFY row_number() OVER (trade ORDER BY ingestion_time, tick_id) = 1
"""

WITH_SPREAD = "SELECT tick_id, ask - bid AS spread FROM ticks"

WITH_SPREAD_PCT = (
    "SELECT tick_id, (ask - bid) / nullif(price, 0) * 100 AS spread_pct FROM ticks"
)

WITH_MID_PRICE = "SELECT tick_id, (bid + ask) / 2 AS mid_price FROM ticks"

WITH_LATENCY = f"SELECT tick_id, {LATENCY} AS latency_seconds FROM ticks"

WITH_QUALITY_SCORE = f"SELECT tick_id, {SCORE} AS quality_score FROM {VALID_TICKS}"

FLAG_SUSPICIOUS_SPREAD = f"""
SELECT tick_id, {SPREAD_PCT} > 10 AS is_suspicious_spread FROM {VALID_TICKS}
"""

SCORE_TICKS = f"""
SELECT tick_id, product_id, ask - bid AS spread, {SPREAD_PCT} AS spread_pct,
    (bid + ask) / 2 AS mid_price, {LATENCY} AS latency_seconds, {SCORE} AS quality_score,
    spread_pct > 10 AS is_suspicious_spread, {PASSES_QUALITY_GATE} AS passes_gate
FROM {VALID_TICKS}
"""

QUALITY_GATE = f"""
SELECT tick_id, product_id, event_time, price, {SCORE} AS quality_score
FROM {VALID_TICKS} WHERE {PASSES_QUALITY_GATE}
"""

TICK_FUNNEL = f"""
WITH checked AS (
    SELECT * REPLACE ({SYMBOL} AS product_id),
        CASE WHEN product_id IS NULL OR price IS NULL OR bid IS NULL OR ask IS NULL
                OR event_time IS NULL THEN 'missing'
            WHEN price <= 0 OR bid <= 0 OR ask <= 0 OR volume_24h IS NULL OR volume_24h < 0
                THEN 'range'
            WHEN bid > ask THEN 'crossed' END AS defect
    FROM ticks
), staged AS (
    SELECT product_id,
        CASE WHEN defect IS NOT NULL THEN defect
            WHEN 1 < row_number() OVER (
                PARTITION BY product_id, event_time, price, defect ORDER BY ingestion_time, tick_id
            ) THEN 'duplicate'
            WHEN {LATENCY} >= 30 THEN 'slow' WHEN {SPREAD_PCT} >= 10 THEN 'wide'
            ELSE 'accepted' END AS stage
    FROM checked
)
SELECT product_id, count(*) AS raw_count,
    count(*) FILTER (stage = 'missing') AS missing_count,
    count(*) FILTER (stage = 'range') AS range_count,
    count(*) FILTER (stage = 'crossed') AS crossed_count,
    count(*) FILTER (stage = 'duplicate') AS duplicate_count,
    count(*) FILTER (stage = 'slow') AS slow_count,
    count(*) FILTER (stage = 'wide') AS wide_count,
    count(*) FILTER (stage = 'accepted') AS accepted_count
FROM staged GROUP BY product_id
"""

HOURLY_QUALITY_REPORT = f"""
SELECT product_id, to_timestamp({window_start_seconds("event_time", 3600)}) AS hour_start,
    count(*) AS tick_count,
    count(*) FILTER (score = 100) AS score_100_count,
    count(*) FILTER (score = 80) AS score_80_count,
    count(*) FILTER (score = 50) AS score_50_count, count(*) FILTER (score = 0) AS score_0_count,
    count(*) FILTER ({SPREAD_PCT} > 10) AS suspicious_count, avg(latency) AS mean_latency,
    list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_latency
FROM (SELECT *, {SCORE} AS score, {LATENCY} AS latency FROM {VALID_TICKS})
GROUP BY 1, 2
"""

CONFLICTING_DUPLICATES = f"""
SELECT first(tick_id ORDER BY ingestion_time, tick_id) AS first_tick_id, product_id, event_time,
    price, count(*) AS copy_count, count(DISTINCT (bid, ask, volume_24h)) AS variant_count,
    count(*) FILTER (passes) AS passing_count,
    bool_or(passes) AND NOT first(passes ORDER BY ingestion_time, tick_id) AS good_copy_lost
FROM (SELECT *, {PASSES_QUALITY_GATE} AS passes FROM {VALID_TICKS})
GROUP BY product_id, event_time, price
HAVING variant_count > 1
"""

GATE_THRESHOLD_SWEEP = f"""
SELECT product_id, latency_limit, spread_limit, count(*) FILTER (passes) AS passed_count,
    passed_count / count(*) AS passed_share,
    count(DISTINCT {window_start_seconds("event_time", 60)}) FILTER (passes) AS bar_count
FROM (
    SELECT *, {SPREAD_PCT} < spread_limit AND {LATENCY} < latency_limit AS passes
    FROM {UNIQUE_TICKS}, unnest([5, 10, 30, 60]) l(latency_limit),
        unnest([1, 5, 10]) s(spread_limit)
)
GROUP BY 1, 2, 3
"""

LATE_TICK_AUDIT = """
SELECT tick_id,
    max(event_time) OVER (
        ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS frontier,
    (epoch_us(frontier) - epoch_us(event_time)) / 1e6 AS behind_seconds,
    behind_seconds > 360 AS beyond_6m, behind_seconds > 660 AS beyond_11m
FROM ticks WHERE event_time IS NOT NULL
QUALIFY behind_seconds > 60
"""

PRICE_SPIKE_TICKS = f"""
SELECT tick_id, product_id, event_time, price,
    median(price) OVER (series ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING) AS median_price,
    (price / median_price - 1) * 100 AS deviation_pct
FROM {DISTINCT_TRADES}
WINDOW series AS (PARTITION BY product_id ORDER BY event_time, tick_id)
QUALIFY epoch_us(event_time) - lag(epoch_us(event_time), 11) OVER series <= 900000000
    AND abs(deviation_pct) > 3
"""
