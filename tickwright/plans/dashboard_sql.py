"""DuckDB reference SQL for the queries in ``dashboard``."""

from tickwright.plans.sql_parts import BAR_COLUMNS, BAR_KEY, BAR_START

_CHART_PARTITION = "PARTITION BY product_id, resolution"
_IS_DRAWABLE = "max_price <> 0 AND min_price <> 0 AND NOT isnan(max_price) AND NOT isnan(min_price)"
_PRICE_RANGE_COLUMNS = """max_price - min_price AS price_range,
    round((max_price - min_price) / nullif(avg_price, 0) * 100, 3) AS price_range_pct"""
_ACTIVITY = f"""
    round(100 * tick_count / max(coalesce(nullif(tick_count, 0), 1)) OVER ({_CHART_PARTITION}))::BIGINT
        AS activity_pct"""
_SIDE = "CASE WHEN recency <= 5 THEN 'ask' ELSE 'bid' END AS side"
_SHOWN_PRICE = "CASE WHEN recency <= 5 THEN max_price ELSE min_price END AS shown_price"
_SPREAD = """
    first_value(max_price) OVER ladder - coalesce(
        nullif(nth_value(min_price, 6) OVER ladder, 0), first_value(min_price) OVER ladder
    ) AS ladder_spread"""
_LADDER_WINDOW = f"""
    ladder AS ({_CHART_PARTITION} ORDER BY recency ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
_IN_LOOKBACK = f"""
    {BAR_START} * 1000000 BETWEEN epoch_us(requested_at) - 7200000000 AND epoch_us(requested_at)"""


def _rank_by_recency(source: str) -> str:
    measures = ("avg_price", "min_price", "max_price", "total_volume")
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in measures
    )
    return f"""(
        SELECT * REPLACE ({finite_exprs}),
            row_number() OVER ({_CHART_PARTITION} ORDER BY window_start_ts DESC)::INT AS recency
        FROM {source}
    )"""


def _candles(source: str) -> str:
    return f"""
        SELECT product_id, resolution, {BAR_START} AS candle_time, avg_price AS open_price,
            max_price AS high_price, min_price AS low_price, avg_price AS close_price
        FROM {source} WHERE {_IS_DRAWABLE}
    """


def _first_page(source: str) -> str:
    return f"""
        SELECT {BAR_COLUMNS} FROM {source}
        QUALIFY row_number() OVER ({_CHART_PARTITION} ORDER BY window_start_ts) <= 200
    """


def _newest(source: str) -> str:
    return f"""
        SELECT product_id, resolution, window_start_ts, avg_price AS price, max_price AS high_price,
            min_price AS low_price, total_volume, tick_count, {_PRICE_RANGE_COLUMNS},
            (avg_price < lead(avg_price) OVER ({_CHART_PARTITION} ORDER BY recency)) IS NOT TRUE AS price_up
        FROM {_rank_by_recency(source)} QUALIFY recency = 1
    """


FILTER_SYMBOL = f"""
SELECT {BAR_COLUMNS} FROM serving_bars WHERE product_id = (
    SELECT symbol FROM chart_requests WHERE symbol IS NOT NULL
    GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
)
"""

LOOKBACK = f"""
SELECT {BAR_COLUMNS} FROM serving_bars
WHERE window_start_ts::TIMESTAMP BETWEEN '2025-12-31 22:15:00' AND '2026-01-01 00:15:00'
"""

BAR_SERIES = _first_page("serving_bars")

RECENT_BARS = f"""
SELECT {BAR_COLUMNS}, row_number() OVER ({_CHART_PARTITION} ORDER BY window_start_ts DESC)::INT AS recency
FROM serving_bars QUALIFY recency <= 10
"""

TO_CANDLES = _candles("serving_bars")

WITH_BAR_RANGE = (
    f"SELECT {BAR_KEY}, {_PRICE_RANGE_COLUMNS} FROM {_rank_by_recency('serving_bars')}"
)

LATEST_BAR_STATS = _newest("serving_bars")

PRICE_DIRECTION = f"""
SELECT {BAR_KEY}, avg_price AS price,
    lag(avg_price) OVER ({_CHART_PARTITION} ORDER BY window_start_ts) AS previous_price,
    (price < previous_price) IS NOT TRUE AS price_up
FROM serving_bars
"""

RELATIVE_ACTIVITY = f"""
SELECT {BAR_KEY}, {_ACTIVITY} FROM {_rank_by_recency("serving_bars")} WHERE recency <= 10
"""

PRICE_LADDER = f"""
SELECT {BAR_KEY}, {_SIDE}, {_SHOWN_PRICE} FROM {_rank_by_recency("serving_bars")} WHERE recency <= 10
"""

LADDER_SPREAD = f"""
SELECT product_id, resolution, {_SPREAD} FROM {_rank_by_recency("serving_bars")}
WINDOW {_LADDER_WINDOW} QUALIFY recency = 1
"""

DASHBOARD_CANDLES = _candles(f"({_first_page(f'({LOOKBACK})')})")

DASHBOARD_SNAPSHOT = _newest(f"({LOOKBACK})")

DASHBOARD_LADDER = f"""
SELECT product_id, resolution, recency AS ladder_position, {_SIDE}, window_start_ts, {_SHOWN_PRICE},
    tick_count, {_ACTIVITY}, {_SPREAD}
FROM {_rank_by_recency(f"({LOOKBACK})")} WHERE recency <= 10
WINDOW {_LADDER_WINDOW}
"""

ANSWER_CHART_REQUESTS = f"""
SELECT request_id, count(doc_id) OVER request AS bar_count,
    count(*) FILTER ({_IS_DRAWABLE}) OVER request AS candle_count,
    window_start_ts, avg_price AS price, max_price AS high_price, min_price AS low_price, tick_count
FROM (SELECT DISTINCT * FROM chart_requests) asked
LEFT JOIN serving_bars
    ON product_id = symbol AND asked.resolution = serving_bars.resolution AND {_IN_LOOKBACK}
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (request ORDER BY window_start_ts DESC) = 1
"""

REPLAY_VIEWER_PRICES = f"""
WITH shown AS (
    SELECT * FROM (SELECT DISTINCT * FROM chart_requests) asked
    JOIN bar_history ON product_id = symbol AND asked.resolution = bar_history.resolution
        AND emitted_at <= requested_at AND {_IN_LOOKBACK}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id ORDER BY window_start_ts DESC, batch_id DESC
    )
)
SELECT request_id, viewer_id, window_start_ts, avg_price AS price,
    (epoch_us(requested_at) - epoch_us(emitted_at)) / 1e6 AS age_seconds,
    (avg_price < lag(avg_price) OVER (
        PARTITION BY viewer_id, symbol ORDER BY requested_at, request_id
    )) IS NOT TRUE AS price_up
FROM shown
"""

REVISION_PRICE_DIRECTION = f"""
SELECT {BAR_KEY}, batch_id, avg_price AS price,
    lag(avg_price) OVER ({_CHART_PARTITION} ORDER BY window_start_ts, tick_count, batch_id) AS previous_price,
    (price < previous_price) IS NOT TRUE AS price_up
FROM (SELECT DISTINCT * FROM bar_history)
"""

VIEWER_SESSIONS = """
WITH polls AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER viewer AS pause
    FROM (SELECT DISTINCT * FROM chart_requests)
    WINDOW viewer AS (PARTITION BY viewer_id ORDER BY requested_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3e7) OVER viewer AS session FROM polls
    WINDOW viewer AS (PARTITION BY viewer_id ORDER BY requested_at)
)
SELECT viewer_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS request_count
FROM numbered
GROUP BY viewer_id, session
"""
