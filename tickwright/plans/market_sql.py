"""DuckDB reference SQL for the queries in ``market``."""

from tickwright.plans.sql_parts import (
    BAR_KEY,
    BAR_START,
    FINAL_VERSIONS,
    IS_PAIR,
    minute_prices,
    minute_returns,
    positive,
)

_PRICES = minute_prices("serving_bars")
_CORRELATIONS = f"""(
    WITH returns AS {minute_returns("serving_bars")}
    SELECT own.product_id, peer.product_id AS peer_id,
        corr(own.log_return, peer.log_return) AS correlation, count(*) AS shared_minutes
    FROM returns own JOIN returns peer
        ON own.start = peer.start AND own.product_id <> peer.product_id
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND min(own.log_return) < max(own.log_return)
        AND min(peer.log_return) < max(peer.log_return)
)"""

FILLED_MINUTE_BARS = f"""
WITH prices AS {_PRICES}, minutes AS (
    SELECT product_id, unnest(generate_series(min(start), max(start), 60)) AS second
    FROM prices GROUP BY product_id
)
SELECT minutes.product_id, to_timestamp(second) AS window_start, price,
    ((second - start) // 60)::INT AS age_minutes,
    CASE WHEN second = start THEN tick_count ELSE 0 END AS tick_count
FROM minutes ASOF JOIN prices ON minutes.product_id = prices.product_id AND second >= start
WHERE second - start <= 3600
"""

TRAILING_DAY_RANGE = f"""
SELECT product_id, window_start_ts, max(max_price) OVER span AS day_high,
    min(min_price) OVER span AS day_low, (sum(tick_count) OVER span)::BIGINT AS day_ticks,
    count(*) OVER span AS day_bars
FROM serving_bars WHERE resolution = '1m' AND {positive("min_price", "max_price", "tick_count")}
WINDOW span AS (PARTITION BY product_id ORDER BY {BAR_START} RANGE 86399 PRECEDING)
"""

MOVING_AVERAGE_BANDS = f"""
SELECT {BAR_KEY}, avg_price AS price, avg(avg_price) OVER span AS moving_mean,
    moving_mean + 2 * stddev_pop(avg_price) OVER span AS upper_band,
    moving_mean - 2 * stddev_pop(avg_price) OVER span AS lower_band
FROM serving_bars WHERE {positive("avg_price")}
WINDOW span AS (PARTITION BY resolution, product_id ORDER BY window_start_ts ROWS 19 PRECEDING)
QUALIFY count(*) OVER span = 20
"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY product_id ORDER BY start) AS peak,
        (1 - price / peak) * 100 AS drawdown_pct
    FROM {_PRICES}
), worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY drawdown_pct DESC, start) = 1
)
SELECT worst.product_id, worst.drawdown_pct,
    min(other.window_start_ts) FILTER (other.price = worst.peak) AS peak_ts,
    min(other.window_start_ts) FILTER (other.start = worst.start) AS trough_ts,
    min(other.window_start_ts) FILTER (other.start > worst.start AND other.price >= worst.peak)
        AS recovered_ts
FROM worst LEFT JOIN falls other ON worst.product_id = other.product_id AND worst.drawdown_pct > 0
GROUP BY 1, 2
"""

REALIZED_VOLATILITY = f"""
SELECT product_id, to_timestamp(start // 3600 * 3600) AS hour_start, count(*) AS return_count,
    sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM {minute_returns(FINAL_VERSIONS)} GROUP BY 1, 2
"""

CROSSOVER_BACKTEST = f"""
WITH positions AS (
    SELECT *, lead(price) OVER series / price AS next_growth,
        row_number() OVER series >= slow_bars
            AND avg(price) OVER (series ROWS fast_bars - 1 PRECEDING)
                > 1.0005 * avg(price) OVER (series ROWS slow_bars - 1 PRECEDING) AS holds
    FROM {minute_prices(FINAL_VERSIONS)},
        (VALUES (3, 10), (5, 20), (10, 30), (20, 60)) crossovers(fast_bars, slow_bars)
    WINDOW series AS (PARTITION BY product_id, fast_bars ORDER BY start)
), switches AS (
    SELECT *,
        holds <> lag(holds, 1, false) OVER (PARTITION BY product_id, fast_bars ORDER BY start)
            AS switched
    FROM positions
)
SELECT product_id, fast_bars, slow_bars, count(*) FILTER (switched) AS switch_count,
    count(*) FILTER (holds) AS held_bars,
    coalesce(product(next_growth) FILTER (holds), 1) * pow(0.999, switch_count) AS final_equity
FROM switches GROUP BY 1, 2, 3
"""

CORRELATED_PEERS = f"""
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(correlation, 9) DESC, peer_id)::INT
        AS peer_rank,
    peer_id, correlation, shared_minutes
FROM {_CORRELATIONS} QUALIFY peer_rank <= 3
"""

CO_MOVING_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_id, peer_id FROM {_CORRELATIONS} WHERE correlation >= 0.6
), reach(product_id, member) AS (
    SELECT DISTINCT product_id, product_id FROM {_PRICES}
    UNION
    SELECT reach.product_id, peer_id FROM reach JOIN links ON member = links.product_id
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS link_count
FROM reach GROUP BY product_id
"""

CROSS_RATE_GAPS = f"""
WITH pairs AS (
    SELECT *, split_part(product_id, '-', 1) AS base, split_part(product_id, '-', 2) AS quote
    FROM {_PRICES} WHERE {IS_PAIR}
)
SELECT ac.product_id, ab.quote AS via_asset, ac.window_start_ts, ac.price AS direct_price,
    ab.price * bc.price AS implied_price, (direct_price / implied_price - 1) * 100 AS gap_pct
FROM pairs ac
JOIN pairs ab ON ab.start = ac.start AND ab.base = ac.base
JOIN pairs bc ON bc.start = ac.start AND bc.base = ab.quote AND bc.quote = ac.quote
WHERE abs(gap_pct) > 0.1
"""
