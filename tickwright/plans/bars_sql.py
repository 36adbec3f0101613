"""Reference DuckDB SQL for the queries in ``bars``."""

from tickwright.plans.sql_parts import (
    BAR_MEASURES,
    BAR_START,
    DISTINCT_TRADES,
    TICKS_WITH_KEYS,
    RESOLUTIONS,
    TICK_BARS,
    TRADES,
    deduplicate_trades,
    label,
    positive,
    window_start_seconds,
)

_HAS_QUOTE = f"{positive('bid', 'ask')} AND bid <= ask"
_QUOTES = f"""(
    SELECT product_id, epoch_us(event_time) AS micros, (bid + ask) / 2 AS mid, ask - bid AS spread
    FROM {TICKS_WITH_KEYS} WHERE {_HAS_QUOTE}
    QUALIFY row_number() OVER (PARTITION BY product_id, event_time ORDER BY tick_id DESC) = 1
)"""
_CANDLE_AGGREGATES = """
    first(price ORDER BY event_time, tick_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY event_time, tick_id) AS close_price,
    count(*) AS tick_count"""

BARS = f"SELECT * FROM {TICK_BARS} WHERE resolution = '1m'"

MULTI_RESOLUTION_BARS = f"""
SELECT resolution, product_id, to_timestamp({BAR_START}) AS window_start, {BAR_MEASURES}
FROM {TICK_BARS}
"""

WITH_WINDOW_LABELS = (
    f"SELECT product_id, window_start_ts, window_end_ts, tick_count FROM ({BARS})"
)

WITH_DATE_PARTITIONS = f"""
SELECT product_id, to_timestamp({BAR_START}) AS window_start, year, month, day FROM ({BARS})
"""

WITH_DOC_ID = f"SELECT doc_id, tick_count FROM ({BARS})"

ROLLUP_MINUTE_BARS = f"""
SELECT period AS resolution, product_id, {label("start")} AS window_start_ts,
    sum(avg_price * tick_count) / sum(tick_count) AS avg_price, min(min_price) AS min_price,
    max(max_price) AS max_price, sum(tick_count)::BIGINT AS tick_count,
    sum(total_volume) FILTER (isfinite(total_volume)) AS total_volume, count(*) AS minute_count
FROM (
    SELECT *, {BAR_START} // seconds * seconds AS start
    FROM serving_bars, (VALUES ('1h', 3600), ('4h', 14400), ('1d', 86400)) periods(period, seconds)
    WHERE resolution = '1m' AND {positive("avg_price", "min_price", "max_price", "tick_count")}
)
GROUP BY period, product_id, start
"""

TRUE_OHLC_BARS = f"""
SELECT resolution, product_id, to_timestamp({window_start_seconds("event_time", "seconds")}) AS window_start,
    {_CANDLE_AGGREGATES}
FROM {DISTINCT_TRADES}, {RESOLUTIONS}
GROUP BY 1, 2, 3
"""

TRADED_VOLUME_BARS = f"""
WITH windows AS (
    SELECT product_id, {window_start_seconds("event_time", 300)} AS start, max(volume_24h) AS peak
    FROM {TICKS_WITH_KEYS} WHERE {positive("volume_24h")} GROUP BY 1, 2
), days AS (
    SELECT *, max(peak) OVER (PARTITION BY product_id, start // 86400 ORDER BY start) AS day_volume
    FROM windows
)
SELECT now.product_id, to_timestamp(now.start) AS window_start, now.day_volume,
    now.day_volume - CASE WHEN now.start % 86400 = 0 THEN 0 ELSE prior.day_volume END
        AS traded_volume
FROM days now
LEFT JOIN days prior ON now.product_id = prior.product_id AND now.start = prior.start + 300
"""

TICK_COUNT_BARS = f"""
SELECT product_id, (serial + 49) // 50 AS bar_number, min(event_time) AS first_time,
    max(event_time) AS last_time, {_CANDLE_AGGREGATES}
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, tick_id) AS serial
    FROM {DISTINCT_TRADES}
)
GROUP BY 1, 2
"""

DAILY_MOVERS = f"""
WITH closes AS (
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS trade_date,
        (price / open_24h - 1) * 100 AS change_pct
    FROM {TRADES} WHERE {positive("open_24h")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, trade_date ORDER BY event_time DESC, tick_id DESC
    )
)
SELECT trade_date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(change_pct) DESC, product_id)::INT
        AS mover_rank,
    product_id, price AS last_price, open_24h, high_24h, low_24h, change_pct
FROM closes WHERE change_pct <> 0
QUALIFY mover_rank <= 10
"""

TIME_WEIGHTED_QUOTES = f"""
WITH lives AS (
    SELECT *, least(lead(micros) OVER (PARTITION BY product_id ORDER BY micros), micros + 60000000)
        AS ends
    FROM {_QUOTES}
), parts AS (
    SELECT *, (micros // 300000000 + ahead) * 300000000 AS start,
        least(ends, start + 300000000) - greatest(micros, start) AS weight
    FROM lives, unnest([0, 1]) windows(ahead)
)
SELECT product_id, to_timestamp(start // 1000000) AS window_start,
    sum(weight) / 1e6 AS covered_seconds, sum(mid * weight) / sum(weight) AS mean_mid,
    sum(spread * weight) / sum(weight) AS mean_spread
FROM parts WHERE weight > 0 GROUP BY 1, 2
"""

TRADE_SIDE_FLOW = f"""
WITH moves AS (
    SELECT *, (bid + ask) / 2 AS mid,
        price - lag(price) OVER (PARTITION BY product_id ORDER BY event_time, tick_id) AS change
    FROM {deduplicate_trades(f"(SELECT * FROM {TRADES} WHERE {_HAS_QUOTE})", "tick_id")}
), sides AS (
    SELECT *, CASE WHEN price <> mid THEN price - mid
        ELSE last_value(nullif(change, 0) IGNORE NULLS) OVER (
            PARTITION BY product_id ORDER BY event_time, tick_id
        ) END AS side
    FROM moves
)
SELECT product_id, to_timestamp({window_start_seconds("event_time", 900)}) AS window_start,
    count(*) FILTER (side > 0) AS buy_count, count(*) FILTER (side < 0) AS sell_count,
    count(*) FILTER (side IS NULL) AS unknown_count,
    avg(200 * abs(price - mid) / mid) AS effective_spread_pct
FROM sides GROUP BY 1, 2
"""

QUOTE_DRIFT_BY_DELAY = f"""
WITH quotes AS {_QUOTES}, drifts AS (
    SELECT own.product_id, delay_seconds,
        CASE WHEN later.micros > own.micros THEN abs(later.mid / own.mid - 1) * 10000 END AS drift
    FROM (SELECT * FROM quotes, unnest([5, 10, 30]) delays(delay_seconds)) own
    ASOF JOIN quotes later
        ON own.product_id = later.product_id
            AND own.micros + delay_seconds * 1000000 >= later.micros
)
SELECT product_id, delay_seconds, count(*) AS tick_count, count(drift) AS followed_count,
    avg(drift) AS mean_drift_bps, max(drift) AS max_drift_bps
FROM drifts GROUP BY 1, 2
"""
