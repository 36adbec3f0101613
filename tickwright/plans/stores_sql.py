"""DuckDB reference SQL for the queries in ``stores``."""

from tickwright.plans.bars_sql import BARS
from tickwright.plans.sql_parts import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_MEASURES,
    BAR_START,
    FINAL_VERSIONS,
    LATENCY,
    SPREAD_PCT,
    TICK_BARS,
    UNIQUE_TICKS,
    label,
    latest_bar_versions,
    positive,
    aggregate_bars,
)


def _build_upsert_sql(updates: str) -> str:
    return f"""
        WITH updates AS (SELECT {BAR_COLUMNS} FROM {updates})
        SELECT * FROM updates
        UNION ALL
        SELECT {BAR_COLUMNS} FROM serving_bars ANTI JOIN updates USING ({BAR_KEY})
    """


TICKS_TO_BAR_TABLES = f"SELECT * FROM {TICK_BARS}"

READ_BARS = f"SELECT {BAR_COLUMNS} FROM serving_bars WHERE resolution = '1m'"

UPSERT_BARS = _build_upsert_sql(f"({BARS})")

FAN_OUT = f"""
SELECT store, {BAR_KEY}, {BAR_MEASURES} FROM ({BARS}), unnest(['serving', 'history']) stores(store)
"""

UPSERT_SERVING_BARS = _build_upsert_sql(latest_bar_versions())

APPEND_BAR_HISTORY = """
SELECT resolution, year, month, day, count(*) AS row_count,
    count(DISTINCT (product_id, window_start_ts)) AS bar_count,
    count(DISTINCT product_id) AS product_count,
    min(window_start_ts) AS first_window_ts, max(window_start_ts) AS last_window_ts
FROM bar_history GROUP BY ALL
"""

BACKFILL_BAR_DATES = f"""
SELECT {BAR_KEY}, {BAR_MEASURES} FROM {TICK_BARS}
WHERE window_start_ts[1:10] IN ('2025-12-31', '2026-01-01')
UNION ALL
SELECT {BAR_KEY}, {BAR_MEASURES} FROM bar_history
WHERE window_start_ts[1:10] NOT IN ('2025-12-31', '2026-01-01')
"""

COMPACT_BAR_HISTORY = (
    f"SELECT {BAR_COLUMNS}, batch_id, emitted_at FROM {FINAL_VERSIONS}"
)

RESTORE_SERVING_AS_OF = f"""
SELECT {BAR_COLUMNS}, window_end_ts::TIMESTAMP > TIMESTAMP '2026-01-01 12:01:20' AS is_open
FROM {latest_bar_versions("emitted_at <= TIMESTAMPTZ '2026-01-01 12:01:20Z'")}
"""

MERGE_DELAYED_TICKS = f"""
WITH delayed AS (
    SELECT * FROM {aggregate_bars(UNIQUE_TICKS, f"{SPREAD_PCT} < 10 AND {LATENCY} >= 30")}
    WHERE resolution = '1m'
), sound AS (
    SELECT * FROM serving_bars WHERE {positive("avg_price", "min_price", "max_price", "tick_count")}
)
SELECT product_id, window_start_ts,
    CASE WHEN sound.doc_id IS NOT NULL THEN 'merged'
        WHEN serving_bars.doc_id IS NOT NULL THEN 'replaced' ELSE 'inserted' END AS merge_action,
    (delayed.avg_price * delayed.tick_count + coalesce(sound.avg_price * sound.tick_count, 0))
        / (delayed.tick_count + coalesce(sound.tick_count, 0)) AS avg_price,
    least(delayed.min_price, sound.min_price) AS min_price,
    greatest(delayed.max_price, sound.max_price) AS max_price,
    delayed.tick_count + coalesce(sound.tick_count, 0) AS tick_count
FROM delayed LEFT JOIN sound USING ({BAR_KEY}) LEFT JOIN serving_bars USING ({BAR_KEY})
"""

RECONCILE_BAR_STORES = f"""
SELECT {BAR_KEY},
    CASE WHEN s.doc_id IS NULL THEN 'missing_in_serving'
        WHEN h.doc_id IS NULL THEN 'missing_in_history'
        WHEN s.tick_count < h.tick_count THEN 'serving_behind'
        WHEN s.tick_count > h.tick_count THEN 'serving_ahead'
        WHEN (s.avg_price = h.avg_price AND s.min_price = h.min_price AND s.max_price = h.max_price
            AND s.tick_count = h.tick_count AND s.total_volume = h.total_volume) IS NOT TRUE
            THEN 'values_differ' END AS finding,
    s.tick_count AS serving_ticks, h.tick_count AS history_ticks
FROM serving_bars s
FULL JOIN {latest_bar_versions("emitted_at <= TIMESTAMPTZ '2026-01-01 00:22:30Z'")} h USING ({BAR_KEY})
WHERE finding IS NOT NULL AND (
    h.doc_id IS NOT NULL
    OR {BAR_START} * 1000000 >= (SELECT min(epoch_us(emitted_at)) FROM bar_history)
)
"""

RESOLUTION_CONSISTENCY = f"""
WITH fine AS (
    SELECT coarser AS resolution, product_id, {label("start")} AS window_start_ts,
        sum(tick_count)::BIGINT AS tick_count, min(min_price) AS low, max(max_price) AS high
    FROM (
        SELECT *, {BAR_START} // seconds * seconds AS start
        FROM {FINAL_VERSIONS}, (VALUES ('5m', 300), ('15m', 900)) lengths(coarser, seconds)
        WHERE resolution = '1m'
    )
    GROUP BY coarser, product_id, start
), coarse AS (SELECT * FROM {FINAL_VERSIONS} WHERE resolution IN ('5m', '15m'))
SELECT {BAR_KEY},
    CASE WHEN coarse.tick_count IS NULL THEN 'no_coarse_bar'
        WHEN fine.tick_count IS NULL THEN 'no_minute_bars'
        WHEN coarse.tick_count <> fine.tick_count THEN 'count_differs'
        WHEN min_price <> low OR max_price <> high THEN 'range_differs' END AS finding,
    coarse.tick_count AS coarse_ticks, fine.tick_count AS minute_ticks
FROM coarse FULL JOIN fine USING ({BAR_KEY})
WHERE finding IS NOT NULL
"""

BAR_GAPS = f"""
WITH present AS (
    SELECT product_id, {BAR_START} AS start FROM serving_bars WHERE resolution = '1m'
), gaps AS (
    SELECT product_id, lag(start) OVER (PARTITION BY product_id ORDER BY start) + 60 AS opens,
        start AS closes
    FROM present QUALIFY opens < closes
)
SELECT product_id, to_timestamp(opens) AS gap_start, to_timestamp(closes) AS gap_end,
    (closes - opens) // 60 AS missing_minutes,
    missing_minutes - (
        SELECT count(*) FROM (SELECT DISTINCT start FROM present)
        WHERE start >= opens AND start < closes
    ) AS outage_minutes
FROM gaps
"""

BAR_SETTLING_REPORT = f"""
SELECT resolution, to_timestamp({BAR_START} // 3600 * 3600) AS hour_start,
    count(DISTINCT doc_id) AS bar_count, count(DISTINCT (doc_id, batch_id)) AS version_count,
    count(*) - version_count AS retried_count,
    count(DISTINCT doc_id) FILTER (micros > 0) AS changed_after_end_count,
    max(micros) / 1e6 AS max_settle_seconds
FROM (
    SELECT *, epoch_us(emitted_at) - epoch_us(window_end_ts::TIMESTAMP) AS micros FROM bar_history
)
GROUP BY 1, 2
"""
