"""DuckDB reference SQL for the queries in ``live``."""

from tickwright.plans.feed_sql import FEED_TICKS, IS_SUBSCRIBED
from tickwright.plans.sql_parts import (
    BAR_KEY,
    BAR_MEASURES,
    BAR_START,
    LOG_TICKS,
    PASSES_QUALITY_GATE,
    TICK_BARS,
    UNIQUE_TICKS,
    VALID_TICKS,
    filter_and_normalize,
    deduplicate_trades,
    parse_timestamp,
    aggregate_bars,
)

_TRADE_COLUMNS = "tick_id, event_time, product_id, price"
_LOG_ORDER = "ingestion_time, log_partition, log_offset"
_IN_FIRST_RUN = "ingestion_time < TIMESTAMPTZ '2026-01-01 00:02:30Z'"
_SUBSCRIBED_TICKS = f"""(
    SELECT * REPLACE ({parse_timestamp("event_time")} AS event_time), received_at AS ingestion_time
    FROM {FEED_TICKS} WHERE {IS_SUBSCRIBED}
)"""


def _drop_late_ticks(source: str, lateness_seconds: int) -> str:
    max_event_time = "max(epoch_us(event_time)) // 1000 * 1000"
    first_run_max_query = f"SELECT {max_event_time} FROM {source} WHERE {_IN_FIRST_RUN}"
    is_late = f"epoch_us(event_time) <= ({first_run_max_query}) - {lateness_seconds * 1_000_000}"
    return f"(SELECT * FROM {source} WHERE {_IN_FIRST_RUN} OR ({is_late}) IS NOT TRUE)"


DEDUPE_STREAM = f"SELECT {_TRADE_COLUMNS} FROM {UNIQUE_TICKS}"

BOUND_LATENESS = f"SELECT {_TRADE_COLUMNS} FROM {deduplicate_trades(_drop_late_ticks(VALID_TICKS, 60))}"

RESOLUTION_STREAM = f"""
SELECT {_TRADE_COLUMNS} FROM {deduplicate_trades(_drop_late_ticks(VALID_TICKS, 360))} WHERE {PASSES_QUALITY_GATE}
"""

STREAM_BARS = f"SELECT * FROM {TICK_BARS} WHERE resolution = '15m'"

RESUMABLE_BAR_QUERY = f"""
SELECT {BAR_KEY}, {BAR_MEASURES} FROM (
    {aggregate_bars(UNIQUE_TICKS, f"{PASSES_QUALITY_GATE} AND {_IN_FIRST_RUN}")}
    UNION ALL
    {aggregate_bars(deduplicate_trades(_drop_late_ticks(VALID_TICKS, 660)))}
)
WHERE resolution = '15m'
QUALIFY row_number() OVER (PARTITION BY {BAR_KEY}, tick_count) = 1
"""

TICK_LOG_TO_LIVE_BARS = f"SELECT * FROM {aggregate_bars(deduplicate_trades(filter_and_normalize(LOG_TICKS), _LOG_ORDER))}"

START_BAR_QUERY = f"{TICK_LOG_TO_LIVE_BARS} WHERE resolution = '1m'"

LIVE_BARS_RESTART = f"""
SELECT product_id, window_start_ts, {BAR_MEASURES}
FROM {aggregate_bars(deduplicate_trades(_drop_late_ticks(filter_and_normalize(LOG_TICKS), 360), _LOG_ORDER))}
WHERE resolution = '5m'
"""

FEED_TO_CANDLES = f"""
SELECT product_id, {BAR_START} AS candle_time, avg_price AS open_price, max_price AS high_price,
    min_price AS low_price, avg_price AS close_price
FROM {aggregate_bars(deduplicate_trades(filter_and_normalize(_SUBSCRIBED_TICKS), "received_at, message_id"))}
WHERE resolution = '1m' AND window_start_ts BETWEEN '2025-12-31T22:15:00' AND '2026-01-01T00:15:00'
"""
