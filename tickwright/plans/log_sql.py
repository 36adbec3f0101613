"""DuckDB reference SQL for the queries in ``log``."""

from tickwright.plans.sql_parts import (
    IS_VALID,
    LOG_TICKS,
    TICK_FIELDS,
    filter_and_normalize,
    window_start_seconds,
)

_PUBLISHABLE_TICKS = (
    "ticks WHERE product_id <> '' AND event_time IS NOT NULL AND price <> 0"
)

READ_TICK_STREAM = """
SELECT log_partition, log_offset, appended_at, md5(record_value) AS value_md5 FROM tick_log
"""

PARSE_TICKS = (
    f"SELECT log_partition, log_offset, {TICK_FIELDS}, is_malformed FROM {LOG_TICKS}"
)

STAMP_INGESTION = (
    "SELECT log_partition, log_offset, appended_at AS ingestion_time FROM tick_log"
)

PARSE_TICK_LOG = (
    f"SELECT log_partition, log_offset, {TICK_FIELDS}, ingestion_time FROM {LOG_TICKS}"
)

PUBLISH_TICKS = f"""
SELECT tick_id AS log_offset, product_id AS record_key, {TICK_FIELDS} FROM {_PUBLISHABLE_TICKS}
"""

REPLAY_TICKS_TO_LOG = f"""
SELECT product_id AS record_key,
    row_number() OVER (PARTITION BY product_id ORDER BY ingestion_time, tick_id) AS key_sequence,
    {TICK_FIELDS}
FROM {_PUBLISHABLE_TICKS}
"""

LOG_OFFSET_GAPS = """
SELECT log_partition, lag(log_offset) OVER log + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count,
    lag(appended_at) OVER log AS before_at, appended_at AS after_at
FROM tick_log
WINDOW log AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
"""

LOG_KEY_AUDIT = f"""
SELECT try(decode(record_key)) AS record_key, count(*) AS record_count,
    coalesce(sum(octet_length(tick_log.record_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT log_partition) AS partition_count,
    count(*) - list_max(map_values(histogram(log_partition)))::BIGINT AS stray_count,
    count(product_id) FILTER (encode(product_id) IS DISTINCT FROM record_key) AS mismatch_count
FROM tick_log JOIN {LOG_TICKS} USING (log_partition, log_offset)
GROUP BY 1
"""

DEAD_LETTER_RECORDS = f"""
SELECT log_partition, log_offset,
    CASE WHEN is_malformed THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_field'
        WHEN unfit IS NOT NULL THEN 'out_of_range'
        WHEN bid > ask THEN 'crossed_quote' END AS reason,
    CASE WHEN NOT is_malformed THEN coalesce(missing, unfit) END AS failed_field,
    octet_length(record_value) AS value_bytes
FROM (
    SELECT *,
        CASE WHEN product_id IS NULL THEN 'product_id' WHEN price IS NULL THEN 'price'
            WHEN bid IS NULL THEN 'bid' WHEN ask IS NULL THEN 'ask'
            WHEN event_time IS NULL THEN 'event_time' END AS missing,
        CASE WHEN price <= 0 THEN 'price' WHEN bid <= 0 THEN 'bid' WHEN ask <= 0 THEN 'ask'
            WHEN volume_24h IS NULL OR volume_24h < 0 THEN 'volume_24h' END AS unfit
    FROM {LOG_TICKS}
)
WHERE reason IS NOT NULL
"""

STREAM_LATEST_QUOTES = f"""
SELECT product_id, event_time, price, bid, ask, volume_24h FROM {filter_and_normalize(LOG_TICKS)}
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY event_time DESC, ingestion_time DESC, log_partition DESC, log_offset DESC
)
"""

STREAM_REJECT_RATE_ALERTS = f"""
SELECT log_partition, to_timestamp({window_start_seconds("ingestion_time", 60)}) AS minute_start,
    count(*) AS record_count, count(*) FILTER (({IS_VALID}) IS NOT TRUE) AS rejected_count,
    rejected_count >= 2 AND 5 * rejected_count >= record_count AS is_alert
FROM {LOG_TICKS}
GROUP BY 1, 2
"""
