"""DuckDB SQL for the expected results of the topic plans."""

from gaugelake.plans.shared_sql import (
    ARRIVAL_ORDER,
    DECODED,
    PAYLOAD_COLUMNS,
    READING_COLUMNS,
    JOINED_RULES,
    VALID,
    build_batched_cte,
)

PARSE_PAYLOAD = f"""
WITH {DECODED}
SELECT record_partition, record_offset, ingestion_ts, {PAYLOAD_COLUMNS}, event_time FROM decoded
"""

VALID_READINGS = (
    f"WITH {VALID} SELECT record_partition, record_offset, {READING_COLUMNS} FROM valid"
)

RULES_JOIN = f"""
WITH {JOINED_RULES} SELECT record_partition, record_offset, {READING_COLUMNS} FROM ruled WHERE is_valid
"""

DEDUP_READINGS = f"""
WITH {VALID}
SELECT record_partition, record_offset, ingestion_ts, sensor, value, unit, timestamp_ms, source,
    count(*) OVER same AS copies
FROM valid
WINDOW same AS (PARTITION BY sensor, timestamp_ms, source, value)
QUALIFY row_number() OVER (same ORDER BY {ARRIVAL_ORDER}) = 1
"""

TOPIC_PARTITION_SUMMARY = f"""
WITH {DECODED}, steps AS (
    SELECT *, coalesce(record_offset - 1
        - lag(record_offset) OVER (PARTITION BY record_partition ORDER BY record_offset), 0) AS lost
    FROM decoded
)
SELECT record_partition, count(*) AS records, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, sum(lost)::BIGINT AS lost_offsets,
    count(*) FILTER (lost > 0) AS gaps, sum(coalesce(payload_bytes, 0))::BIGINT AS payload_bytes,
    count(*) FILTER (record_key IS NULL) AS null_keys,
    count(*) FILTER (record_key <> encode(sensor)) AS miskeyed,
    min(ingestion_ts) AS first_ingested, max(ingestion_ts) AS last_ingested
FROM steps GROUP BY ALL
"""

CONSUMER_BACKLOG = """
WITH positions AS (
    SELECT consumer, record_partition,
        arg_max(next_offset, (committed_at, next_offset)) AS next_offset
    FROM consumer_offsets GROUP BY ALL
), owed AS (
    SELECT record_partition, record_offset, make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts,
        unnest((SELECT list(DISTINCT consumer) FROM consumer_offsets)) AS consumer
    FROM topic_records
), judged AS (
    SELECT *, next_offset IS NULL OR record_offset >= next_offset AS pending
    FROM owed LEFT JOIN positions USING (consumer, record_partition)
)
SELECT consumer, record_partition, next_offset, count(*) FILTER (pending) AS pending_records,
    min(ingestion_ts) FILTER (pending) AS oldest_pending,
    greatest(min(record_offset) - next_offset, 0) AS expired_offsets
FROM judged GROUP BY consumer, record_partition, next_offset
"""

INGEST_LAG = f"""
WITH {VALID}, lags AS (
    SELECT sensor_type, date_trunc('hour', ingestion_ts) AS ingestion_hour,
        floor(epoch_us(ingestion_ts) / 1000)::BIGINT - timestamp_ms AS lag
    FROM dated
)
SELECT sensor_type, ingestion_hour, count(*) AS readings, avg(lag) AS avg_lag_ms,
    min(lag) AS min_lag_ms, max(lag) AS max_lag_ms,
    list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag_ms
FROM lags GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT = f"""
WITH {build_batched_cte("30 SECOND")}, judged AS (
    SELECT *, CASE
        WHEN window_end <= seen - INTERVAL 2 MINUTE THEN 'dropped'
        WHEN event_time < seen - INTERVAL 2 MINUTE THEN 'late'
        ELSE 'on time'
    END AS fate
    FROM batched
)
SELECT sensor_type, ingestion_ts::DATE AS ingestion_date, count(*) AS readings,
    count(*) FILTER (fate = 'on time') AS on_time, count(*) FILTER (fate = 'late') AS late_kept,
    count(*) FILTER (fate = 'dropped') AS dropped
FROM judged GROUP BY ALL
"""

ALLOWED_LATENESS_TRADEOFF = f"""
WITH {build_batched_cte("30 SECOND")}
SELECT delay_seconds, count(sensor) AS dropped, count(*) FILTER (is_anomaly) AS dropped_anomalies,
    count(DISTINCT (sensor, window_start)) FILTER (sensor IS NOT NULL) AS windows_affected
FROM (VALUES (0), (30), (120), (600), (3600), (86400)) AS delays(delay_seconds)
LEFT JOIN batched ON epoch_us(seen) - epoch_us(window_end) >= delay_seconds * 1000000::BIGINT
GROUP BY ALL
"""

FAST_CLOCK_IMPACT = f"""
WITH {VALID}, judged AS (
    SELECT window_end + INTERVAL 2 MINUTE AS due,
        max({{'claimed': event_time, 'named': source IS NOT NULL, 'source': source}})
            OVER earlier AS leader,
        max(least(event_time, ingestion_ts)) OVER earlier AS credible
    FROM dated WINDOW earlier AS (
        ORDER BY epoch_us(time_bucket(INTERVAL 30 SECOND, ingestion_ts))
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), fast AS (
    SELECT source, count(*) AS readings_ahead,
        max(timestamp_ms - floor(epoch_us(ingestion_ts) / 1000)::BIGINT) AS max_lead_ms
    FROM dated WHERE event_time > ingestion_ts GROUP BY source
)
SELECT *, (
    SELECT count(*) FROM judged
    WHERE leader.source IS NOT DISTINCT FROM fast.source AND due <= leader.claimed
        AND due > credible
) AS lost_readings
FROM fast
"""
