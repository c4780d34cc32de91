"""DuckDB reference queries for the ingest plans."""

from gaugelake.plans.shared_sql import (
    ANOMALOUS,
    DATE_PARTS,
    ANOMALY_COUNT,
    HISTORY,
    IN_RANGE,
    POSTS,
    READING_COLUMNS,
    SENSOR_AGGREGATES,
    VALID,
    WATERMARK,
    WINDOW_DATE_PARTS,
    WINDOW_AGGREGATES,
    build_batched_cte,
)

THREE_ZONE_STREAM = f"""
WITH {VALID}
SELECT unnest(['raw', 'curated']) AS zone, sensor_type, count(*) AS stored_rows,
    count(*) AS readings, {ANOMALY_COUNT} AS anomalies, sum(value) AS value_sum
FROM valid GROUP BY sensor_type
UNION ALL
SELECT 'consumption', sensor_type, count(DISTINCT window_start), count(*), {ANOMALY_COUNT}, sum(value)
FROM dated WHERE window_end <= {WATERMARK} GROUP BY sensor_type
"""

RAW_ZONE = f"""
WITH {VALID}
SELECT '{{' || concat_ws(',',
        '"sensor":' || to_json(sensor),
        '"value":' || value,
        '"unit":' || to_json(unit),
        '"timestamp":' || timestamp_ms,
        '"source":' || to_json(source),
        '"anomaly":' || anomaly,
        '"kafka_ts":' || strftime(ingestion_ts, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
        '"event_time":' || strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
        '"is_anomaly_detected":' || is_anomaly
    ) || '}}' AS raw_json,
    ingestion_ts, year(ingestion_ts)::INT AS year, month(ingestion_ts)::INT AS month,
    day(ingestion_ts)::INT AS day, hour(ingestion_ts)::INT AS hour
FROM valid
"""

CURATED_ZONE = f"WITH {VALID} SELECT {READING_COLUMNS}, {DATE_PARTS} FROM valid"

CONSUMPTION_STREAM = f"""
WITH {VALID}
SELECT {WINDOW_AGGREGATES}, {WINDOW_DATE_PARTS} FROM dated WHERE window_end <= {WATERMARK} GROUP BY ALL
"""

THREE_ZONE_RESTART = f"""
WITH {VALID}, arrived AS (
    SELECT sensor, event_time,
        time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 7 MINUTE AS due,
        if(ingestion_ts < TIMESTAMP '2026-05-30 12:00:00', 1, 2) AS arrival_run
    FROM valid
), runs AS (
    SELECT run_no, (SELECT max(event_time) FROM arrived WHERE arrival_run <= run_no) AS seen
    FROM (VALUES (0), (1), (2), (3)) AS numbers(run_no)
), counts AS (
    SELECT now.run_no, count(sensor) AS everything,
        count(*) FILTER (due <= now.seen AND due > coalesce(earlier.seen, '-infinity')) AS kept,
        count(DISTINCT (sensor, due))
            FILTER (due <= now.seen AND due > coalesce(earlier.seen, '-infinity')) AS windows
    FROM runs now
    LEFT JOIN arrived ON arrival_run <= now.run_no
    LEFT JOIN runs earlier ON earlier.run_no = arrival_run - 1
    WHERE now.run_no > 0
    GROUP BY now.run_no
)
SELECT run_no, unnest(['raw', 'curated', 'consumption']) AS zone,
    unnest([everything, everything, windows]) AS stored_rows,
    unnest([everything, everything, kept]) AS readings
FROM counts
"""

LATE_DATA_STREAM = f"""
WITH {build_batched_cte("1 DAY")}
SELECT {WINDOW_AGGREGATES}
FROM batched
WHERE (seen IS NULL OR window_end > seen - INTERVAL 2 MINUTE) AND window_end <= {WATERMARK}
GROUP BY ALL
"""

DEDUP_STREAM = f"""
WITH {VALID}
SELECT DISTINCT sensor_type, source, timestamp_ms, value, event_time, is_anomaly FROM valid
"""

RESUME_FROM_OFFSETS = f"""
WITH {VALID}, positions AS (
    SELECT record_partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
    FROM consumer_offsets WHERE consumer = 'curated' GROUP BY ALL
)
SELECT record_partition, record_offset, {READING_COLUMNS}
FROM valid LEFT JOIN positions USING (record_partition)
WHERE next_offset IS NULL OR record_offset >= next_offset
"""

POSTS_TO_CURATED = f"""
WITH {POSTS}
SELECT sensor AS sensor_type, value, unit, epoch_ms(timestamp_ms) AS event_time,
    {ANOMALOUS} AS is_anomaly, 'api' AS source, {DATE_PARTS}
FROM posts WHERE outcome = 'accepted' AND {IN_RANGE}
"""

TOPIC_TO_REPORT = f"""
WITH {VALID}, {HISTORY}
SELECT sensor_type, count(*) AS row_count, {SENSOR_AGGREGATES}
FROM (SELECT {READING_COLUMNS} FROM history UNION ALL SELECT {READING_COLUMNS} FROM valid)
GROUP BY ALL
"""
