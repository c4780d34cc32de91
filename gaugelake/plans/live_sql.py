"""DuckDB reference queries for the live-table and monitoring plans."""

from gaugelake.plans.shared_sql import (
    ANOMALY_COUNT,
    HISTORY,
    NEWEST_FIRST,
    VALID,
    WATERMARK,
    WINDOW_AGGREGATES,
)

WINDOW_UPSERT_STREAM = (
    f"WITH {VALID} SELECT {WINDOW_AGGREGATES} FROM dated GROUP BY ALL"
)

LATEST_STATE_STREAM = f"""
WITH {VALID}
SELECT source, sensor_type, value, unit, event_time, ingestion_ts, is_anomaly,
    count(*) OVER (PARTITION BY source, sensor_type) AS readings
FROM valid
QUALIFY row_number() OVER (PARTITION BY source, sensor_type ORDER BY {NEWEST_FIRST}) = 1
"""

SLIDING_AVERAGES_STREAM = f"""
WITH {VALID}, spread AS (
    SELECT sensor_type, value, is_anomaly,
        window_start - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM dated
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, sensor_type,
    count(*) AS observation_count, avg(value) AS avg_value,
    100 * {ANOMALY_COUNT} / count(*) AS anomaly_rate_pct
FROM spread WHERE window_end <= {WATERMARK} GROUP BY ALL
"""

SOURCE_SESSIONS_STREAM = f"""
WITH {VALID}, marked AS (
    SELECT source, event_time, is_anomaly, event_time > INTERVAL 10 MINUTE
        + lag(event_time) OVER (PARTITION BY source ORDER BY event_time) AS after_pause
    FROM dated WHERE source IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source ORDER BY event_time) AS run
    FROM marked
)
SELECT source, min(event_time) AS first_event, max(event_time) AS last_event,
    count(*) AS readings, {ANOMALY_COUNT} AS anomalies
FROM numbered GROUP BY source, run
HAVING last_event + INTERVAL 12 MINUTE <= (SELECT max(event_time) FROM marked)
"""

MULTI_SENSOR_ALERTS_STREAM = f"""
WITH {VALID}
SELECT source, window_start,
    count(*) FILTER (sensor = 'temperature') AS temperature_anomalies,
    count(*) FILTER (sensor = 'humidity') AS humidity_anomalies,
    count(*) FILTER (sensor = 'pressure') AS pressure_anomalies,
    min(event_time) AS first_anomaly
FROM dated WHERE is_anomaly AND source IS NOT NULL AND window_end <= {WATERMARK}
GROUP BY ALL HAVING count(DISTINCT sensor) >= 2
"""

BASELINE_DEVIATION_STREAM = f"""
WITH {VALID}, {HISTORY}, baselines AS (
    SELECT source, sensor_type, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_stddev
    FROM history GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
)
SELECT record_partition, record_offset, source, sensor_type, event_time, value,
    baseline_mean, baseline_stddev, (value - baseline_mean) / baseline_stddev AS z_score
FROM valid JOIN baselines USING (source, sensor_type)
WHERE abs(z_score) > 3
"""
