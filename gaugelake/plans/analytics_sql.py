"""DuckDB reference queries for the analytics plans."""

from gaugelake.plans.shared_sql import (
    DATE_PARTS,
    ANOMALY_COUNT,
    HISTORY,
    READING_COLUMNS,
    SENSOR_AGGREGATES,
    VALID,
    VALUE_AGGREGATES,
    WINDOW_BOUNDS,
    WINDOW_DATE_PARTS,
    WINDOW_AGGREGATES,
)

TOP_ANOMALY_DAYS = f"""
WITH {HISTORY}
SELECT {DATE_PARTS}, {ANOMALY_COUNT} AS anomalies FROM history GROUP BY ALL
ORDER BY anomalies DESC NULLS LAST, year NULLS FIRST, month, day LIMIT 5
"""

SENSOR_STATS = (
    f"WITH {HISTORY} SELECT sensor_type, {SENSOR_AGGREGATES} FROM history GROUP BY ALL"
)

TEMPERATURE_DAILY = f"""
WITH {HISTORY}
SELECT {DATE_PARTS}, avg(value) AS avg_temp, {ANOMALY_COUNT} AS anomaly_count
FROM history WHERE sensor_type = 'temperature' GROUP BY ALL
"""

FULL_COUNT = "SELECT count(*) AS full_count FROM archived_readings"

PRUNED_COUNT = f"""
WITH {HISTORY}
SELECT count(*) AS full_count, count(*) FILTER (
    sensor_type = 'temperature' AND year(event_time) = 2026 AND month(event_time) = 5
) AS pruned_count
FROM history
"""

_DATE_ITEM = "coalesce(make_date(year, month, day)::VARCHAR, 'undated')"

ANALYTICS_REPORT = f"""
SELECT 'top_anomaly_days' AS report, {_DATE_ITEM} AS item, 'anomalies' AS measure,
    anomalies::DOUBLE AS amount
FROM ({TOP_ANOMALY_DAYS})
UNION ALL
SELECT 'sensor_stats', sensor_type,
    unnest(['mean_value', 'min_value', 'max_value', 'stddev_value', 'anomaly_rate_pct']),
    unnest([mean_value, min_value, max_value, stddev_value, anomaly_rate_pct])
FROM ({SENSOR_STATS})
UNION ALL
SELECT 'temperature_daily', {_DATE_ITEM}, unnest(['avg_temp', 'anomaly_count']),
    unnest([avg_temp, anomaly_count])
FROM ({TEMPERATURE_DAILY})
UNION ALL
SELECT 'counts', 'all', unnest(['full_count', 'pruned_count']), unnest([full_count, pruned_count])
FROM ({PRUNED_COUNT})
"""

_WINDOWED = f"""{HISTORY}, windowed AS (
    SELECT *, {WINDOW_BOUNDS} FROM history WHERE event_time IS NOT NULL
)"""

WINDOW_AVERAGES = f"""
WITH {_WINDOWED} SELECT {WINDOW_AGGREGATES}, {WINDOW_DATE_PARTS} FROM windowed GROUP BY ALL
"""

CONSUMPTION_ROLLUP = f"""
WITH {_WINDOWED}
SELECT grain, sensor_type, date_trunc(grain, event_time)::TIMESTAMP AS period_start,
    count(DISTINCT window_start) AS window_count, count(*) AS observation_count,
    {VALUE_AGGREGATES}, {ANOMALY_COUNT} AS anomaly_count
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM windowed)
GROUP BY ALL
"""

_HOT_AND_COLD = f"""{VALID}, {HISTORY}, both_tables AS (
    SELECT {READING_COLUMNS}, NULL::DATE AS delivery FROM history
    UNION ALL
    SELECT {READING_COLUMNS}, ingestion_ts::DATE FROM valid
)"""

DAILY_STATS_UPSERT = f"""
WITH {_HOT_AND_COLD}
SELECT sensor_type, event_time::DATE AS event_date, count(*) AS record_count, {VALUE_AGGREGATES},
    count(*) FILTER (is_anomaly) AS anomaly_count, max(delivery) AS last_delivery
FROM both_tables WHERE event_time IS NOT NULL GROUP BY ALL
"""

HOT_COLD_UNION = f"""
WITH {_HOT_AND_COLD}, identities AS (
    SELECT sensor_type, source, event_time, value, bool_and(delivery IS NOT NULL) AS only_hot
    FROM both_tables GROUP BY ALL
)
SELECT sensor_type, event_time::DATE AS event_date, count(*) AS readings,
    count(*) FILTER (only_hot) AS hot_only, {VALUE_AGGREGATES}
FROM identities GROUP BY ALL
"""

REPORTING_GAPS = f"""
WITH {HISTORY}, times AS (
    SELECT DISTINCT source, event_time FROM history
    WHERE source IS NOT NULL AND event_time IS NOT NULL
), steps AS (
    SELECT source, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY source ORDER BY event_time) AS gap_end,
        epoch_us(coalesce(gap_end, max(event_time) OVER ())) - epoch_us(event_time) AS micros
    FROM times
)
SELECT source, gap_start, gap_end, micros // 1000000 AS gap_seconds
FROM steps WHERE micros > 6 * 3600 * 1000000::BIGINT
"""

ANOMALY_EPISODES = f"""
WITH {HISTORY}, instants AS (
    SELECT source, sensor_type, event_time, coalesce(bool_or(is_anomaly), false) AS anomalous,
        min(value) FILTER (is_anomaly) AS low, max(value) FILTER (is_anomaly) AS high
    FROM history WHERE source IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(anomalous) OVER series
        AND event_time <= lag(event_time) OVER series + INTERVAL 30 MINUTE, false) AS continues
    FROM instants WINDOW series AS (PARTITION BY source, sensor_type ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY source, sensor_type ORDER BY event_time) AS episode
    FROM marked
)
SELECT source, sensor_type, min(event_time) AS episode_start, max(event_time) AS episode_end,
    count(*) AS instants, min(low) AS min_value, max(high) AS max_value
FROM numbered WHERE anomalous GROUP BY source, sensor_type, episode
"""

ALIGNED_SITE_SERIES = f"""
WITH {HISTORY}, means AS (
    SELECT source, sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot,
        avg(value) AS mean, count(*) AS taken
    FROM history
    WHERE source IS NOT NULL AND event_time IS NOT NULL
        AND sensor_type IN ('temperature', 'humidity', 'pressure')
    GROUP BY ALL
), reaches AS (
    SELECT *, least(
        lead(slot) OVER (PARTITION BY source, sensor_type ORDER BY slot), slot + INTERVAL 35 MINUTE
    ) AS replaced_at
    FROM means
), filled AS (
    SELECT *, unnest(range(slot, replaced_at, INTERVAL 5 MINUTE)) AS slot_start FROM reaches
)
SELECT source, slot_start, max(mean) FILTER (sensor_type = 'temperature') AS temperature,
    max(mean) FILTER (sensor_type = 'humidity') AS humidity,
    max(mean) FILTER (sensor_type = 'pressure') AS pressure,
    sum(if(slot = slot_start, taken, 0))::BIGINT AS readings,
    (count(*) FILTER (slot < slot_start))::INT AS carried
FROM filled GROUP BY ALL
"""
