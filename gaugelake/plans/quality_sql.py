"""DuckDB reference queries for the data quality plans."""

from gaugelake.plans.shared_sql import (
    ANOMALOUS,
    DECODED,
    HISTORY,
    IN_RANGE,
    RAW,
    JOINED_RULES,
    SENSORS,
    VALID,
)

_REASONS = f"""{DECODED}, reasons AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'unparseable'
        WHEN value IS NULL AND (doc->>'value') IS NOT NULL
            OR timestamp_ms IS NULL AND (doc->>'timestamp') IS NOT NULL
            OR anomaly IS NULL AND (doc->>'anomaly') IS NOT NULL THEN 'bad_field'
        WHEN sensor IS NULL OR sensor NOT IN {SENSORS} THEN 'unknown_sensor'
        WHEN NOT {IN_RANGE} THEN 'out_of_range'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        ELSE 'ok'
    END AS reason
    FROM decoded
)"""

QUARANTINE = f"""
WITH {_REASONS}
SELECT record_partition, record_offset, ingestion_ts, reason, payload_bytes
FROM reasons WHERE reason <> 'ok'
"""

QUARANTINE_COUNTS = f"""
WITH {_REASONS}
SELECT ingestion_ts::DATE AS ingestion_date, reason, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ingestion_date) AS share_pct
FROM reasons GROUP BY ingestion_date, reason
"""

FLAG_AGREEMENT = f"""
WITH {VALID}
SELECT sensor_type, anomaly AS sender_flag, is_anomaly AS detected_flag, count(*) AS readings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY sensor_type) AS share_pct
FROM valid GROUP BY sensor_type, anomaly, is_anomaly
"""

UNIT_CHECK = f"""
WITH {JOINED_RULES}
SELECT sensor, unit, expected_unit,
    CASE WHEN coalesce(unit, '') = '' THEN 'missing' WHEN unit = expected_unit THEN 'ok'
        ELSE 'wrong' END AS status,
    count(*) AS readings, count(*) FILTER (is_valid) AS in_range, count(DISTINCT source) AS sources
FROM ruled GROUP BY ALL
"""

SOURCE_SCORECARD = f"""
WITH {DECODED}, judged AS (SELECT *, {IN_RANGE} AS ok FROM decoded WHERE is_object)
SELECT source, count(*) AS records, count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (ok) - count(DISTINCT (sensor, timestamp_ms, value)) FILTER (ok) AS repeats,
    count(*) FILTER (ok AND event_time IS NULL) AS undated,
    count(*) FILTER (ok AND ingestion_ts > event_time + INTERVAL 2 MINUTE) AS delayed,
    count(*) FILTER (ok AND {ANOMALOUS}) AS anomalies,
    max(event_time) FILTER (ok) AS last_event
FROM judged GROUP BY source
"""

DUPLICATE_IMPACT = f"""
WITH {HISTORY}, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_type, source, event_time, value ORDER BY is_anomaly DESC NULLS LAST
    ) = 1 AS leads
    FROM history
)
SELECT sensor_type, event_time::DATE AS event_date,
    count(*) AS stored_rows, count(*) FILTER (leads) AS distinct_readings,
    avg(value) AS stored_avg, avg(value) FILTER (leads) AS distinct_avg,
    count(*) FILTER (is_anomaly) AS stored_anomalies,
    count(*) FILTER (is_anomaly AND leads) AS distinct_anomalies
FROM numbered GROUP BY ALL
"""

ZONE_RECONCILIATION = f"""
WITH {RAW}, {HISTORY}, identities AS (
    SELECT sensor_type, source, event_time, value, sum(is_raw) AS raw, sum(1 - is_raw) AS curated
    FROM (
        SELECT sensor_type, source, event_time, value, 1 AS is_raw FROM raw
        UNION ALL
        SELECT sensor_type, source, event_time, value, 0 FROM history
    )
    GROUP BY ALL
)
SELECT sensor_type, event_time::DATE AS event_date, sum(raw)::BIGINT AS raw_rows,
    sum(curated)::BIGINT AS curated_rows, count(*) FILTER (raw > 0 AND curated > 0) AS in_both,
    count(*) FILTER (curated = 0) AS only_raw, count(*) FILTER (raw = 0) AS only_curated
FROM identities GROUP BY ALL
"""

STUCK_SENSOR_RUNS = f"""
WITH {HISTORY}, instants AS (
    SELECT source, sensor_type, event_time, if(count(DISTINCT value) = 1, min(value), NULL) AS value
    FROM history WHERE source IS NOT NULL AND event_time IS NOT NULL
    GROUP BY source, sensor_type, event_time
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, sensor_type ORDER BY event_time)
        - row_number() OVER (PARTITION BY source, sensor_type, value ORDER BY event_time) AS run
    FROM instants
)
SELECT source, sensor_type, min(event_time) AS run_start, max(event_time) AS run_end, value,
    count(*) AS instants
FROM numbered WHERE value IS NOT NULL GROUP BY source, sensor_type, value, run HAVING count(*) >= 6
"""
