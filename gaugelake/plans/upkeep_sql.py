"""DuckDB SQL for the expected results of the maintenance plans."""

from gaugelake.plans.shared_sql import (
    ANOMALOUS,
    ARRIVAL_ORDER,
    DATE_PARTS,
    DECODED,
    HISTORY,
    IN_RANGE,
    RAW,
    READING_COLUMNS,
    JOINED_RULES,
    VALID,
    WATERMARK,
    WINDOW_BOUNDS,
    WINDOW_AGGREGATES,
    build_batched_cte,
)

_NOT_STORED = """NOT EXISTS (
    SELECT 1 FROM history h
    WHERE h.sensor_type = n.sensor_type AND h.value = n.value
        AND h.source IS NOT DISTINCT FROM n.source
        AND h.event_time IS NOT DISTINCT FROM n.event_time
)"""
_DEDUP_PARTITION_BY = "PARTITION BY sensor_type, source, event_time, value"

CURATED_RANGE_SCAN = f"""
WITH {HISTORY}
SELECT {READING_COLUMNS}, {DATE_PARTS} FROM history
WHERE sensor_type = 'humidity' AND event_time::DATE BETWEEN '2026-04-20' AND '2026-05-10'
"""

# The partition inventory, excluding file counts and sizes, which cannot be derived from the rows.
FOLDER_CONTENTS = f"""
WITH {HISTORY}
SELECT 'iot' AS domain, sensor_type, {DATE_PARTS}, count(*) AS row_count,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM history GROUP BY ALL
"""

ANOMALY_CSV_EXPORT = f"""
WITH {HISTORY} SELECT sensor_type, value, unit, event_time, source FROM history WHERE is_anomaly
"""

# The republished records, excluding the JSON payload, whose whitespace and escaping may vary.
REPUBLISHED_FIELDS = """
SELECT sensor_type AS record_key, sensor_type AS sensor, value, unit,
    (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000 AS timestamp_ms,
    source, is_anomaly AS anomaly
FROM archived_readings
"""

CURATED_FROM_RAW = f"WITH {RAW} SELECT {READING_COLUMNS}, {DATE_PARTS} FROM raw"

CURATED_MERGE = f"""
WITH {VALID}, {HISTORY}
SELECT {READING_COLUMNS} FROM history
UNION ALL
SELECT {READING_COLUMNS} FROM valid n WHERE {_NOT_STORED}
QUALIFY row_number() OVER ({_DEDUP_PARTITION_BY} ORDER BY {ARRIVAL_ORDER}) = 1
"""

CURATED_REPAIR = f"""
WITH {RAW}, {HISTORY}
SELECT {READING_COLUMNS} FROM raw n WHERE {_NOT_STORED}
QUALIFY row_number() OVER ({_DEDUP_PARTITION_BY} ORDER BY ingestion_ts, raw_json) = 1
"""

ARCHIVE_REFLAG = f"""
WITH {HISTORY}, judged AS (
    SELECT h.*, NOT coalesce(value BETWEEN valid_min AND valid_max, false) AS is_corrupt,
        if(is_corrupt, h.is_anomaly,
            coalesce(value < anomaly_below OR value > anomaly_above, false))
            AS flag
    FROM history h LEFT JOIN sensor_rules r ON r.sensor = h.sensor_type
)
SELECT sensor_type, value, unit, event_time, flag AS is_anomaly, source, is_corrupt,
    flag IS DISTINCT FROM judged.is_anomaly AS flag_changed
FROM judged
"""

NEW_SENSOR_BACKFILL = f"""
WITH {JOINED_RULES}
SELECT {READING_COLUMNS}, {DATE_PARTS} FROM ruled
WHERE is_valid AND sensor NOT IN (SELECT sensor_type FROM archived_readings)
"""

QUARANTINE_REPLAY = rf"""
WITH {DECODED}, tidied AS (
    SELECT * REPLACE (
        lower(trim(sensor, ' ')) AS sensor,
        coalesce(value, CASE WHEN regexp_full_match(doc->>'value', '-?[0-9]+(\.[0-9]+)?')
            THEN (doc->>'value')::DOUBLE END) AS value
    )
    FROM decoded WHERE is_object AND NOT {IN_RANGE} AND strlen(sensor) = length(sensor)
), conversions (sensor, unit, own_unit, shift, factor) AS (
    VALUES ('temperature', 'F', 'C', -32, 1 / 1.8), ('humidity', 'ratio', '%', 0, 100),
        ('pressure', 'kPa', 'hPa', 0, 10)
), mended AS (
    SELECT tidied.* REPLACE (
        coalesce(floor((value + shift) * factor * 100 + 0.500000001) / 100, value) AS value,
        coalesce(own_unit, tidied.unit) AS unit
    )
    FROM tidied LEFT JOIN conversions USING (sensor, unit)
)
SELECT record_partition, record_offset, sensor AS sensor_type, value, unit, event_time,
    {ANOMALOUS} AS is_anomaly, source
FROM mended WHERE {IN_RANGE}
"""

RAW_RETENTION = f"""
WITH {RAW}, {HISTORY}, judged AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(ingestion_ts))) AS hour_start,
        epoch_us(hour_start + INTERVAL 49 HOUR) <= max(epoch_us(ingestion_ts)) OVER () AS is_old,
        coalesce(sensor_type <> '' AND value IS NOT NULL, false) AS is_readable,
        {_NOT_STORED} AS is_missing
    FROM raw_members n
)
SELECT hour_start, is_old, count(*) AS lines_before,
    count(*) FILTER (NOT is_old OR NOT is_readable OR is_missing) AS lines_after,
    count(*) FILTER (is_old AND NOT is_readable) AS held_unreadable,
    count(*) FILTER (is_old AND is_readable AND is_missing) AS held_missing
FROM judged GROUP BY ALL
"""

CONSUMPTION_LATE_REPAIR = f"""
WITH {build_batched_cte("1 DAY")}
SELECT {WINDOW_AGGREGATES}, count(*) FILTER (window_end <= seen - INTERVAL 2 MINUTE) AS missed,
    if(missed = observation_count, 'insert', 'update') AS action
FROM batched GROUP BY window_start, window_end, sensor_type HAVING missed > 0
"""

# Partition totals for the compacted consumption zone, excluding file counts.
COMPACTED_WINDOWS = f"""
WITH {build_batched_cte("1 DAY")}
SELECT sensor_type, year(window_start)::INT AS year, month(window_start)::INT AS month,
    count(DISTINCT window_start) AS row_count, count(*) AS readings, sum(value) AS value_sum
FROM batched
WHERE window_end <= {WATERMARK} AND coalesce(window_end > seen - INTERVAL 2 MINUTE, true)
GROUP BY ALL
"""

LAKE_UPKEEP_CYCLE = f"""
WITH {VALID}, delivered AS (
    SELECT *, {WINDOW_BOUNDS},
        1 + (ingestion_ts >= '2026-05-29')::INT + (ingestion_ts >= '2026-06-01')::INT AS delivery
    FROM valid
), fates AS (
    SELECT *, coalesce(window_end + INTERVAL 2 MINUTE <= max(event_time) OVER (
        ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS dropped, window_end <= {WATERMARK} AS closed
    FROM delivered
)
SELECT sensor_type, window_start, count(*) AS raw_rows, count(*) AS curated_rows,
    nullif(count(*) FILTER (closed AND NOT (dropped AND delivery = 3)), 0) AS observation_count,
    avg(value) FILTER (closed AND NOT (dropped AND delivery = 3)) AS avg_value,
    count(*) FILTER (dropped AND delivery < 3) AS restored
FROM fates GROUP BY ALL
"""
