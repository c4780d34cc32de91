"""DuckDB SQL for the expected results of the service plans."""

from gaugelake.plans.shared_sql import (
    DECODED,
    HISTORY,
    NEWEST_FIRST,
    PAYLOAD_COLUMNS,
    POSTS,
    SENSORS,
    VALUE_AGGREGATES,
)

_RANKED_RECORDS = f"""{DECODED}, tails AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY {NEWEST_FIRST})::INT AS place
    FROM decoded WHERE is_object AND sensor_key IN {SENSORS}
)"""

_RANKED_DAYS = f"""{HISTORY}, days AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY date DESC) AS place
    FROM (
        SELECT sensor_type, strftime(event_time, '%Y-%m-%d') AS date, count(*) AS record_count,
            {VALUE_AGGREGATES}
        FROM history WHERE sensor_type IN {SENSORS} AND event_time IS NOT NULL GROUP BY ALL
    )
)"""

_RANKED_ANOMALIES = f"""{HISTORY}, anomalies AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_type ORDER BY event_time DESC, value DESC)::INT
            AS place
    FROM history WHERE sensor_type IN {SENSORS} AND is_anomaly AND event_time IS NOT NULL
)"""

_REQUESTS = f"""arguments AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at, route, sensor,
        CASE route
            WHEN 'stats' THEN coalesce(days_arg, '7')
            WHEN 'anomalies' THEN coalesce(limit_arg, '10')
        END AS typed,
        CASE WHEN regexp_full_match(typed, ' *[+-]?[0-9]+ *') THEN typed::DOUBLE END AS asked
    FROM read_requests
), requests AS (
    SELECT *,
        CASE
            WHEN route IS NULL OR route NOT IN ('sensors', 'latest', 'stats', 'anomalies')
                THEN 'unknown_route'
            WHEN route = 'sensors' THEN 'ok'
            WHEN route = 'anomalies' AND coalesce(sensor, '') = '' THEN 'missing_sensor'
            WHEN sensor IS NULL OR sensor NOT IN {SENSORS} THEN 'unknown_sensor'
            WHEN route = 'stats' AND coalesce(asked, 0) NOT BETWEEN 1 AND 90 THEN 'bad_days'
            WHEN route = 'anomalies' AND coalesce(asked, 0) NOT BETWEEN 1 AND 100 THEN 'bad_limit'
            ELSE 'ok'
        END AS outcome,
        CASE WHEN outcome = 'ok' THEN asked::INT END AS row_limit
    FROM arguments
)"""

SENSOR_TYPES = "SELECT DISTINCT sensor_type FROM archived_readings"

LATEST_READING = f"""
WITH {_RANKED_RECORDS}
SELECT sensor_key, record_partition, record_offset, {PAYLOAD_COLUMNS} FROM tails WHERE place = 1
"""

LATEST_N_READINGS = f"""
WITH {_RANKED_RECORDS}
SELECT sensor_key, place, record_partition, record_offset, value, source, event_time
FROM tails WHERE place <= 20
"""

DAILY_STATS = f"WITH {_RANKED_DAYS} SELECT * EXCLUDE (place) FROM days WHERE place <= 7"

RECENT_ANOMALIES = f"""
WITH {_RANKED_ANOMALIES}
SELECT sensor_type, place, value,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp"
FROM anomalies WHERE place <= 10
"""

READ_REQUEST_VALIDATION = (
    f"WITH {_REQUESTS} SELECT request_id, outcome, row_limit FROM requests"
)

ANSWER_STATS_REQUESTS = f"""
WITH {_REQUESTS}, {_RANKED_DAYS}
SELECT request_id, date, sensor_type, record_count, avg_value, min_value, max_value
FROM requests JOIN days ON sensor_type = sensor AND place <= row_limit
WHERE route = 'stats'
"""

ANSWER_ANOMALY_REQUESTS = f"""
WITH {_REQUESTS}, {_RANKED_ANOMALIES}
SELECT request_id, place, sensor_type, value, event_time
FROM requests JOIN anomalies ON sensor_type = sensor AND place <= row_limit
WHERE route = 'anomalies'
"""

ANSWER_LATEST_REQUESTS = f"""
WITH {_REQUESTS}, {_RANKED_RECORDS}, best AS (
    SELECT request_id, r.sensor AS sensor_key, min(place) AS place
    FROM requests r LEFT JOIN tails t ON t.sensor_key = r.sensor AND ingestion_ts <= received_at
    WHERE route = 'latest' AND outcome = 'ok' GROUP BY ALL
)
SELECT request_id, sensor_key AS sensor, record_partition, record_offset, value, event_time
FROM best LEFT JOIN tails USING (sensor_key, place)
"""

POST_VALIDATION = f"""
WITH {POSTS}
SELECT request_id, outcome, if(outcome = 'accepted', sensor, NULL) AS sensor,
    if(outcome = 'accepted', value, NULL) AS value
FROM posts
"""

PUBLISH_POSTED_READINGS = f"""
WITH {POSTS}
SELECT request_id, sensor AS record_key, sensor, value, unit, timestamp_ms, 'api' AS source,
    false AS anomaly
FROM posts WHERE outcome = 'accepted'
"""

LATEST_CATCH_UP = f"""
WITH {DECODED}, held AS (
    SELECT *,
        min(ingestion_ts::DATE) OVER (PARTITION BY record_partition ORDER BY record_offset DESC)
            AS held_from,
        row_number() OVER (ORDER BY {NEWEST_FIRST}) AS place
    FROM decoded
), calls AS (
    SELECT call_date, asked, min(place) FILTER (is_object) AS place,
        count(*) FILTER (held_from = call_date) AS new_records
    FROM (SELECT DISTINCT ingestion_ts::DATE AS call_date FROM decoded)
        CROSS JOIN (SELECT unnest(list_value{SENSORS}) AS asked)
        LEFT JOIN held ON sensor_key = asked AND held_from <= call_date
    GROUP BY ALL
)
SELECT call_date, asked AS sensor_key, record_partition, record_offset, value, unit, source,
    event_time, new_records
FROM calls LEFT JOIN held USING (place)
"""

POST_RECEIPTS = f"""
WITH {POSTS}, homes AS (
    SELECT record_key, record_partition FROM topic_records GROUP BY record_key, record_partition
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY count(*) DESC, record_partition) = 1
), ends AS (
    SELECT record_partition, max(record_offset) AS last_offset FROM topic_records GROUP BY ALL
), homed AS (
    SELECT request_id, received_at, sensor, value, coalesce(record_partition, 0) AS record_partition
    FROM posts JOIN bodies USING (request_id) LEFT JOIN homes ON record_key = encode(sensor)
    WHERE outcome = 'accepted'
), placed AS (
    SELECT request_id, record_partition,
        coalesce(last_offset, -1)
            + row_number() OVER (PARTITION BY record_partition ORDER BY received_at, request_id)
            AS record_offset,
        sensor AS record_key, value
    FROM homed LEFT JOIN ends USING (record_partition)
)
SELECT request_id,
    CASE WHEN outcome = 'accepted' THEN 201
        WHEN outcome IN ('invalid_body', 'missing_field') THEN 400 ELSE 422 END AS status,
    placed.* EXCLUDE (request_id)
FROM posts LEFT JOIN placed USING (request_id)
"""
