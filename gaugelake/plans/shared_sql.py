"""Common table expressions shared by the plans' DuckDB queries. Timestamps are naive UTC."""

SENSORS = "('temperature', 'humidity', 'pressure')"

IN_RANGE = """coalesce(
    sensor = 'temperature' AND value BETWEEN 15 AND 45
    OR sensor = 'humidity' AND value BETWEEN 30 AND 95
    OR sensor = 'pressure' AND value BETWEEN 980 AND 1040, false)"""

ANOMALOUS = """(
    sensor = 'temperature' AND value > 35
    OR sensor = 'humidity' AND value > 90
    OR sensor = 'pressure' AND (value < 990 OR value > 1030))"""

READING_COLUMNS = "sensor_type, value, unit, event_time, is_anomaly, source"
PAYLOAD_COLUMNS = "sensor, value, unit, timestamp_ms, source, anomaly"
ARRIVAL_ORDER = "ingestion_ts, record_partition, record_offset"

NEWEST_FIRST = """coalesce(epoch_ms(event_time), 0) DESC, ingestion_ts DESC,
    record_partition DESC, record_offset DESC"""

DATE_PARTS = """year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day"""
WINDOW_DATE_PARTS = DATE_PARTS.replace("event_time", "window_start")

VALUE_AGGREGATES = (
    "avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value"
)
ANOMALY_COUNT = "sum(is_anomaly::INT)::BIGINT"

WINDOW_BOUNDS = """time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end"""

WINDOW_AGGREGATES = f"""window_start, window_end, sensor_type, {VALUE_AGGREGATES},
    count(*) AS observation_count, {ANOMALY_COUNT} AS anomaly_count"""

SENSOR_AGGREGATES = f"""avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS stddev_value, 100 * {ANOMALY_COUNT} / count(*) AS anomaly_rate_pct"""

_JSON_OBJECT = "CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END"

_NUMERIC_VALUE = """CASE WHEN json_type(doc, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    OR (doc->>'value') IN ('NaN', 'Infinity', '-Infinity') THEN (doc->>'value')::DOUBLE END"""

HISTORY = """history AS (
    SELECT sensor_type, value, unit, make_timestamp(epoch_us(event_time)) AS event_time,
        is_anomaly, source
    FROM archived_readings
)"""

DECODED = f"""payloads AS (
    SELECT *, {_JSON_OBJECT} AS doc FROM (SELECT *, TRY(decode(record_value)) AS text FROM topic_records)
), decoded AS (
    SELECT record_partition, record_offset, make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts,
        record_key, TRY(decode(record_key)) AS sensor_key,
        octet_length(record_value)::INT AS payload_bytes,
        doc, doc IS NOT NULL AS is_object,
        doc->>'sensor' AS sensor, {_NUMERIC_VALUE} AS value, doc->>'unit' AS unit,
        CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc->>'timestamp' AS BIGINT) END AS timestamp_ms,
        doc->>'source' AS source,
        CASE WHEN json_type(doc, 'anomaly') = 'BOOLEAN' THEN (doc->>'anomaly')::BOOL END AS anomaly,
        CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999
            THEN epoch_ms(timestamp_ms) END AS event_time
    FROM payloads
)"""

VALID = f"""{DECODED}, valid AS (
    SELECT *, sensor AS sensor_type, {ANOMALOUS} AS is_anomaly FROM decoded WHERE {IN_RANGE}
), dated AS (
    SELECT *, {WINDOW_BOUNDS} FROM valid WHERE event_time IS NOT NULL
)"""

WATERMARK = "(SELECT max(event_time) - INTERVAL 2 MINUTE FROM valid)"

JOINED_RULES = f"""{DECODED}, ruled AS (
    SELECT d.*, d.sensor AS sensor_type, r.unit AS expected_unit,
        coalesce(value BETWEEN valid_min AND valid_max AND isfinite(value), false) AS is_valid,
        coalesce(value < anomaly_below OR value > anomaly_above, false) AS is_anomaly
    FROM decoded d JOIN sensor_rules r USING (sensor)
)"""

RAW = rf"""raw_members AS (
    SELECT raw_json, ingestion_ts, doc->>'sensor' AS sensor_type, {_NUMERIC_VALUE} AS value,
        doc->>'unit' AS unit, doc->>'source' AS source,
        CASE WHEN regexp_matches(doc->>'event_time', 'T.*(Z|[+-]\d\d:\d\d)$') THEN
            make_timestamp(epoch_us(TRY_CAST(doc->>'event_time' AS TIMESTAMPTZ))) END AS event_time,
        CASE WHEN json_type(doc, 'is_anomaly_detected') = 'BOOLEAN'
            THEN (doc->>'is_anomaly_detected')::BOOL END AS is_anomaly
    FROM (SELECT *, raw_json AS text, {_JSON_OBJECT} AS doc FROM archived_raw_lines)
), raw AS (
    SELECT * FROM raw_members WHERE sensor_type <> '' AND value IS NOT NULL
)"""

POSTS = rf"""bodies AS (
    SELECT DISTINCT request_id, received_at, body AS text, {_JSON_OBJECT} AS doc FROM reading_posts
), posts AS (
    SELECT request_id, floor(epoch_us(received_at) / 1000)::BIGINT AS timestamp_ms,
        doc->>'sensor' AS sensor,
        CASE
            WHEN json_type(doc, 'value') = 'BOOLEAN' THEN (doc->>'value')::BOOL::DOUBLE
            WHEN regexp_full_match(
                doc->>'value', '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'
            ) THEN trim(doc->>'value')::DOUBLE
        END AS value,
        CASE WHEN json_exists(doc, 'unit') THEN doc->>'unit' ELSE '' END AS unit,
        CASE
            WHEN doc IS NULL OR len(json_keys(doc)) = 0 THEN 'invalid_body'
            WHEN NOT (json_exists(doc, 'sensor') AND json_exists(doc, 'value')) THEN 'missing_field'
            WHEN sensor IS NULL OR sensor NOT IN {SENSORS} THEN 'unknown_sensor'
            WHEN value IS NULL THEN 'bad_value'
            ELSE 'accepted'
        END AS outcome
    FROM bodies
)"""


def build_batched_cte(batch_interval: str) -> str:
    """Return the ``VALID`` CTEs followed by a ``batched`` CTE.

    ``batched`` holds the readings that have an event time, with the maximum event time of all
    earlier batches as ``seen``.
    """
    return f"""{VALID}, batched AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(time_bucket(INTERVAL {batch_interval}, ingestion_ts))
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen
    FROM dated
)"""
