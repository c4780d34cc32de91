"""Row schemas of the raw and curated zones, and conversions between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, unix_millis, when

from gaugelake.functions.clock import date_parts, parse_iso_timestamp, utc_hour
from gaugelake.operators.json_objects import parse_json_objects
from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.readings import (
    is_anomaly_by_rule,
    encode_records,
    payload_json_fields,
    is_valid_by_rule,
)
from gaugelake.sources.lake import READING_COLUMNS

_RAW_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
}
_RAW_MEMBERS = (
    "sensor: string, value: double, unit: string, source: string, event_time: string, "
    "is_anomaly_detected: boolean"
)


def curated_rows(readings: DataFrame, *extra: str) -> DataFrame:
    """Project readings to the curated zone schema, followed by any ``extra`` columns."""
    date_cols = [part.alias(name) for name, part in date_parts("event_time").items()]
    return readings.select(*READING_COLUMNS, *date_cols, *extra)


def raw_rows(readings: DataFrame) -> DataFrame:
    """Encode each valid reading's payload, timestamps and anomaly flag as a raw zone JSON line."""
    raw_struct = struct(
        *payload_json_fields(),
        col("ingestion_ts").alias("kafka_ts"),
        col("event_time"),
        col("is_anomaly").alias("is_anomaly_detected"),
    )
    lines = readings.select(
        to_json(raw_struct, _RAW_JSON_OPTIONS).alias("raw_json"), "ingestion_ts"
    )
    return with_ingestion_partitions(lines)


def with_ingestion_partitions(lines: DataFrame) -> DataFrame:
    """Add the raw zone partition columns: the UTC date parts and ``hour`` of ``ingestion_ts``."""
    return lines.withColumns(
        {**date_parts("ingestion_ts"), "hour": utc_hour("ingestion_ts")}
    )


def decode_raw_lines(lines: DataFrame) -> DataFrame:
    """Parse raw JSON lines, adding the curated columns and an ``is_readable`` flag.

    A readable line is one complete JSON object with a sensor and a numeric value. Ranges were
    validated against the rules in effect at write time and are not checked again.
    """
    is_readable = (col("object.sensor") != "") & col("object.value").isNotNull()
    return parse_json_objects(
        lines, col("raw_json"), _RAW_MEMBERS, number="value"
    ).select(
        *lines.columns,
        col("object.sensor").alias("sensor_type"),
        "object.value",
        "object.unit",
        parse_iso_timestamp(col("object.event_time")).alias("event_time"),
        col("object.is_anomaly_detected").alias("is_anomaly"),
        "object.source",
        coalesce(is_readable, lit(False)).alias("is_readable"),
    )


def get_readable_raw_lines(lines: DataFrame) -> DataFrame:
    """Decode raw lines and keep only the readable ones."""
    return decode_raw_lines(lines).filter("is_readable")


def convert_curated_to_records(curated: DataFrame) -> DataFrame:
    """Convert curated rows to topic records for replay, using ``is_anomaly`` as the sender flag."""
    payloads = curated.select(
        col("sensor_type").alias("sensor"),
        "value",
        "unit",
        unix_millis("event_time").alias("timestamp_ms"),
        "source",
        col("is_anomaly").alias("anomaly"),
    )
    return encode_records(payloads)


def reflag(curated: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Recompute ``is_anomaly`` using the current rules, adding ``is_corrupt`` and ``flag_changed``.

    Rows with no matching rule or an out-of-range value are marked corrupt and keep their stored flag.
    """
    rules = rule_table.drop("unit").withColumnRenamed("sensor", "sensor_type")
    joined = join_lookup(curated, rules, ["sensor_type"], how="left")
    stored_flag = col("is_anomaly")
    new_flag = when(is_valid_by_rule(), is_anomaly_by_rule()).otherwise(stored_flag)
    audit_cols = {
        "is_corrupt": ~is_valid_by_rule(),
        "flag_changed": ~new_flag.eqNullSafe(stored_flag),
    }
    base_cols = [name for name in curated.columns if name not in audit_cols]
    return joined.withColumns({"is_anomaly": new_flag, **audit_cols}).select(
        *base_cols, *audit_cols
    )
