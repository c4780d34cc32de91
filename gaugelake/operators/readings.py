"""Decode, validate and encode topic records. All functions support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    unix_millis,
)

from gaugelake.functions import limits
from gaugelake.functions.clock import from_epoch_millis
from gaugelake.operators.json_objects import parse_json_objects
from gaugelake.operators.lookups import join_lookup
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names

# Payload fields. The timestamp is in epoch milliseconds; anomaly is the flag set by the sender.
PAYLOAD_SCHEMA = (
    "sensor: string, value: double, unit: string, timestamp: bigint, source: string, "
    "anomaly: boolean"
)
PAYLOAD_COLUMNS = ("sensor", "value", "unit", "timestamp_ms", "source", "anomaly")

RECORD_ID = ("record_partition", "record_offset")
ARRIVAL_ORDER = ("ingestion_ts", *RECORD_ID)

# In-memory rules compile to one conditional expression. A rules DataFrame of any size is joined.
AnyRules = Rules | DataFrame
_VALIDATION_FLAGS = ("has_rule", "is_valid", "is_anomaly")


def record_key_text() -> Column:
    """Decode the record key as UTF-8."""
    return col("record_key").cast("string")


def decode_records(records: DataFrame) -> DataFrame:
    """Parse each payload into ``PAYLOAD_COLUMNS`` and ``event_time``, null where parsing fails.

    ``is_object`` is true if the payload is a single complete UTF-8 JSON object. ``mistyped`` is
    true if any of its fields has the wrong type.
    """
    json_text = try_validate_utf8(col("record_value").cast("string"))
    return parse_json_objects(
        records, json_text, PAYLOAD_SCHEMA, number="value"
    ).select(
        *records.columns,
        "object.sensor",
        "object.value",
        "object.unit",
        col("object.timestamp").alias("timestamp_ms"),
        "object.source",
        "object.anomaly",
        from_epoch_millis(col("object.timestamp")).alias("event_time"),
        col("object").isNotNull().alias("is_object"),
        "mistyped",
    )


def payload_json_fields() -> list[Column]:
    """Return ``PAYLOAD_COLUMNS`` aliased to their JSON field names."""
    return [col(name).alias(name.removesuffix("_ms")) for name in PAYLOAD_COLUMNS]


def encode_records(readings: DataFrame) -> DataFrame:
    """Encode ``PAYLOAD_COLUMNS`` as JSON records keyed by sensor; other columns pass through."""
    return readings.withColumns(
        {
            "record_key": col("sensor").cast("binary"),
            "record_value": to_json(struct(*payload_json_fields())).cast("binary"),
        }
    ).drop(*PAYLOAD_COLUMNS)


def validate_records(records: DataFrame, rules: AnyRules = STANDARD_RULES) -> DataFrame:
    """Decode every record and apply ``with_validation_flags``."""
    return with_validation_flags(decode_records(records), rules)


def with_validation_flags(
    payloads: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Add non-null ``has_rule``, ``is_valid`` and ``is_anomaly`` from ``sensor`` and ``value``."""
    if isinstance(rules, DataFrame):
        lookup = rules.drop("unit").withColumn("_ruled", lit(True))
        joined = join_lookup(payloads, lookup, ["sensor"], how="left")
        flags = col("_ruled").isNotNull(), is_valid_by_rule(), is_anomaly_by_rule()
        return joined.withColumns(dict(zip(_VALIDATION_FLAGS, flags))).drop(
            *lookup.drop("sensor").columns
        )
    sensor, value = col("sensor"), col("value")
    flags = (
        sensor.isin(sensor_names(rules)).eqNullSafe(True),
        limits.is_valid(sensor, value, rules),
        limits.is_anomalous(sensor, value, rules),
    )
    return payloads.withColumns(dict(zip(_VALIDATION_FLAGS, flags)))


def get_valid_readings(
    records: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Return decoded records within their sensor's valid range, with an ``is_anomaly`` flag.

    The validated sensor name is copied to ``sensor_type``.
    """
    valid_records = validate_records(records, rules).filter("is_valid")
    return valid_records.withColumn("sensor_type", col("sensor"))


def join_rules(records: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Inner join decoded records to a rule table on ``sensor`` and add validation flags.

    The rule's unit is added as ``expected_unit``.
    """
    rules = rule_table.withColumnRenamed("unit", "expected_unit")
    joined = join_lookup(decode_records(records), rules, ["sensor"])
    return joined.withColumns(
        {"is_valid": is_valid_by_rule(), "is_anomaly": is_anomaly_by_rule()}
    )


def get_valid_readings_by_rule_table(
    records: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Like ``get_valid_readings``, but use a rule table, so a new sensor only needs a new row."""
    valid_records = join_rules(records, rule_table).filter("is_valid")
    return valid_records.withColumn("sensor_type", col("sensor"))


def is_valid_by_rule() -> Column:
    """Check whether ``value`` is in the joined rule's valid range; false if no rule matched."""
    return limits.within_range(col("value"), col("valid_min"), col("valid_max"))


def is_anomaly_by_rule() -> Column:
    """Check whether ``value`` is anomalous under the joined rule; false if no rule matched."""
    return limits.exceeds_limits(
        col("value"), col("anomaly_below"), col("anomaly_above")
    )


def recency_sort_keys() -> list[Column]:
    """Return keys that sort records oldest to newest by event time, then by arrival order.

    A null event time is treated as the Unix epoch.
    """
    event_time_ms = coalesce(unix_millis("event_time"), lit(0)).alias("measured_ms")
    return [event_time_ms, *map(col, ARRIVAL_ORDER)]
