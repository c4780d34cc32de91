"""Data quality checks and metrics for topic records and their sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    when,
)

from gaugelake.functions.clock import micros, micros_between, utc_date
from gaugelake.functions.measures import share_pct
from gaugelake.operators.readings import (
    AnyRules,
    validate_records,
    join_rules,
    get_valid_readings,
)
from gaugelake.operators.windows import ALLOWED_LATENESS
from gaugelake.rules import STANDARD_RULES


def classify_records(records: DataFrame, rules: AnyRules = STANDARD_RULES) -> DataFrame:
    """Add ``reason`` (the first failed check or ``ok``), payload size and ingestion date."""
    reason = (
        when(~col("is_object"), "unparseable")
        .when(col("mistyped"), "bad_field")
        .when(~col("has_rule"), "unknown_sensor")
        .when(~col("is_valid"), "out_of_range")
        .when(col("event_time").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    return validate_records(records, rules).select(
        *records.columns,
        reason.alias("reason"),
        octet_length("record_value").alias("payload_bytes"),
        utc_date("ingestion_ts").alias("ingestion_date"),
    )


def get_quarantine_records(
    records: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Return records that fail any check.

    Records with a null event time are included, although the curated zone keeps them.
    """
    return classify_records(records, rules).filter(col("reason") != "ok")


def compute_reason_distribution(
    records: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Compute the count and percentage of each ``reason``, including ``ok``, per ingestion date."""
    return (
        classify_records(records, rules)
        .groupBy("ingestion_date", "reason")
        .agg(count("*").alias("records"))
        .withColumn("share_pct", share_pct("records", within="ingestion_date"))
    )


def compute_flag_agreement(
    records: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Compute a confusion matrix of sender versus detected anomaly flags for each sensor."""
    flags = (
        col("anomaly").alias("sender_flag"),
        col("is_anomaly").alias("detected_flag"),
    )
    return (
        get_valid_readings(records, rules)
        .groupBy("sensor_type", *flags)
        .agg(count("*").alias("readings"))
        .withColumn("share_pct", share_pct("readings", within="sensor_type"))
    )


def summarise_unit_usage(records: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Summarise the units reported for each configured sensor, with total and in-range counts."""
    group_cols = ("sensor", "unit", "expected_unit")
    unit = col("unit")
    status = (
        when(unit.isNull() | (unit == ""), "missing")
        .when(unit == col("expected_unit"), "ok")
        .otherwise("wrong")
    )
    return (
        join_rules(records, rule_table)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("readings"),
            count_if("is_valid").alias("in_range"),
            count_distinct("source").alias("sources"),
        )
        .select(*group_cols, status.alias("status"), "readings", "in_range", "sources")
    )


def build_source_scorecard(
    records: DataFrame,
    rules: AnyRules = STANDARD_RULES,
    max_delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count total, rejected, duplicate, undated, late and anomalous records per source."""
    is_valid = col("is_valid")
    is_late = micros_between("event_time", "ingestion_ts") > micros(max_delay)
    # Duplicates of a valid reading form one group. Rejected records form one group per source.
    dedup_keys = [
        when(is_valid, col(name)) for name in ("sensor", "timestamp_ms", "value")
    ]
    reading_counts = (
        validate_records(records, rules)
        .filter("is_object")
        .groupBy("source", "is_valid", *dedup_keys)
        .agg(
            count("*").alias("copies"),
            count_if(is_valid & col("event_time").isNull()).alias("undated"),
            count_if(is_valid & is_late).alias("delayed"),
            count_if(is_valid & col("is_anomaly")).alias("anomalies"),
            F.max(when(is_valid, col("event_time"))).alias("last_event"),
        )
    )
    return reading_counts.groupBy("source").agg(
        F.sum("copies").alias("records"),
        F.sum(when(is_valid, 0).otherwise(col("copies"))).alias("rejected"),
        F.sum(when(is_valid, col("copies") - 1).otherwise(0)).alias("repeats"),
        *(F.sum(name).alias(name) for name in ("undated", "delayed", "anomalies")),
        F.max("last_event").alias("last_event"),
    )
