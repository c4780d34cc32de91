"""Plans that report on topic contents, ingestion lag, late data and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugelake.operators import delays, duplicates, lateness, offsets, readings
from gaugelake.operators.readings import PAYLOAD_COLUMNS, RECORD_ID
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import READING_COLUMNS


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each record into typed fields and an event time; unparseable fields become null."""
    decoded_df = readings.decode_records(ExportReader(spark, tables_dir).records())
    return decoded_df.select(*RECORD_ID, "ingestion_ts", *PAYLOAD_COLUMNS, "event_time")


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return readings that pass ingest validation, with anomalies flagged by the standard rules."""
    return _load_valid_readings(spark, tables_dir).select(*RECORD_ID, *READING_COLUMNS)


def rules_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join readings to the rule table, keep the valid ones and flag anomalies."""
    tables = ExportReader(spark, tables_dir)
    valid_df = readings.get_valid_readings_by_rule_table(
        tables.records(), tables.rules()
    )
    return valid_df.select(*RECORD_ID, *READING_COLUMNS)


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first record of each along with its occurrence count."""
    sensor = col("sensor_type").alias("sensor")
    return duplicates.deduplicate_readings(
        _load_valid_readings(spark, tables_dir)
    ).select(
        *RECORD_ID,
        "ingestion_ts",
        sensor,
        "value",
        "unit",
        "timestamp_ms",
        "source",
        "copies",
    )


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each partition's offset range, size, offset gaps and null or mismatched keys."""
    return offsets.summarise_partitions(ExportReader(spark, tables_dir).records())


def consumer_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lag per consumer and partition, and count the offsets that expired unconsumed."""
    tables = ExportReader(spark, tables_dir)
    return offsets.compute_consumer_lag(tables.commits(), tables.records(spread=False))


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the lag between event time and ingestion time, per sensor and hour."""
    return delays.hourly_lag(_load_valid_readings(spark, tables_dir))


def source_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate ingestion lag percentiles for each source."""
    return delays.source_lag_percentiles(_load_valid_readings(spark, tables_dir))


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count late readings and those dropped from the windowed averages under default settings."""
    return lateness.late_arrival_audit(_load_valid_readings(spark, tables_dir))


def allowed_lateness_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the readings that each of six watermark delays would drop."""
    return lateness.compute_lateness_tradeoff(
        lateness.compute_partial_windows(_load_valid_readings(spark, tables_dir))
    )


def fast_clock_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sources whose clocks run ahead and count the readings dropped due to that clock skew."""
    return lateness.fast_clocks(_load_valid_readings(spark, tables_dir))


def _load_valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.get_valid_readings(ExportReader(spark, tables_dir).records())
