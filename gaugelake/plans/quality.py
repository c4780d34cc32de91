"""Data quality checks for records, producers and lake zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs.curation import quarantine_records
from gaugelake.operators import duplicates, quality, series, zones
from gaugelake.operators.readings import RECORD_ID
from gaugelake.plans.workspace import create_empty_lake
from gaugelake.sources.exports import ExportReader


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed and invalid records and return them with their failure reasons."""
    lake = create_empty_lake(spark)
    quarantine_records(ExportReader(spark, tables_dir).records(), lake)
    return lake.quarantine.read().select(
        *RECORD_ID, "ingestion_ts", "reason", "payload_bytes"
    )


def quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily record counts and percentages by quarantine reason, including clean records."""
    return quality.compute_reason_distribution(
        ExportReader(spark, tables_dir).records()
    )


def flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare producer anomaly flags with the detected flags."""
    return quality.compute_flag_agreement(ExportReader(spark, tables_dir).records())


def unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the units that producers report for each configured sensor."""
    reader = ExportReader(spark, tables_dir)
    return quality.summarise_unit_usage(reader.records(), reader.rules())


def source_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rejected, duplicate, missing-timestamp, late and anomalous readings per source."""
    return quality.build_source_scorecard(ExportReader(spark, tables_dir).records())


def duplicate_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare historical daily statistics before and after deduplication."""
    return duplicates.duplicate_impact(ExportReader(spark, tables_dir).history())


def zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the raw and curated zones per sensor and date to find missing or duplicate rows."""
    reader = ExportReader(spark, tables_dir)
    raw_readings = zones.get_readable_raw_lines(reader.raw_lines())
    return duplicates.reconcile_zones(raw_readings, reader.history())


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive identical values per source and sensor."""
    return series.stuck_runs(ExportReader(spark, tables_dir).history())
