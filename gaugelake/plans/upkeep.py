"""Maintenance plans that read, export, compact, rebuild and repair lake zones."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugelake.jobs import (
    compaction,
    consumption,
    curation,
    platform,
    publishing,
    retention,
)
from gaugelake.jobs.maintenance import maintain_lake
from gaugelake.operators import reports, zones
from gaugelake.operators.readings import PAYLOAD_COLUMNS, RECORD_ID, get_valid_readings
from gaugelake.plans.workspace import (
    create_empty_lake,
    create_lake_from_daily_batches,
    create_lake_with_history,
    create_stream_run,
)
from gaugelake.sources.csv_folder import export_csv
from gaugelake.sources.deliveries import DeliverySimulator
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import READING_COLUMNS, Lake
from gaugelake.sources.scratch import new_scratch_path
from gaugelake.sources.topic import FolderTopic
from gaugelake.streaming.ingest import ZoneWriters

UPKEEP_CUTS = (datetime(2026, 5, 29, tzinfo=UTC), datetime(2026, 6, 1, tzinfo=UTC))


def curated_range_scan(
    spark: SparkSession,
    tables_dir: str,
    sensor: str = "humidity",
    first: date = date(2026, 4, 20),
    last: date = date(2026, 5, 10),
) -> DataFrame:
    """Write the history to a zone and read one sensor's date range using partition pruning."""
    zone = create_lake_with_history(ExportReader(spark, tables_dir)).curated
    return reports.filter_by_date_range(zone.read(), sensor, first, last)


def lake_folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history to a zone and list row count, time range and file stats per partition."""
    zone = create_lake_with_history(ExportReader(spark, tables_dir)).curated_domains
    metric_columns = (
        "row_count",
        "first_event",
        "last_event",
        "data_files",
        "data_bytes",
    )
    inventory_df = compaction.build_partition_inventory(zone.read(), zone.partition_by)
    return inventory_df.select(*zone.partition_by, *metric_columns)


def anomaly_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the anomalous readings as CSV, and read them back."""
    history_df = ExportReader(spark, tables_dir).history()
    anomalies_df = (
        history_df.filter("is_anomaly").select(*READING_COLUMNS).drop("is_anomaly")
    )
    return export_csv(anomalies_df, new_scratch_path(spark, "anomalies"))


def archive_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history to a file-based topic for replay, then read and decode the records."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publishing.republish_history(ExportReader(spark, tables_dir).history(), topic)
    return publishing.format_records(topic.read()).select(
        "record_key", "payload", *PAYLOAD_COLUMNS
    )


def curated_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw lines to a raw zone, rebuild the curated zone from it and return its rows."""
    lake = _create_lake_with_raw_lines(ExportReader(spark, tables_dir))
    curation.rebuild_from_raw(lake, lake.curated)
    return lake.curated.read()


def curated_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic's readings into a zone seeded with the history and return all its rows."""
    tables = ExportReader(spark, tables_dir)
    zone = create_lake_with_history(tables).curated
    curation.merge_topic(tables.records(), zone)
    return zone.read().select(*READING_COLUMNS)


def curated_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill readings missing from the history using the raw lines and return the added rows."""
    tables = ExportReader(spark, tables_dir)
    zone = create_lake_with_history(tables).curated
    return curation.repair_from_raw(tables.raw_lines(), zone).select(*READING_COLUMNS)


def archive_reflag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the history's anomaly flags with the current rules and read the rewritten zone."""
    tables = ExportReader(spark, tables_dir)
    zone = curation.recompute_anomaly_flags(
        tables.history(), tables.rules(), create_empty_lake(spark).curated
    )
    return zone.read().drop(*reports.DATE_PARTS)


def new_sensor_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic to backfill sensors with a rule but no history, and return their rows."""
    tables = ExportReader(spark, tables_dir)
    zone = create_empty_lake(spark).curated
    curation.backfill_new_sensors(
        tables.records(), tables.rules(), tables.history(), zone
    )
    return zone.read()


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the topic records that fail quality checks, then recover the repairable ones."""
    lake = create_empty_lake(spark)
    curation.quarantine_records(ExportReader(spark, tables_dir).records(), lake)
    return curation.replay_quarantine(lake).select(*RECORD_ID, *READING_COLUMNS)


def raw_retention(
    spark: SparkSession,
    tables_dir: str,
    keep_for: timedelta = retention.RETENTION_PERIOD,
) -> DataFrame:
    """Write the raw lines to a zone and expire old lines whose reading exists in the history."""
    tables = ExportReader(spark, tables_dir)
    zone = _create_lake_with_raw_lines(tables).raw
    new_path = create_empty_lake(spark).raw.path
    return retention.expire_raw_lines(zone, tables.history(), new_path, keep_for)


def consumption_late_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the averages in daily batches, then repair the windows that dropped late readings."""
    tables = ExportReader(spark, tables_dir)
    zone = create_lake_from_daily_batches(tables, shared=True).consumption
    return consumption.repair_late_windows(get_valid_readings(tables.records()), zone)


def consumption_compaction(
    spark: SparkSession, tables_dir: str, file_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Stream the averages in daily batches, compact their zone and return totals per partition."""
    zone = create_lake_from_daily_batches(ExportReader(spark, tables_dir)).consumption
    compacted_zone = create_empty_lake(spark).consumption
    file_stats_df = compaction.compact(zone, compacted_zone.path, file_bytes)
    observation_count = col("observation_count")
    totals_df = (
        compacted_zone.read()
        .groupBy(*zone.partition_by)
        .agg(
            F.sum(observation_count).alias("readings"),
            F.sum(observation_count * col("avg_value")).alias("value_sum"),
        )
    )
    metric_columns = (
        "row_count",
        "readings",
        "value_sum",
        "files_before",
        "files_after",
    )
    return totals_df.join(file_stats_df, list(zone.partition_by)).select(
        *zone.partition_by, *metric_columns
    )


def lake_upkeep_cycle(
    spark: SparkSession, tables_dir: str, cuts: tuple[datetime, datetime] = UPKEEP_CUTS
) -> DataFrame:
    """Ingest two batches, run lake maintenance, ingest a third and reconcile every window."""
    lake = create_empty_lake(spark)
    maintained_lake = create_empty_lake(spark)
    records_df = ExportReader(spark, tables_dir).records()
    simulator = DeliverySimulator.split_at(cuts, records_df, f"{lake.root}/topic")
    writers = ZoneWriters(simulator.topic, lake, create_stream_run(lake))
    for batch_number in (1, 2):
        simulator.release(batch_number)
        writers.run_all()
    corrections_df = maintain_lake(writers, maintained_lake)
    simulator.release(3)
    replace(writers, lake=maintained_lake).run_all()
    return platform.build_window_reconciliation(maintained_lake, corrections_df)


def _create_lake_with_raw_lines(tables: ExportReader) -> Lake:
    lake = create_empty_lake(tables.spark)
    lake.raw.create(zones.with_ingestion_partitions(tables.raw_lines(spread=False)))
    return lake
