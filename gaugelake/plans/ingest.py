"""Plans that ingest topic records into the data lake zones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugelake.jobs import platform, publishing
from gaugelake.jobs.zone_counts import ZoneCounter
from gaugelake.operators.readings import RECORD_ID, get_valid_readings
from gaugelake.plans.workspace import (
    checkpoints,
    create_empty_lake,
    create_lake_from_daily_batches,
    create_lake_with_history,
    create_stream_run,
)
from gaugelake.sources.deliveries import DeliverySimulator
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import READING_COLUMNS, WINDOW_COLUMNS
from gaugelake.sources.scratch import new_scratch_path
from gaugelake.sources.stored_table import StoredTable
from gaugelake.sources.topic import FolderTopic, Topic
from gaugelake.streaming.ingest import ZoneWriters, run_ingest
from gaugelake.streaming.live_tables import DeduplicatedReadings
from gaugelake.streaming.resume import ResumableWriter, offset_log
from gaugelake.streaming.runner import AVAILABLE_NOW, await_all

RESTART_AT = datetime(2026, 5, 30, 12, tzinfo=UTC)

_RUN_COLUMNS = {
    "run_no": "int",
    "zone": "string",
    "stored_rows": "bigint",
    "readings": "bigint",
}


def three_zone_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full ingest job and return totals per zone and sensor."""
    lake = create_empty_lake(spark)
    run_ingest(
        ExportReader(spark, tables_dir).topic(),
        lake.root,
        checkpoints(lake),
        AVAILABLE_NOW,
    )
    return platform.compute_zone_totals(lake)


def raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the valid readings into the raw zone and read it back."""
    return _stream_to_zone("raw", ExportReader(spark, tables_dir).topic())


def curated_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the valid readings into the curated zone and read it back."""
    return _stream_to_zone("curated", ExportReader(spark, tables_dir).topic())


def consumption_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the closed five-minute windows into the consumption zone and read it back."""
    return _stream_to_zone("consumption", ExportReader(spark, tables_dir).topic())


def three_zone_restart(
    spark: SparkSession, tables_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Run the ingest job three times and return the zone counts after each run.

    The first run ingests the records that arrived before ``restart_at``, the second
    ingests the rest, and the third has no new data.
    """
    lake = create_empty_lake(spark)
    simulator = _split_topic(spark, tables_dir, restart_at, lake.root)
    run_log = StoredTable(spark, f"{lake.root}/reports/zone_sizes", _RUN_COLUMNS)
    counter = ZoneCounter(lake)
    for run_no in (1, 2, 3):
        simulator.release(run_no)
        run_ingest(simulator.topic, lake.root, checkpoints(lake), AVAILABLE_NOW)
        run_log.append(counter.sizes().withColumn("run_no", lit(run_no)))
    return run_log.read()


def late_data_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute five-minute averages over daily batches, dropping late data for closed windows."""
    lake = create_lake_from_daily_batches(ExportReader(spark, tables_dir))
    return lake.consumption.read().select(*WINDOW_COLUMNS)


def dedup_stream(
    spark: SparkSession, tables_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stream deduplicated readings into the curated zone, restarting the query at ``restart_at``."""
    lake = create_empty_lake(spark)
    simulator = _split_topic(spark, tables_dir, restart_at, lake.root)
    dedup_writer = DeduplicatedReadings(lake)
    for _ in simulator.release_each():
        await_all(
            dedup_writer.start(
                get_valid_readings(simulator.topic.stream()), create_stream_run(lake)
            )
        )
    output_columns = (
        "sensor_type",
        "source",
        "timestamp_ms",
        "value",
        "event_time",
        "is_anomaly",
    )
    return dedup_writer.table.read().select(*output_columns)


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the curated writer from its committed offsets and return the newly written rows."""
    reader = ExportReader(spark, tables_dir)
    lake = create_empty_lake(spark)
    log = offset_log(spark, f"{lake.root}/offsets")
    log.create(reader.commits())
    writer = ResumableWriter(reader.topic(), lake, log)
    await_all(writer.start(create_stream_run(lake)))
    return writer.table.read().select(*RECORD_ID, *READING_COLUMNS)


def posts_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid posted readings, stream them into the curated zone and read it back."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publishing.publish_posts(ExportReader(spark, tables_dir).posts(), topic)
    return _stream_to_zone("curated", topic)


def topic_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a curated zone seeded with history and report on the combined data."""
    reader = ExportReader(spark, tables_dir)
    lake = create_lake_with_history(reader)
    return platform.ingest_and_report(reader.topic(), lake, checkpoints(lake))


def _stream_to_zone(zone: str, topic: Topic) -> DataFrame:
    lake = create_empty_lake(topic.spark)
    await_all(ZoneWriters(topic, lake, create_stream_run(lake)).start(zone))
    return lake.zones[zone].read()


def _split_topic(
    spark: SparkSession, tables_dir: str, cut: datetime, root: str
) -> DeliverySimulator:
    return DeliverySimulator.split_at(
        [cut], ExportReader(spark, tables_dir).records(), f"{root}/topic"
    )
