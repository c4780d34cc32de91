"""Serving-layer plans for read queries, logged API requests and posted readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, lit

from gaugelake.functions.clock import DAY, period_index
from gaugelake.jobs import publishing
from gaugelake.jobs.topic_tail import TopicTail
from gaugelake.operators import posts, reads, reports, request_log
from gaugelake.operators.readings import PAYLOAD_COLUMNS, RECORD_ID
from gaugelake.operators.reads import DAYS_ARG, LIMIT_ARG, Sensors
from gaugelake.rules import sensor_names
from gaugelake.sources.deliveries import DeliverySimulator
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.literals import literal_table
from gaugelake.sources.scratch import new_scratch_path
from gaugelake.sources.topic import FolderTopic

ALL_SENSORS = tuple(sensor_names())

_CALL_SCHEMA = (
    "call_date date, sensor_key string, record_partition bigint, record_offset bigint, "
    "value double, unit string, source string, event_time timestamp, new_records bigint"
)


def sensor_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct sensor types in the historical readings."""
    return reports.sensor_types(ExportReader(spark, tables_dir).history())


def latest_reading(
    spark: SparkSession, tables_dir: str, sensors: Sensors = ALL_SENSORS
) -> DataFrame:
    """Return the latest reading on the topic for each sensor."""
    latest_df = reads.latest_readings(
        ExportReader(spark, tables_dir).records(), sensors
    )
    return latest_df.select("sensor_key", *RECORD_ID, *PAYLOAD_COLUMNS)


def latest_n_readings(
    spark: SparkSession,
    tables_dir: str,
    sensors: Sensors = ALL_SENSORS,
    count: int = 20,
) -> DataFrame:
    """Return the latest ``count`` readings on the topic for each sensor."""
    latest_df = reads.latest_readings(
        ExportReader(spark, tables_dir).records(), sensors, count
    )
    return latest_df.select(
        "sensor_key", "place", *RECORD_ID, "value", "source", "event_time"
    )


def latest_catch_up(
    spark: SparkSession, tables_dir: str, sensors: Sensors = ALL_SENSORS
) -> DataFrame:
    """Replay the topic in daily batches, incrementally computing the latest readings after each."""
    records = ExportReader(spark, tables_dir).records(spread=False)
    root = new_scratch_path(spark, "tail")
    simulator = DeliverySimulator.daily_prefixes(records, f"{root}/topic")
    results_df = literal_table(spark, [], _CALL_SCHEMA)
    for (day,) in sorted(
        records.select(period_index("ingestion_ts", DAY)).distinct().collect()
    ):
        simulator.release(day)
        latest_df = TopicTail(simulator.topic, f"{root}/answers").catch_up(sensors)
        snapshot_df = latest_df.withColumn("call_date", date_from_unix_date(lit(day)))
        results_df = results_df.unionByName(snapshot_df.select(*results_df.columns))
    return results_df


def daily_stats(
    spark: SparkSession,
    tables_dir: str,
    sensors: Sensors = ALL_SENSORS,
    days: int = DAYS_ARG.default,
) -> DataFrame:
    """Return the daily count, mean, min and max for each sensor's last ``days`` dates with data."""
    return reads.query_daily_stats(
        ExportReader(spark, tables_dir).history(), sensors, days
    )


def recent_anomalies(
    spark: SparkSession,
    tables_dir: str,
    sensors: Sensors = ALL_SENSORS,
    limit: int = LIMIT_ARG.default,
) -> DataFrame:
    """Return the ``limit`` most recent anomalies for each sensor."""
    return reads.query_recent_anomalies(
        ExportReader(spark, tables_dir).history(), sensors, limit
    )


def read_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the parameters of the logged read requests and apply defaults."""
    return request_log.validate_requests(ExportReader(spark, tables_dir).requests())


def answer_stats_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute responses to all logged requests for daily statistics."""
    reader = ExportReader(spark, tables_dir)
    return request_log.answer_stats_requests(reader.requests(), reader.history())


def answer_anomaly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute responses to all logged requests for recent anomalies."""
    reader = ExportReader(spark, tables_dir)
    return request_log.answer_anomaly_requests(reader.requests(), reader.history())


def answer_latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute responses to all logged latest-reading requests as of the time each was received."""
    reader = ExportReader(spark, tables_dir)
    return request_log.answer_latest_requests(reader.requests(), reader.records())


def post_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validation outcome of each posted reading, including any rejection reason."""
    return posts.validate_posts(ExportReader(spark, tables_dir).posts())


def publish_posted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid posted readings to a file-backed topic and return the decoded records."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publishing.publish_posts(ExportReader(spark, tables_dir).posts(), topic)
    return publishing.read_posted_records(topic).select(
        "request_id", "record_key", *PAYLOAD_COLUMNS
    )


def post_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append posted readings to a copy of the topic and return their status, partition and offset."""
    reader = ExportReader(spark, tables_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    reader.records(spread=False).write.parquet(f"{topic.path}/exported")
    receipts = publishing.publish_with_receipts(reader.posts(), topic)
    return receipts.select("request_id", "status", *RECORD_ID, "record_key", "value")
