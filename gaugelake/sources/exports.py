"""Readers for the platform's tables, each exported as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.clock import date_parts
from gaugelake.sources.storage import Location
from gaugelake.sources.topic import FolderTopic, repartition_by_ingestion_hour

SCHEMAS = {
    "archived_readings": (
        "sensor_type string, value double, unit string, event_time timestamp, "
        "is_anomaly boolean, source string"
    ),
    "archived_raw_lines": "raw_json string, ingestion_ts timestamp",
    "consumer_offsets": (
        "consumer string, record_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "reading_posts": "request_id bigint, received_at timestamp, body string",
    "read_requests": (
        "request_id bigint, received_at timestamp, route string, sensor string, "
        "days_arg string, limit_arg string"
    ),
    "sensor_rules": (
        "sensor string, unit string, valid_min double, valid_max double, "
        "anomaly_below double, anomaly_above double"
    ),
}

# Spark assigns at least this many bytes to a scan task, but decoding compressed JSON keeps a task
# busy with far less input.
_MIN_SPLIT_BYTES = 4 << 20
_JSON_BYTES_PER_TASK = 256 << 10


def read_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class ExportReader:
    """Reader for the exported tables in ``folder``."""

    spark: SparkSession
    folder: str

    def topic(self, spread: bool = True) -> FolderTopic:
        """Return the exported topic with its retained records.

        ``spread`` repartitions small inputs; jobs that do not decode payloads can disable it.
        """
        num_tasks = self._decoding_tasks("topic_records") if spread else None
        return FolderTopic(self.spark, self._path("topic_records"), num_tasks)

    def records(self, spread: bool = True) -> DataFrame:
        """Read the topic's records as a batch DataFrame."""
        return self.topic(spread).read()

    def history(self) -> DataFrame:
        """Read curated rows that predate the topic's oldest record, adding date part columns."""
        return self._read("archived_readings").withColumns(date_parts("event_time"))

    def raw_lines(self, spread: bool = True) -> DataFrame:
        """Read the most recent days of the raw zone."""
        num_tasks = self._decoding_tasks("archived_raw_lines") if spread else None
        return repartition_by_ingestion_hour(
            self._read("archived_raw_lines"), num_tasks
        )

    def commits(self) -> DataFrame:
        """Read the log of consumer offsets committed by the zone writers."""
        return self._read("consumer_offsets")

    def posts(self) -> DataFrame:
        """Return the unvalidated readings posted to the service."""
        posts = self._read("reading_posts")
        num_tasks = self._decoding_tasks("reading_posts")
        return posts.repartition(num_tasks, "request_id") if num_tasks else posts

    def requests(self) -> DataFrame:
        """Return the unvalidated read requests sent to the service."""
        return self._read("read_requests")

    def rules(self) -> DataFrame:
        """Read the rules, one row per configured sensor."""
        return self._read("sensor_rules")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_export(self.spark, name, self._path(name))

    def _decoding_tasks(self, name: str) -> int | None:
        """Return the task count for decoding a table, or None if scan parallelism is sufficient."""
        size = Location(self.spark, self._path(name)).size()
        target_tasks = min(
            self.spark.sparkContext.defaultParallelism, size // _JSON_BYTES_PER_TASK
        )
        scan_tasks = max(1, size // _MIN_SPLIT_BYTES)
        return target_tasks if target_tasks >= 2 * scan_tasks else None
