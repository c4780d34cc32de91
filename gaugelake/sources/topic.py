"""The source topic for readings, backed by Kafka or a directory of Parquet records.

Both implementations expose the same five columns, so every job can run on either.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from gaugelake.functions.clock import HOUR, period_index
from gaugelake.functions.conditions import any_of
from gaugelake.sources.storage import Location
from gaugelake.sources.stored_table import StoredTable

RECORD_SCHEMA = (
    "record_partition bigint, record_offset bigint, record_key binary, record_value binary, "
    "ingestion_ts timestamp"
)
_HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"

# Start from the earliest retained record, and do not fail on expired offsets. Keying by sensor
# skews all records into a few partitions, so their offset ranges are split by record count.
_CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxRecordsPerPartition": "250000",
}
_BYTE_DESERIALIZER_OPTIONS = dict.fromkeys(
    ("kafka.key.deserializer", "kafka.value.deserializer"),
    "org.apache.kafka.common.serialization.ByteArrayDeserializer",
)

# Wait for all in-sync replicas, retry without reordering, and send in small batches.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "32768",
}

# Starting offset per partition. Unlisted partitions are read in full.
PartitionOffsets = Mapping[int, int]


class Topic(Protocol):
    """A log of keyed records with the columns of ``RECORD_SCHEMA``."""

    spark: SparkSession

    def read(
        self, headers: bool = False, start: PartitionOffsets | None = None
    ) -> DataFrame:
        """Read the currently retained records, optionally including their ``headers``."""

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Stream records from ``start``, or from the earliest offsets by default."""

    def extents(self) -> dict[int, range]:
        """Return the retained offset range of each partition."""

    def publish(self, records: DataFrame) -> None:
        """Publish records with ``record_key``, ``record_value`` and optional ``headers``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    brokers: str
    name: str = "sensor-events"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, headers: bool = False, start: PartitionOffsets | None = None
    ) -> DataFrame:
        """Read the currently retained records, optionally including their ``headers``."""
        reader = self.spark.read.options(
            **self.consumer_options(start), includeHeaders=headers
        )
        return from_kafka_columns(reader.format("kafka").load())

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Stream records from ``start``, or from the earliest offsets by default."""
        reader = self.spark.readStream.options(**self.consumer_options(start))
        return _filter_from_offsets(
            from_kafka_columns(reader.format("kafka").load()), start
        )

    def extents(self) -> dict[int, range]:
        """Fetch the retained offset range of each partition from the brokers."""
        jvm = self.spark._jvm
        properties = self.spark._jvm.java.util.Properties()
        for key, value in {
            **self.consumer_options(),
            **_BYTE_DESERIALIZER_OPTIONS,
        }.items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(properties)
        try:
            ids = [info.partition() for info in consumer.partitionsFor(self.name)]
            partitions = [
                jvm.org.apache.kafka.common.TopicPartition(self.name, i) for i in ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            return {i: range(starts[tp], ends[tp]) for i, tp in zip(ids, partitions)}
        finally:
            consumer.close()

    def publish(self, records: DataFrame) -> None:
        """Publish records, blocking until all in-sync replicas have acknowledged them."""
        to_kafka_columns(records).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def consumer_options(self, start: PartitionOffsets | None = None) -> dict[str, str]:
        """Build the connector options for reading."""
        source = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        options = {**source, **_CONSUMER_OPTIONS, **self.options}
        if start:
            # The connector requires an in-range offset for every partition.
            offsets = {
                partition: min(
                    max(start.get(partition, 0), offset_range.start), offset_range.stop
                )
                for partition, offset_range in self.extents().items()
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return options

    def producer_options(self) -> dict[str, str]:
        """Build the connector options for writing."""
        target = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        return {**target, **_PRODUCER_OPTIONS, **self.options}


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``RECORD_SCHEMA``."""
    return messages.select(
        col("partition").cast("bigint").alias("record_partition"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("ingestion_ts"),
        *_optional_header_columns(messages),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename record columns to those expected by the Kafka sink."""
    key = col("record_key").alias("key")
    value = col("record_value").alias("value")
    return records.select(key, value, *_optional_header_columns(records))


def _optional_header_columns(records: DataFrame) -> list[str]:
    return ["headers"] if "headers" in records.columns else []


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory, used for exports or in place of Kafka.

    Only a broker assigns partitions and offsets, so records published here have none unless the
    caller supplies them. Set ``tasks`` to repartition the records when the files are too small for
    Spark to split.
    """

    spark: SparkSession
    path: str
    tasks: int | None = None

    def read(
        self, headers: bool = False, start: PartitionOffsets | None = None
    ) -> DataFrame:
        """Read the currently stored records, optionally including their ``headers``."""
        schema = f"{RECORD_SCHEMA}, {_HEADERS_SCHEMA}" if headers else RECORD_SCHEMA
        records = self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return repartition_by_ingestion_hour(
            _filter_from_offsets(records, start), self.tasks
        )

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Stream the records, picking up new files in later micro-batches."""
        path = self.path
        if Location(self.spark, path).is_file():
            # The file stream source needs a directory or glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        records = reader.parquet(path, recursiveFileLookup=True)
        return repartition_by_ingestion_hour(
            _filter_from_offsets(records, start), self.tasks
        )

    def extents(self) -> dict[int, range]:
        """Return the offset range of each partition without reading keys or payloads."""
        offset = col("record_offset")
        with_offsets = replace(self, tasks=None).read().filter(offset.isNotNull())
        bounds = with_offsets.groupBy("record_partition").agg(
            F.min(offset), F.max(offset)
        )
        return {
            partition: range(first, last + 1)
            for partition, first, last in bounds.collect()
        }

    def publish(self, records: DataFrame) -> None:
        """Add an ingestion timestamp and publish the records all at once, as one directory."""
        columns = (
            "record_partition",
            "record_offset",
            "record_key",
            "record_value",
            "headers",
        )
        present_columns = [name for name in columns if name in records.columns]
        timestamped = records.select(
            *present_columns, current_timestamp().alias("ingestion_ts")
        )
        root = Location(self.spark, self.path)
        name = uuid.uuid4().hex
        staging_dir = root / f"_{name}"
        try:
            StoredTable.for_rows(timestamped, staging_dir.path).create(timestamped)
            staging_dir.move_to(root / name)
        finally:
            staging_dir.remove()


def _filter_from_offsets(
    records: DataFrame, start: PartitionOffsets | None
) -> DataFrame:
    """Filter out records before ``start``, using a predicate that lets Parquet skip whole files."""
    if not start:
        return records
    partition = col("record_partition")
    offset = col("record_offset")
    predicates = [
        (partition == i) & (offset >= start_offset) for i, start_offset in start.items()
    ]
    return records.filter(
        any_of([*predicates, ~partition.isin(*start), partition.isNull()])
    )


def repartition_by_ingestion_hour(df: DataFrame, num_tasks: int | None) -> DataFrame:
    """Repartition by ingestion hour into ``num_tasks`` partitions, if a count is given."""
    return (
        df.repartition(num_tasks, period_index("ingestion_ts", HOUR))
        if num_tasks
        else df
    )
