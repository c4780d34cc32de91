"""Persist each sensor's latest records between calls so the topic can be read incrementally."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugelake.operators import reads
from gaugelake.operators.readings import RECORD_ID, record_key_text
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names
from gaugelake.sources.journal import CommitLog
from gaugelake.sources.literals import literal_table
from gaugelake.sources.scratch import cached
from gaugelake.sources.stored_table import StoredTable
from gaugelake.sources.topic import Topic

# A state row holds either one of the latest records or the last offset read from a partition.
_ANSWER, _POSITION = "answer", "position"
_COLUMN_TYPES = {
    "record_partition": "bigint",
    "record_offset": "bigint",
    "record_key": "binary",
    "record_value": "binary",
    "ingestion_ts": "timestamp",
    "kind": "string",
}


class TopicTail:
    """Track the latest ``depth`` records per sensor on ``topic`` in a state table under ``folder``.

    Only one process may call ``catch_up`` at a time. Each combination of depth and sensor set uses
    its own table.
    """

    def __init__(
        self, topic: Topic, folder: str, depth: int = 1, rules: Rules = STANDARD_RULES
    ) -> None:
        self._topic = topic
        self._depth = reads.COUNT_ARG.check(depth)
        self._rules = rules
        sensors_hash = hashlib.sha256(
            json.dumps(sorted(sensor_names(rules))).encode()
        ).hexdigest()[:16]
        self.table = StoredTable(
            topic.spark, f"{folder}/{sensors_hash}-{depth}", _COLUMN_TYPES, ("kind",)
        )
        self._journal = CommitLog(self.table)

    def catch_up(self, sensors: reads.Sensors) -> DataFrame:
        """Consume new records and return ``latest_readings`` with a ``new_records`` count per key.

        A sensor with no readings gets one row with null reading columns. Records without an offset
        cannot be checkpointed, so they are reread on every call.
        """
        requested_sensors = reads.validate_sensors(sensors, self._rules)
        self._journal.finish_upserts()
        committed_offsets = dict(
            self.table.read_folders([(_POSITION,)]).select(*RECORD_ID).collect()
        )
        new_df = self._topic.read(
            start={
                partition: offset + 1 for partition, offset in committed_offsets.items()
            }
        )
        new_counts = dict.fromkeys(sensor_names(self._rules), 0)
        sensor_key = when(record_key_text().isin(*new_counts), record_key_text())
        latest_offsets = dict(committed_offsets)
        with cached(new_df):
            # One row per partition and sensor.
            stats_df = new_df.groupBy("record_partition", sensor_key).agg(
                F.count("*"), F.max("record_offset")
            )
            for partition, sensor, count, offset in stats_df.collect():
                if sensor is not None:
                    new_counts[sensor] += count
                if offset is not None:
                    latest_offsets[partition] = max(
                        offset, latest_offsets.get(partition, offset)
                    )
            combined_df = (
                self.table.read_folders([(_ANSWER,)]).drop("kind").unionByName(new_df)
            )
            latest_df = reads.get_latest_records(
                combined_df, list(new_counts), self._depth
            )
            # Collect at most ``depth`` rows per sensor to break lineage before the files change.
            latest_df = self.table.spark.createDataFrame(
                latest_df.select(*new_df.columns).toArrow()
            )
        if latest_offsets != committed_offsets:
            self._save(
                latest_df.filter(col("record_offset").isNotNull()), latest_offsets
            )
        requested_counts = [
            (sensor, new_counts[sensor]) for sensor in requested_sensors
        ]
        requested_counts = literal_table(
            self.table.spark, requested_counts, "sensor_key string, new_records bigint"
        )
        readings_df = reads.latest_readings(
            latest_df, requested_sensors, self._depth, self._rules
        )
        return requested_counts.join(readings_df, "sensor_key", "left")

    def _save(self, latest_df: DataFrame, offsets: dict[int, int]) -> None:
        """Replace the stored records and offsets in a single commit."""
        offset_rows = [
            (partition, offset, _POSITION) for partition, offset in offsets.items()
        ]
        schema = "record_partition bigint, record_offset bigint, kind string"
        state_df = latest_df.withColumn("kind", lit(_ANSWER)).unionByName(
            literal_table(self.table.spark, offset_rows, schema),
            allowMissingColumns=True,
        )
        batch_name = f"call-{uuid.uuid4().hex}"
        self._journal.upsert(batch_name, state_df, lambda _, changes: changes)
        self._journal.forget_all_but(batch_name)
