"""Resume the curated writer from an offset log, for example after losing its checkpoint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from gaugelake.operators import offsets, zones
from gaugelake.operators.readings import RECORD_ID, get_valid_readings
from gaugelake.rules import STANDARD_RULES, Rules
from gaugelake.sources.csv_folder import write_csv
from gaugelake.sources.journal import CommitLog
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import literal_table
from gaugelake.sources.scratch import cached, materialize
from gaugelake.sources.stored_table import StoredTable
from gaugelake.sources.topic import Topic
from gaugelake.streaming.runner import StreamRun, start_foreach_batch

_OFFSET_LOG_COLUMNS = {
    "consumer": "string",
    "record_partition": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}


def offset_log(spark: SparkSession, path: str) -> StoredTable:
    """Return the table where consumers commit the next offset to read for each partition."""
    return StoredTable(spark, path, _OFFSET_LOG_COLUMNS)


@dataclass(frozen=True)
class ResumableWriter:
    """A curated zone writer that commits its offsets to ``log`` under the name ``consumer``."""

    topic: Topic
    lake: Lake
    log: StoredTable
    consumer: str = "curated"
    rules: Rules = STANDARD_RULES

    @property
    def table(self) -> StoredTable:
        """The curated zone plus the topic partition and offset of each appended row."""
        return self.lake.curated.with_columns(
            record_partition="bigint", record_offset="bigint"
        )

    @property
    def expiry_report(self) -> str:
        """The CSV directory listing partitions whose records expired before they were consumed."""
        return f"{self.lake.root}/reports/expired_positions"

    def start(self, config: StreamRun) -> StreamingQuery:
        """Report expired offsets, then append unconsumed readings, committing offsets per batch."""
        consumer_commits = self.log.read().filter(col("consumer") == self.consumer)
        committed_offsets = materialize(offsets.get_committed_offsets(consumer_commits))
        earliest = [
            (partition, extent.start)
            for partition, extent in self.topic.extents().items()
        ]
        earliest = literal_table(
            self.lake.spark, earliest, "record_partition long, first_offset long"
        )
        write_csv(
            offsets.expired_positions(earliest, committed_offsets), self.expiry_report
        )
        # Safe to collect: there is one row per topic partition.
        commits = committed_offsets.withColumn(
            "micros", unix_micros("committed_at")
        ).drop("committed_at")
        commits = commits.collect()
        last_commit_micros = max((row.micros for row in commits), default=0)
        commit_log = CommitLog(self.table)

        def write_batch(records: DataFrame, label: str) -> None:
            # Write rows before offsets. After a crash in between, the retry skips only the row write.
            with cached(records):
                readings = get_valid_readings(records, self.rules)
                commit_log.append(label, zones.curated_rows(readings, *RECORD_ID))
                self.log.append(self._positions_after(records, last_commit_micros))
            commit_log.forget_all_but(label)

        starting_offsets = {row.record_partition: row.next_offset for row in commits}
        return start_foreach_batch(
            self.topic.stream(starting_offsets), write_batch, config
        )

    def _positions_after(
        self, records: DataFrame, last_commit_micros: int
    ) -> DataFrame:
        # Guard against clock skew: a new commit must sort after one written by a clock that ran ahead.
        min_commit_time = timestamp_micros(lit(last_commit_micros + 1))
        records = records.filter(col("record_offset").isNotNull())
        return records.groupBy("record_partition").agg(
            lit(self.consumer).alias("consumer"),
            (F.max("record_offset") + 1).alias("next_offset"),
            greatest(current_timestamp(), min_commit_time).alias("committed_at"),
        )
