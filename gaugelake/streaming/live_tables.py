"""Streaming writers that keep a table up to date regardless of how late readings arrive.

No watermark can bound this state, so late readings are reconciled against the tables themselves.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from gaugelake.jobs.inserts import insert_missing_rows
from gaugelake.operators import windows, zones
from gaugelake.operators.duplicates import PAYLOAD_DEDUP_KEYS
from gaugelake.operators.readings import ARRIVAL_ORDER, recency_sort_keys
from gaugelake.operators.series import SERIES_KEYS
from gaugelake.sources.journal import CommitLog
from gaugelake.sources.lake import Lake
from gaugelake.sources.stored_table import StoredTable
from gaugelake.streaming.runner import StreamRun, start_idempotent_write, start_upsert

_STATE_COLUMNS = {
    "source": "string",
    "sensor_type": "string",
    "value": "double",
    "unit": "string",
    "event_time": "timestamp",
    "ingestion_ts": "timestamp",
    "is_anomaly": "boolean",
    "readings": "bigint",
}


@dataclass(frozen=True)
class LiveWindows:
    """Five-minute averages with one current row per sensor and window, including open windows."""

    lake: Lake

    @property
    def table(self) -> StoredTable:
        """The target table, with the same layout as the consumption zone's finalized windows."""
        return self.lake.consumption.at(self.lake.use_case("live_averages"))

    def start(self, readings: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start a query that upserts the windows affected by each micro-batch of ``readings``."""
        return start_upsert(readings, self._summarise, self._merge, self.table, config)

    @staticmethod
    def _summarise(readings: DataFrame) -> DataFrame:
        return windows.to_consumption_rows(windows.compute_window_averages(readings))

    @staticmethod
    def _merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return windows.to_consumption_rows(
            windows.merge_windows(existing.unionByName(updates))
        )


@dataclass(frozen=True)
class LatestState:
    """The latest reading and total reading count for each (source, sensor) key.

    The streaming state has one row per key. Each micro-batch appends only the rows it updated, and
    readers select the row with the highest count per key, so replaying a batch is idempotent. The
    table is compacted every ``fold_every`` batches to remove superseded rows.

    Sources are hashed into ``buckets`` partitions so that a lookup scans only one. The bucket count
    must not change for the lifetime of the table.
    """

    lake: Lake
    buckets: int = 8
    fold_every: int = 120

    @property
    def table(self) -> StoredTable:
        """The target table, holding current rows and any superseded since the last compaction."""
        columns = {**_STATE_COLUMNS, "bucket": "int"}
        path = self.lake.use_case("latest_readings")
        return StoredTable(
            self.lake.spark, path, columns, ("bucket",), order_by=SERIES_KEYS
        )

    def start(self, readings: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start a query that upserts the keys updated by each micro-batch of ``readings``."""
        if (
            not config.progress(self.lake.spark).has_state()
            and not self.table.is_empty()
        ):
            raise ValueError(
                f"{self.table.path} was not filled from {config.checkpoint}"
            )
        reading = struct(
            *recency_sort_keys(), "value", "unit", "event_time", "is_anomaly"
        )
        updates = (
            readings.groupBy(*SERIES_KEYS)
            .agg(F.max(reading).alias("newest"), count("*").alias("readings"))
            .select(
                *SERIES_KEYS,
                "newest.*",
                "readings",
                self._bucket(col("source")).alias("bucket"),
            )
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(batch_df)
            if (batch_id + 1) % self.fold_every == 0:
                self.fold()

        CommitLog(self.table).finish_upserts()
        return start_idempotent_write(
            updates, upsert_batch, self.table, config, mode="update"
        )

    def fold(self) -> None:
        """Compact the table by removing superseded rows. Only its single writer may call this."""
        current = self._current(self.table.read())
        CommitLog(self.table).upsert(
            f"fold-{uuid.uuid4().hex}", current, lambda _, updates: updates
        )

    def read(self) -> DataFrame:
        """Return the latest row for each source and sensor."""
        return self._current(self.table.read()).select(*_STATE_COLUMNS)

    def lookup(self, source: str) -> DataFrame:
        """Return the latest row for each sensor of ``source``."""
        in_bucket = col("bucket") == self._bucket(lit(source))
        source_df = self.table.read().filter(in_bucket & (col("source") == source))
        return self._current(source_df).select(*_STATE_COLUMNS)

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "readings").alias("newest")
        return df.groupBy(*SERIES_KEYS).agg(latest_row).select("newest.*")

    def _bucket(self, source: Column) -> Column:
        return pmod(F.hash(source), lit(self.buckets))


@dataclass(frozen=True)
class DeduplicatedReadings:
    """A curated zone whose readings are deduplicated across retries, resends and restarts."""

    lake: Lake

    @property
    def table(self) -> StoredTable:
        """The curated zone plus the raw timestamp, which distinguishes readings with no event time."""
        zone = self.lake.curated.with_columns(timestamp_ms="bigint")
        return replace(zone, order_by=("timestamp_ms",))

    def start(self, readings: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start a query that inserts only readings not yet in the zone, so retries are idempotent."""
        curated_df = zones.curated_rows(readings, "timestamp_ms", *ARRIVAL_ORDER)
        return start_idempotent_write(
            curated_df,
            lambda batch_df, _: insert_missing_rows(
                self.table, batch_df, PAYLOAD_DEDUP_KEYS, ARRIVAL_ORDER
            ),
            self.table,
            config,
        )
