"""Long-running job that writes five-minute averages and reports metrics for each micro-batch.

Spark counts dropped late rows only after aggregating them, so this job derives the count by
reconciliation: every reading with an event time is in a written window, in an open one, or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gaugelake.operators import windows
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import literal_table
from gaugelake.sources.stored_table import StoredTable
from gaugelake.streaming.runner import StreamRun, start_append

_REPORT_COLUMNS = {
    "batch_id": "bigint",
    "started_at": "timestamp",
    "duration_ms": "bigint",
    "records": "bigint",
    "readings": "bigint",
    "dropped_late": "bigint",
    "open_windows": "bigint",
    "watermark": "timestamp",
}
_POLL_SECONDS = 0.25


class BatchReport(NamedTuple):
    """Micro-batch metrics. ``dropped_late`` counts the valid ``readings`` whose window had closed."""

    batch_id: int
    started_at: datetime
    duration_ms: int
    records: int
    readings: int
    dropped_late: int
    open_windows: int
    watermark: datetime


class MonitoredAveragesWriter:
    """Starts the consumption zone writer on a stream of valid readings and tracks its progress."""

    def __init__(self, readings: DataFrame, lake: Lake, run: StreamRun) -> None:
        self.reports = StoredTable(
            lake.spark, f"{lake.root}/reports/batches", _REPORT_COLUMNS
        )
        self._checkpoint = run.checkpoint
        self._last_reported, self._held = -1, 0
        counts = count("*").alias("readings"), count("event_time").alias("dated")
        averages = windows.compute_window_averages(
            windows.apply_watermark(readings.observe("in", *counts))
        )
        observed_averages = averages.observe(
            "out", F.sum("observation_count").alias("readings")
        )
        # Unlike the file sink, the CommitLog writer recomputes a replayed batch, which its report needs.
        output_df = windows.to_consumption_rows(observed_averages)
        self.query = start_append(output_df, lake.consumption, run, shared=True)

    def follow(self) -> Iterator[BatchReport]:
        """Write and yield a report per micro-batch until the query ends; raise its error if it fails."""
        terminated = False
        while not terminated:
            terminated = self.query.awaitTermination(_POLL_SECONDS)
            last_progress = self.query.lastProgress
            if last_progress is None or last_progress.batchId <= self._last_reported:
                continue
            for progress in self.query.recentProgress:
                if (
                    progress.batchId > self._last_reported
                    and "addBatch" in progress.durationMs
                ):
                    yield self._report(progress)

    def _report(self, progress: StreamingQueryProgress) -> BatchReport:
        batch_id = progress.batchId
        in_metrics = progress.observedMetrics["in"]
        out_metrics = progress.observedMetrics["out"]
        is_consecutive = batch_id == self._last_reported + 1
        buffered_before = (
            self._held if is_consecutive else self._readings_held(batch_id - 1)
        )
        self._last_reported, self._held = batch_id, self._readings_held(batch_id)
        report = BatchReport(
            batch_id=batch_id,
            started_at=datetime.fromisoformat(progress.timestamp),
            duration_ms=progress.batchDuration,
            records=progress.numInputRows,
            readings=in_metrics.readings,
            dropped_late=buffered_before
            + in_metrics.dated
            - (out_metrics.readings or 0)
            - self._held,
            open_windows=progress.stateOperators[0].numRowsTotal,
            watermark=datetime.fromisoformat(progress.eventTime["watermark"]),
        )
        self.reports.append(
            literal_table(self.reports.spark, [report], self.reports.schema)
        )
        return report

    def _readings_held(self, batch_id: int) -> int:
        """Count the readings in open windows after a batch, using the query's state store."""
        state = self.reports.spark.read.load(
            self._checkpoint, "statestore", batchId=batch_id
        )
        agg_buffers = state.select("value.*")
        # The avg and count aggregates each store a count field; for valid readings they are equal.
        count_column = f"_{agg_buffers.columns.index('count')}"
        renamed_df = agg_buffers.toDF(
            *(f"_{index}" for index in range(len(agg_buffers.columns)))
        )
        return renamed_df.agg(F.sum(count_column)).first()[0] or 0
