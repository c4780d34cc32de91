"""Streaming queries that monitor valid readings and append results to lake tables exactly once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.clock import utc_date
from gaugelake.models.baselines import detect_outliers
from gaugelake.operators import windows
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names
from gaugelake.sources.lake import Lake
from gaugelake.sources.stored_table import StoredTable
from gaugelake.streaming.runner import StreamRun, start_append

_PARTITION_COLUMN = "event_month"


class Monitor(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: StoredTable

    def findings(self) -> DataFrame:
        """Return the results written so far, without the partition column."""
        return self.table.read().drop(_PARTITION_COLUMN)


def start_trends(readings: DataFrame, lake: Lake, config: StreamRun) -> Monitor:
    """Write each sensor's mean and anomaly rate over 15-minute windows sliding every 5 minutes."""
    trends = windows.compute_sliding_averages(windows.apply_watermark(readings))
    return _start_monitor(
        trends, "window_start", lake.use_case("sensor_trends"), config
    )


def start_sessions(readings: DataFrame, lake: Lake, config: StreamRun) -> Monitor:
    """Sessionize readings by source and write each session once an inactivity gap closes it."""
    with_source = readings.filter(col("source").isNotNull())
    sessions = windows.source_sessions(windows.apply_watermark(with_source))
    return _start_monitor(
        sessions, "first_event", lake.use_case("source_sessions"), config
    )


def start_alerts(
    readings: DataFrame, lake: Lake, config: StreamRun, rules: Rules = STANDARD_RULES
) -> Monitor:
    """Write an alert for each window in which multiple sensors of one source were anomalous."""
    alerts = windows.multi_sensor_alerts(
        windows.apply_watermark(readings), sensor_names(rules)
    )
    return _start_monitor(
        alerts, "window_start", lake.use_case("multi_sensor_alerts"), config
    )


def start_deviations(
    readings: DataFrame, history: DataFrame, lake: Lake, config: StreamRun
) -> Monitor:
    """Write readings that deviate from their source's baseline in ``history``, as read at startup."""
    deviations = detect_outliers(readings, history)
    path = lake.use_case("baseline_deviations")
    return _start_monitor(deviations, "event_time", path, config, stateless=True)


def _start_monitor(
    results: DataFrame,
    time_column: str,
    path: str,
    config: StreamRun,
    stateless: bool = False,
) -> Monitor:
    output_df = results.withColumn(
        _PARTITION_COLUMN, trunc(utc_date(time_column), "month")
    )
    table = StoredTable.for_rows(output_df, path, _PARTITION_COLUMN)
    return Monitor(start_append(output_df, table, config, stateless=stateless), table)
