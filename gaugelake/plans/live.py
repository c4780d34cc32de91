"""Streaming plans for live tables, monitoring and alerting."""

from __future__ import annotations

from datetime import timedelta
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.readings import get_valid_readings
from gaugelake.plans.workspace import (
    IMMEDIATE_TRIGGER,
    create_empty_lake,
    replay_deliveries,
    running,
    create_stream_run,
)
from gaugelake.sources.deliveries import DeliverySimulator
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import WINDOW_COLUMNS, Lake
from gaugelake.streaming import monitors
from gaugelake.streaming.live_tables import LatestState, LiveWindows
from gaugelake.streaming.progress import MonitoredAveragesWriter
from gaugelake.streaming.runner import DEFAULT_TRIGGER, await_all

# Ingestion-time interval covered by each replayed batch.
BATCH_PERIOD = timedelta(days=3)


def window_upsert_stream(
    spark: SparkSession, tables_dir: str, period: timedelta = BATCH_PERIOD
) -> DataFrame:
    """Replay the topic in batches, upserting five-minute averages into a live table."""
    lake = create_empty_lake(spark)
    simulator, readings = _build_replay_stream(tables_dir, period, lake)
    live_windows = LiveWindows(lake)
    replay_deliveries(
        simulator,
        live_windows.start(readings, create_stream_run(lake, IMMEDIATE_TRIGGER)),
    )
    return live_windows.table.read().select(*WINDOW_COLUMNS)


def latest_state_stream(
    spark: SparkSession, tables_dir: str, period: timedelta = BATCH_PERIOD
) -> DataFrame:
    """Replay the topic in batches into a table of the latest reading per source and sensor."""
    lake = create_empty_lake(spark)
    simulator, readings = _build_replay_stream(tables_dir, period, lake)
    state = LatestState(lake)
    replay_deliveries(
        simulator, state.start(readings, create_stream_run(lake, IMMEDIATE_TRIGGER))
    )
    return state.read()


def live_trigger_windows(
    spark: SparkSession,
    tables_dir: str,
    period: timedelta = timedelta(days=4),
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the five-minute aggregation with one batch per trigger and return its progress reports."""
    lake = create_empty_lake(spark)
    simulator, readings = _build_replay_stream(tables_dir, period, lake)
    pending_batches = simulator.release_each()
    # The first micro-batch starts immediately; later ones follow the trigger interval.
    first_batch = list(islice(pending_batches, 1))
    writer = MonitoredAveragesWriter(readings, lake, create_stream_run(lake, trigger))
    with running(writer.query):
        nonempty_batch_reports = (
            report for report in writer.follow() if report.records
        )
        for _ in chain(first_batch, pending_batches):
            next(nonempty_batch_reports)
    return writer.reports.read()


def sliding_averages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream per-sensor averages over fifteen-minute windows that slide every five minutes."""
    lake = create_empty_lake(spark)
    return _run_monitor(
        monitors.start_trends(
            _read_valid_stream(spark, tables_dir), lake, create_stream_run(lake)
        )
    )


def source_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the closed session windows for each source."""
    lake = create_empty_lake(spark)
    return _run_monitor(
        monitors.start_sessions(
            _read_valid_stream(spark, tables_dir), lake, create_stream_run(lake)
        )
    )


def multi_sensor_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit an alert when a source has anomalies on multiple sensors in the same window."""
    lake = create_empty_lake(spark)
    return _run_monitor(
        monitors.start_alerts(
            _read_valid_stream(spark, tables_dir), lake, create_stream_run(lake)
        )
    )


def baseline_deviation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings that are outliers relative to their source's historical baseline."""
    lake = create_empty_lake(spark)
    history = ExportReader(spark, tables_dir).history()
    readings = _read_valid_stream(spark, tables_dir)
    return _run_monitor(
        monitors.start_deviations(readings, history, lake, create_stream_run(lake))
    )


def _read_valid_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_valid_readings(ExportReader(spark, tables_dir).topic().stream())


def _build_replay_stream(
    tables_dir: str, period: timedelta, lake: Lake
) -> tuple[DeliverySimulator, DataFrame]:
    records = ExportReader(lake.spark, tables_dir).records()
    simulator = DeliverySimulator.every(period, records, f"{lake.root}/topic")
    return simulator, get_valid_readings(simulator.topic.stream())


def _run_monitor(monitor: monitors.Monitor) -> DataFrame:
    await_all(monitor.query)
    return monitor.findings()
