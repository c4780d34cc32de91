"""Streaming commands that consume the topic until stopped or until the backlog is processed."""

from __future__ import annotations

import json
from datetime import timedelta

from pyspark.sql import DataFrame

from gaugelake.cli.command import (
    Call,
    checkpoints_option,
    command,
    lake_options,
    option,
    rules_option,
    run_options,
    topic_options,
)
from gaugelake.jobs import platform
from gaugelake.operators.readings import get_valid_readings
from gaugelake.operators.windows import ALLOWED_LATENESS
from gaugelake.streaming import monitors
from gaugelake.streaming.ingest import ALL_ZONES, MAIN_ZONES, ZoneWriters
from gaugelake.streaming.live_tables import (
    DeduplicatedReadings,
    LatestState,
    LiveWindows,
)
from gaugelake.streaming.progress import MonitoredAveragesWriter
from gaugelake.streaming.resume import ResumableWriter, offset_log
from gaugelake.streaming.runner import await_all

_STREAM = (topic_options, lake_options, run_options, rules_option)


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


@command(
    *_STREAM,
    option(
        "--zones",
        nargs="+",
        choices=ALL_ZONES,
        default=MAIN_ZONES,
        help="the zones to fill",
    ),
    option(
        "--shared", action="store_true", help="let batch jobs write to the zones too"
    ),
    option(
        "--lateness",
        type=seconds,
        default=ALLOWED_LATENESS,
        help="seconds that a window waits",
    ),
    option(
        "--max-lead",
        type=seconds,
        help="seconds that a clock may be ahead, for the averages",
    ),
)
def ingest(call: Call) -> None:
    """Ingest into the raw, curated and consumption zones, and optionally the quarantine zone."""
    args = call.args
    writers = ZoneWriters(
        call.topic,
        call.lake,
        call.run,
        call.validation,
        args.shared,
        args.lateness,
        args.max_lead,
    )
    writers.run_all(args.zones)


@command(topic_options, lake_options, checkpoints_option, rules_option)
def ingest_and_report(call: Call) -> DataFrame:
    """Ingest the topic backlog into the curated zone, then report on the entire zone."""
    checkpoint_dir = call.ingest_run.checkpoint
    return platform.ingest_and_report(
        call.topic, call.lake, checkpoint_dir, call.validation
    )


@command(*_STREAM)
def ingest_distinct(call: Call) -> None:
    """Ingest deduplicated readings into a curated zone."""
    await_all(DeduplicatedReadings(call.lake).start(_read_valid_stream(call), call.run))


@command(
    *_STREAM,
    option(
        "--offsets", required=True, metavar="FOLDER", help="the log of saved positions"
    ),
    option(
        "--consumer",
        default=ResumableWriter.consumer,
        help="the writer's name in that log",
    ),
)
def resume(call: Call) -> None:
    """Resume curated zone ingestion from saved offsets, and continue committing offsets."""
    log = offset_log(call.spark, call.args.offsets)
    writer = ResumableWriter(call.topic, call.lake, log, call.args.consumer, call.rules)
    await_all(writer.start(call.run))


@command(*_STREAM)
def watch_averages(call: Call) -> None:
    """Write only the consumption zone, printing each batch's progress and dropped readings."""
    writer = MonitoredAveragesWriter(_read_valid_stream(call), call.lake, call.run)
    try:
        for progress in writer.follow():
            print(json.dumps(progress._asdict(), default=str), flush=True)
    finally:
        writer.query.stop()


@command(*_STREAM)
def live_averages(call: Call) -> None:
    """Maintain a table of five-minute averages, including open windows."""
    await_all(LiveWindows(call.lake).start(_read_valid_stream(call), call.run))


@command(
    *_STREAM,
    option(
        "--buckets",
        type=int,
        default=LatestState.buckets,
        help="folders; fixed once chosen",
    ),
)
def latest_state(call: Call) -> None:
    """Maintain a table of the latest reading for each source and sensor."""
    await_all(
        LatestState(call.lake, call.args.buckets).start(
            _read_valid_stream(call), call.run
        )
    )


@command(*_STREAM)
def trends(call: Call) -> None:
    """Write each sensor's mean and anomaly rate over 15-minute windows with a 5-minute slide."""
    await_all(
        monitors.start_trends(_read_valid_stream(call), call.lake, call.run).query
    )


@command(*_STREAM)
def sessions(call: Call) -> None:
    """Write the activity sessions of each source."""
    await_all(
        monitors.start_sessions(_read_valid_stream(call), call.lake, call.run).query
    )


@command(*_STREAM)
def alerts(call: Call) -> None:
    """Write an alert when multiple sensors from one source have concurrent anomalies."""
    await_all(
        monitors.start_alerts(
            _read_valid_stream(call), call.lake, call.run, call.rules
        ).query
    )


@command(*_STREAM)
def deviations(call: Call) -> None:
    """Write readings that deviate from their source's history in the curated zone."""
    history = call.lake.curated.read()
    await_all(
        monitors.start_deviations(
            _read_valid_stream(call), history, call.lake, call.run
        ).query
    )


def _read_valid_stream(call: Call) -> DataFrame:
    return get_valid_readings(call.topic.stream(), call.validation)
