"""Batch commands that publish records and backfill, repair or rewrite lake zones."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from gaugelake.cli.command import (
    Call,
    checkpoints_option,
    command,
    csv_option,
    lake_options,
    option,
    rules_option,
    topic_name_option,
    topic_options,
)
from gaugelake.functions.clock import HOUR
from gaugelake.jobs import (
    compaction,
    consumption,
    curation,
    publishing,
    retention,
    service,
)
from gaugelake.jobs.daily_statistics import DailyStatistics
from gaugelake.jobs.maintenance import maintain_lake
from gaugelake.operators.readings import RECORD_ID
from gaugelake.sources.copies import new_copy
from gaugelake.sources.exports import read_export
from gaugelake.sources.lake import Lake
from gaugelake.streaming.ingest import ALL_ZONES, ZoneWriters

_NEW_LAKE = option(
    "--to", required=True, metavar="ROOT", help="the lake that gets the new zone"
)
_FILE_BYTES = option(
    "--file-bytes",
    type=int,
    default=compaction.TARGET_FILE_BYTES,
    help="size to aim at",
)


@command(
    option("body", help="JSON with sensor, value and unit"), topic_options, rules_option
)
def post(call: Call) -> dict[str, object]:
    """Publish one reading with the current timestamp and return its partition and offset."""
    return service.post(call.topic, call.args.body, call.rules)


@command(
    option("posts", help="Parquet log of posts"),
    topic_options,
    rules_option,
    csv_option,
)
def publish(call: Call) -> DataFrame:
    """Publish valid posts and return each request's outcome, partition and offset."""
    posts = read_export(call.spark, "reading_posts", call.args.posts)
    receipts = publishing.publish_with_receipts(posts, call.topic, call.rules)
    return receipts.select(
        "request_id", "outcome", "status", "sensor", "value", *RECORD_ID
    )


@command(lake_options, topic_options)
def republish(call: Call) -> None:
    """Publish the whole curated zone to a topic for replay."""
    publishing.republish_history(call.lake.curated.read(), call.topic)


@command(topic_options, lake_options, rules_option)
def quarantine(call: Call) -> None:
    """Quarantine each corrupt or suspect topic record once, along with the reason."""
    curation.quarantine_records(call.topic.read(), call.lake, call.validation)


@command(lake_options, topic_name_option, rules_option, csv_option)
def replay_quarantine(call: Call) -> DataFrame:
    """Recover readings rejected only for a spelling variant, quoted number or unit mismatch."""
    return curation.replay_quarantine(call.lake, call.validation)


@command(topic_options, lake_options, rules_option)
def merge(call: Call) -> None:
    """Insert topic readings that are missing from the curated zone."""
    curation.merge_topic(call.topic.read(), call.lake.curated, call.validation)


@command(lake_options, topic_name_option, csv_option)
def repair(call: Call) -> DataFrame:
    """Restore missing curated readings from the raw zone."""
    return curation.repair_from_raw(call.lake.raw.read(), call.lake.curated)


@command(lake_options, topic_name_option, _NEW_LAKE)
def rebuild(call: Call) -> None:
    """Replay the raw zone into the target lake's curated zone."""
    curation.rebuild_from_raw(call.lake, _get_target_lake(call).curated)


@command(lake_options, _NEW_LAKE, rules_option)
def reflag(call: Call) -> None:
    """Copy the curated zone, recomputing anomaly flags with the current rules."""
    source_zone = call.lake.curated.with_stored_columns()
    with new_copy(source_zone, _get_target_lake(call).curated.path) as (
        source_df,
        target_zone,
    ):
        curation.recompute_anomaly_flags(source_df, call.rule_table, target_zone)


@command(
    lake_options,
    _NEW_LAKE,
    topic_name_option,
    option("--zone", choices=ALL_ZONES, default="curated", help="the zone to compact"),
    _FILE_BYTES,
    csv_option,
)
def compact(call: Call) -> DataFrame:
    """Write a compacted copy of a zone and verify the rows in each partition."""
    source_zone, target_zone = (
        lake.zones[call.args.zone] for lake in (call.lake, _get_target_lake(call))
    )
    return compaction.compact(source_zone, target_zone.path, call.args.file_bytes).drop(
        "folder"
    )


@command(
    topic_options,
    lake_options,
    checkpoints_option,
    _NEW_LAKE,
    rules_option,
    _FILE_BYTES,
    csv_option,
)
def maintain(call: Call) -> DataFrame:
    """Compact and repair all zones of a stopped ingest job, which can then resume on the copy."""
    writers = ZoneWriters(call.topic, call.lake, call.ingest_run, call.validation)
    return maintain_lake(writers, _get_target_lake(call), call.args.file_bytes)


@command(
    lake_options,
    topic_name_option,
    _NEW_LAKE,
    option(
        "--hours",
        type=float,
        default=retention.RETENTION_PERIOD / HOUR,
        help="how long lines stay",
    ),
    csv_option,
)
def expire_raw(call: Call) -> DataFrame:
    """Copy the raw zone, excluding expired lines whose readings exist in the curated zone."""
    lake = call.lake
    retention_period = timedelta(hours=call.args.hours)
    target_path = _get_target_lake(call).raw.path
    return retention.expire_raw_lines(
        lake.raw, lake.curated.read(), target_path, retention_period
    )


@command(topic_options, lake_options, rules_option)
def backfill_sensors(call: Call) -> None:
    """Replay the topic for the sensors that have a rule but no rows in the curated zone."""
    zone = call.lake.curated
    curation.backfill_new_sensors(call.topic.read(), call.rule_table, zone.read(), zone)


@command(lake_options)
def backfill_windows(call: Call) -> None:
    """Backfill the consumption zone's window aggregates from the whole curated zone."""
    consumption.backfill_windows(call.lake.curated.read(), call.lake.consumption)


@command(
    topic_options,
    lake_options,
    rules_option,
    option(
        "--history",
        metavar="PATH",
        help="curated rows from before the topic's oldest record",
    ),
)
def update_daily_stats(call: Call) -> None:
    """Update the daily statistics table with the records that arrived on each completed day."""
    statistics = DailyStatistics(call.lake)
    if call.args.history:
        statistics.load_history(
            read_export(call.spark, "archived_readings", call.args.history)
        )
    statistics.apply_finished_days(call.topic.read(), call.rules)


@command(
    lake_options,
    option(
        "--checkpoints",
        metavar="ROOT",
        help="the ingest job's, to see what it has closed",
    ),
    csv_option,
)
def repair_windows(call: Call) -> DataFrame:
    """Update closed windows with late-arriving readings from the curated zone."""
    closed_until = None
    if call.args.checkpoints:
        closed_until = (
            call.ingest_run.part("consumption").progress(call.spark).closed_until()
        )
    readings = call.lake.curated.read()
    return consumption.repair_late_windows(
        readings, call.lake.consumption, closed_until
    )


def _get_target_lake(call: Call) -> Lake:
    return replace(call.lake, root=call.args.to)
