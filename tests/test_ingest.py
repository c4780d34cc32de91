"""Tests for the ingest job: partition layout, restarts, late data and failure handling."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from gaugelake.functions.clock import DAY, HOUR
from gaugelake.jobs import platform
from gaugelake.jobs.compaction import compact
from gaugelake.jobs.zone_counts import ZoneCounter
from gaugelake.operators import lateness, zones
from gaugelake.operators.readings import get_valid_readings
from gaugelake.plans import live
from gaugelake.plans.shared_sql import build_batched_cte
from gaugelake.plans.workspace import IMMEDIATE_TRIGGER
from gaugelake.rules import SensorRule
from gaugelake.sources.csv_folder import read_csv
from gaugelake.sources.rule_table import rules_as_table
from gaugelake.streaming.ingest import ALL_ZONES, ZoneWriters
from gaugelake.streaming.progress import MonitoredAveragesWriter
from gaugelake.streaming.resume import ResumableWriter, offset_log
from gaugelake.streaming.runner import DEFAULT_TRIGGER, await_all
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    curated,
    data_files,
    list_data_folders,
    payload,
    reading,
)
from tests.comparing import sorted_rows, run_sql
from tests.crashes import delete_last_commit


def test_each_zone_is_partitioned_by_its_own_time_column(feed, lake, run):
    feed.send(
        payload(-MINUTES_PER_DAY),
        payload(),
        payload(timestamp=2**63 - 1),
        b"made up junk",
    )
    ZoneWriters(feed.topic, lake, run).run_all()
    null_partition = "/".join(
        f"{column}=__HIVE_DEFAULT_PARTITION__" for column in ("year", "month", "day")
    )
    assert list_data_folders(lake.root) == {
        "raw/source=kafka/topic=sensor-events/year=2026/month=5/day=27/hour=8",
        "curated/domain=iot/sensor_type=temperature/year=2026/month=5/day=26",
        "curated/domain=iot/sensor_type=temperature/year=2026/month=5/day=27",
        f"curated/domain=iot/sensor_type=temperature/{null_partition}",
        "consumption/use_case=sensor_averages/sensor_type=temperature/year=2026/month=5",
    }

    # Uncommitted files, such as those left by a lost executor, are never read.
    committed_file = next(Path(lake.curated.path).rglob("*.snappy.parquet"))
    shutil.copy(
        committed_file, committed_file.with_name("part-unfinished.snappy.parquet")
    )
    assert lake.curated.read().count() == 3


@pytest.mark.parametrize("shared", [False, True])
def test_batch_replay_after_crash_is_idempotent(feed, lake, run, shared):
    writers = ZoneWriters(feed.topic, lake, run, shared=shared)
    feed.send(payload(1), payload(1), payload(8))
    writers.run_all()
    for zone in ("raw", "curated", "consumption"):
        delete_last_commit(run.part(zone))
    writers.run_all()
    assert sorted_rows(platform.zone_sizes(lake)) == [
        ("consumption", 1, 2),
        ("curated", 3, 3),
        ("raw", 3, 3),
    ]


def test_incremental_counts_include_duplicates_and_null_dates_but_not_uncommitted_files(
    feed, lake, run
):
    counter = ZoneCounter(lake)
    assert sorted_rows(counter.sizes(), "stored_rows", "readings") == [(0, 0)] * 3
    duplicates = [payload(1, source=None)] * 2
    for batch in (
        [None, b"made up junk"],
        [payload(timestamp=None)],
        duplicates,
        [payload(8)],
    ):
        feed.send(*batch)
        ZoneWriters(feed.topic, lake, run).run_all()
        for file in list(Path(lake.root).rglob("part-*")):
            shutil.copy(file, file.with_name(f"unfinished-{file.name}"))
        assert sorted_rows(counter.sizes()) == sorted_rows(platform.zone_sizes(lake))
    assert sorted_rows(counter.sizes()) == [
        ("consumption", 1, 2),
        ("curated", 4, 4),
        ("raw", 4, 4),
    ]


def test_zone_is_recounted_when_file_is_deleted_or_filename_is_reused(feed, lake):
    raw_df = zones.raw_rows(get_valid_readings(feed.send(payload())))
    counter = ZoneCounter(lake)

    def count_raw_rows():
        return counter.sizes().filter("zone = 'raw'").first().stored_rows

    lake.raw.create(raw_df)
    assert count_raw_rows() == 1
    file = next(Path(lake.raw.path).rglob("part-*"))
    shutil.copytree(file.parent, file.parent.with_name("hour=9"))
    assert count_raw_rows() == 2
    file.unlink()
    lake.raw.append(raw_df)
    assert count_raw_rows() == 2


def test_mismatched_lake_and_checkpoint_are_rejected_without_data_loss(feed, lake, run):
    feed.send(payload(value=20.0))
    ZoneWriters(feed.topic, lake, run).run_all(["curated"])
    with pytest.raises(ValueError, match="another checkpoint"):
        ZoneWriters(feed.topic, lake, run.part("new")).run_all(["curated"])

    feed.send(payload(value=21.0))
    empty_lake, outdated_lake = (
        replace(lake, root=f"{lake.root}-{name}") for name in ("empty", "outdated")
    )
    compact(lake.curated, outdated_lake.curated.path)
    ZoneWriters(feed.topic, lake, run).run_all(["curated"])
    for new_lake in (empty_lake, outdated_lake):
        with pytest.raises(ValueError, match="lacks batch 1"):
            ZoneWriters(feed.topic, new_lake, run).run_all(["curated"])
    assert sorted_rows(lake.curated.read(), "value") == [(20.0,), (21.0,)]


def test_stream_validates_against_large_rule_table(spark, feed, lake, run):
    rules = [
        SensorRule(f"probe {n}", "x", n, n + 1.0, None, n + 0.5) for n in range(300)
    ]
    readings = [
        ("probe 0", 0.25),
        ("probe 299", 299.75),
        ("probe 299", 5),
        ("probe 300", 300),
    ]
    feed.send(*(payload(value=value, sensor=sensor) for sensor, value in readings))
    ZoneWriters(feed.topic, lake, run, rules_as_table(spark, rules)).run_all(ALL_ZONES)
    assert sorted_rows(lake.curated.read(), "value", "is_anomaly") == [
        (0.25, False),
        (299.75, True),
    ]
    assert sorted_rows(lake.quarantine.read(), "reason") == [
        ("out_of_range",),
        ("unknown_sensor",),
    ]


@pytest.mark.parametrize("tasks", [4, 32])
def test_output_file_count_scales_with_partition_size_not_task_count(
    feed, lake, run, tasks
):
    hot_payloads = [payload(n / 100, 20 + n / 1000) for n in range(16_000)]
    for task in range(tasks):
        feed.send(*hot_payloads[task::tasks], payload(task, 50.0, sensor="humidity"))
    settings = {
        "spark.sql.files.minPartitionNum": str(tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    ZoneWriters(feed.topic, lake, replace(run, settings=settings)).run_all(["curated"])
    file_counts = Counter(path.split("/")[0] for path in data_files(lake.curated.path))
    assert (
        file_counts["sensor_type=humidity"] == 1
        and 2 <= file_counts["sensor_type=temperature"] <= 6
    )


@pytest.mark.parametrize(("max_lead", "counted"), [(None, 1), (HOUR, 2)])
def test_future_timestamp_closes_windows_unless_max_lead_is_set(
    feed, lake, run, max_lead, counted
):
    for minutes in ([1, MINUTES_PER_DAY], [2, 8]):
        feed.send(*map(payload, minutes))
        ZoneWriters(feed.topic, lake, run, max_lead=max_lead).run_all(["consumption"])
    assert sorted_rows(lake.consumption.read(), "observation_count") == [(counted,)]


def test_drops_are_attributed_to_clock_skew_only_for_otherwise_on_time_readings(feed):
    feed.send(
        payload(0), payload(60, source="fast"), payload(0.5, source="a little fast")
    )
    records_df = feed.send(payload(1), payload(-30), arrival=at(1))
    assert sorted_rows(lateness.fast_clocks(get_valid_readings(records_df))) == [
        ("a little fast", 1, 30_000, 0),
        ("fast", 1, 3_600_000, 1),
    ]


def test_open_windows_survive_restarts_and_closed_windows_are_immutable(
    feed, lake, run
):
    def send_and_process(*minutes):
        feed.send(*map(payload, minutes))
        job = MonitoredAveragesWriter(feed.readings(), lake, run)
        reports = list(job.follow())
        stored_rows = sorted_rows(
            lake.consumption.read(), "window_start", "observation_count"
        )
        return (
            stored_rows,
            sum(report.dropped_late for report in reports),
            reports[-1].open_windows,
        )

    assert send_and_process(1, 6.99) == ([], 0, 2)
    assert send_and_process(2, 7) == ([(at(0), 2)], 0, 1)
    assert send_and_process(3, 4.99, 5, 12) == ([(at(0), 2), (at(5), 3)], 2, 1)


def test_batch_replayed_after_crash_reports_correct_metrics(feed, lake, run):
    feed.send(payload(1), payload(2), payload(30))
    reports = list(MonitoredAveragesWriter(feed.readings(), lake, run).follow())
    delete_last_commit(run)
    (replayed,) = MonitoredAveragesWriter(feed.readings(), lake, run).follow()
    assert (replayed.batch_id, replayed.dropped_late, replayed.open_windows) == (
        reports[-1].batch_id,
        0,
        1,
    )


def test_long_running_query_stays_active_after_processing_backlog(feed, lake, run):
    feed.send(payload(1), b"made up junk")
    job = MonitoredAveragesWriter(
        feed.readings(), lake, replace(run, trigger=DEFAULT_TRIGGER)
    )
    try:
        first_report = next(job.follow())
        assert (first_report.records, first_report.readings, job.query.isActive) == (
            2,
            1,
            True,
        )
    finally:
        job.query.stop()


def test_batches_follow_trigger_interval(spark, awkward_tables):
    reports_df = live.live_trigger_windows(
        spark, awkward_tables, DAY, trigger="6 seconds"
    )
    _, *later_starts = (
        start.timestamp()
        for _, start in sorted_rows(reports_df, "batch_id", "started_at")
    )
    interval_ids = [start // 6 for start in later_starts]
    assert len(set(interval_ids)) == len(interval_ids) > 1 and later_starts[-1] % 6 < 1


def test_dropped_late_count_is_exact_across_many_windows(feed, lake, run):
    late_payloads = [payload(-5 * window) for window in range(1, 200_001)]
    for batch in ([payload(10)], [*late_payloads, payload(11)]):
        feed.send(*batch)
        job = MonitoredAveragesWriter(feed.readings(), lake, run)
        list(job.follow())
    totals_df = job.reports.read().agg(F.sum("readings"), F.sum("dropped_late"))
    assert totals_df.first() == (200_002, 200_000)


def test_batch_reports_account_for_every_record(spark, awkward_tables):
    reports_df = live.live_trigger_windows(
        spark, awkward_tables, period=DAY, trigger=IMMEDIATE_TRIGGER
    )
    expected = run_sql(
        f"""WITH {build_batched_cte("1 DAY")}
        SELECT (SELECT count(*) FROM decoded) AS records, (SELECT count(*) FROM valid) AS readings,
            count(*) FILTER (window_end <= seen - INTERVAL 2 MINUTE) AS dropped_late
        FROM batched""",
        awkward_tables,
    )
    totals_df = reports_df.agg(
        *(F.sum(name).alias(name) for name in expected.column_names)
    )
    assert totals_df.toArrow().to_pylist() == expected.to_pylist()


def test_writer_error_propagates_and_stops_all_queries(
    spark, feed, lake, run, monkeypatch
):
    original_curated_rows = zones.curated_rows
    error_expr = raise_error("disk full").cast("string")
    monkeypatch.setattr(
        zones,
        "curated_rows",
        lambda readings: original_curated_rows(readings).withColumn("unit", error_expr),
    )
    feed.send(payload())
    with pytest.raises(StreamingQueryException, match="disk full"):
        ZoneWriters(feed.topic, lake, replace(run, trigger=DEFAULT_TRIGGER)).run_all()
    assert spark.streams.active == []


def test_report_covers_history_and_stream_and_is_idempotent(spark, feed, lake, run):
    lake.curated.create(curated(spark, [reading(value=20.0, flag=None)]))
    feed.send(payload(value=40.0))
    for _ in range(2):
        report_df = platform.ingest_and_report(feed.topic, lake, run.checkpoint)
        assert sorted_rows(
            report_df, "row_count", "mean_value", "anomaly_rate_pct"
        ) == [(2, 30.0, 50.0)]


def test_resumed_writer_reports_expired_records_and_commits_offsets(
    spark, feed, lake, run
):
    log = offset_log(spark, f"{lake.root}/offsets")
    far_future = at(100 * 365 * MINUTES_PER_DAY)
    commits = [
        ("curated", 0, 500, at(0)),
        ("curated", 0, 90, far_future),
        ("raw", 0, 101, at(1)),
    ]
    log.create(spark.createDataFrame(commits, log.schema))
    feed.next_offset = 100
    feed.send(payload(1), payload(2), b"made up junk")
    writer = ResumableWriter(feed.topic, lake, log)

    await_all(writer.start(run.part("first")))
    schema = "consumer string, partition int, position int, oldest int, expired int"
    assert sorted_rows(read_csv(spark, writer.expiry_report, schema)) == [
        ("curated", 0, 90, 100, 10)
    ]

    await_all(writer.start(run.part("after losing the checkpoint")))
    assert sorted_rows(writer.table.read(), "record_offset") == [(100,), (101,)]
