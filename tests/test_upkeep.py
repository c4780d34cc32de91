"""Tests that zone maintenance jobs are idempotent and leave unrelated data unchanged."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract

from gaugelake.jobs import compaction, curation, retention
from gaugelake.jobs.daily_statistics import DailyStatistics
from gaugelake.jobs.maintenance import maintain_lake
from gaugelake.operators import zones
from gaugelake.operators.readings import get_valid_readings
from gaugelake.plans import upkeep, upkeep_sql
from gaugelake.rules import STANDARD_RULES, TEMPERATURE, SensorRule
from gaugelake.sources.copies import READY_MARKER
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.literals import literal_table
from gaugelake.sources.rule_table import rules_as_table
from gaugelake.sources.storage import Location
from gaugelake.streaming.ingest import ZoneWriters
from tests.builders import (
    MINUTES_PER_DAY,
    START,
    at,
    curated,
    data_files,
    payload,
    reading,
)
from tests.comparing import assert_matches_sql, sorted_rows
from tests.crashes import crash_in, delete_last_commit

YESTERDAY = -MINUTES_PER_DAY
LAST_MONTH = -30 * MINUTES_PER_DAY


def test_merge_retry_after_crash_neither_loses_nor_duplicates_rows(spark, feed, lake):
    zone = lake.curated
    zone.create(
        curated(spark, [reading(0, 20.0), reading(0, 20.0), reading(LAST_MONTH, 21.0)])
    )
    files_before = data_files(zone.path)
    records = feed.send(
        payload(0, 20), payload(1, 22), payload(1, 22), payload(YESTERDAY, 23)
    )
    with crash_in(Location, "move_to", on_call=2):
        curation.merge_topic(records, zone)
    curation.merge_topic(records, zone)
    files_after = data_files(zone.path)
    assert sorted_rows(zone.read(), "value") == [
        (20.0,),
        (20.0,),
        (21.0,),
        (22.0,),
        (23.0,),
    ]
    assert files_before.items() <= files_after.items()

    curation.merge_topic(records, zone)
    assert data_files(zone.path) == files_after


def test_repair_restores_missing_reading_exactly_once(spark, feed, lake):
    lake.curated.create(curated(spark, [reading(0, 20.0)]))
    raw_df = zones.raw_rows(
        get_valid_readings(feed.send(payload(0, 20), *[payload(1, 40)] * 2))
    )
    restored_df = curation.repair_from_raw(raw_df, lake.curated)
    assert sorted_rows(restored_df, "value", "is_anomaly") == [(40.0, True)]
    assert curation.repair_from_raw(raw_df, lake.curated).isEmpty()
    assert sorted_rows(lake.curated.read(), "value") == [(20.0,), (40.0,)]


def test_repair_compares_raw_json_only_for_missing_readings(
    spark, feed, lake, monkeypatch
):
    lake.curated.create(curated(spark, [reading(n, 20.0) for n in range(50)]))
    feed.send(
        *(payload(n, 20) for n in range(50)), payload(0, 21, source=None, unit="first")
    )
    records = feed.send(payload(0, 21, source=None, unit="again"), arrival=at(90))
    original_find_absent = curation.find_absent
    raw_json_counts = []

    def find_absent_spy(zone, candidates, *keys):
        raw_json_counts.append(
            candidates.count() if "raw_json" in candidates.columns else 0
        )
        return original_find_absent(zone, candidates, *keys)

    monkeypatch.setattr(curation, "find_absent", find_absent_spy)
    restored_df = curation.repair_from_raw(
        zones.raw_rows(get_valid_readings(records)), lake.curated
    )
    assert sorted_rows(restored_df, "value", "source", "unit") == [
        (21.0, None, "first")
    ]
    assert sum(raw_json_counts) == 2


def test_rebuild_overwrites_partitions_and_stores_malformed_lines_separately(
    spark, lake
):
    # The second line is intentionally truncated.
    lines = ['{"sensor":"dewpoint","value":1}', '{"sensor":"dewpoint","val']
    raw_df = literal_table(
        spark, [(line, START) for line in lines], SCHEMAS["archived_raw_lines"]
    )
    lake.raw.create(zones.with_ingestion_partitions(raw_df))
    for _ in range(2):
        curation.rebuild_from_raw(lake, lake.curated)
    assert sorted_rows(lake.curated.read(), "sensor_type", "year") == [
        ("dewpoint", None)
    ]
    assert sorted_rows(lake.unreadable_raw.read(), "raw_json", "ingestion_ts") == [
        (lines[1], START)
    ]


def test_quarantine_stores_original_bytes_once_per_record(feed, lake):
    # The invalid bytes are synthetic test data.
    curation.quarantine_records(feed.send(b"\xff\x00", payload()), lake)
    curation.quarantine_records(feed.send(b"\xff\x00", None), lake)
    assert sorted_rows(
        lake.quarantine.read(), "record_offset", "record_value", "payload_bytes"
    ) == [
        (0, b"\xff\x00", 2),
        (2, b"\xff\x00", 2),
        (3, None, None),
    ]


def test_backfill_writes_only_new_sensor_partitions(spark, feed, lake):
    history_df = curated(spark, [reading()])
    zone = lake.curated
    zone.create(history_df)
    files_before = data_files(zone.path)
    rules_df = rules_as_table(
        spark, [TEMPERATURE, SensorRule("co2", "ppm", 350.0, 5e3, None, 1e3)]
    )
    records = feed.send(
        payload(), payload(value=1200, sensor="co2"), payload(sensor="co2")
    )
    for _ in range(2):
        curation.backfill_new_sensors(records, rules_df, history_df, zone)
    flags = sorted_rows(zone.read(), "sensor_type", "is_anomaly")
    assert flags == [("co2", True), ("temperature", False)]
    assert files_before.items() <= data_files(zone.path).items()


def test_recompute_anomaly_flags_accepts_its_own_output(spark, lake):
    zone = lake.curated
    rules_df = rules_as_table(spark, STANDARD_RULES)
    zone.create(
        curated(spark, [reading(value=40.0, flag=None), reading(value=99.0, flag=None)])
    )
    files_before = data_files(zone.path)
    first = curation.recompute_anomaly_flags(
        zone.read(), rules_df, zone.at(f"{lake.root}/first")
    )
    second = curation.recompute_anomaly_flags(
        first.read(), rules_df, first.at(f"{lake.root}/second")
    )
    flag_columns = ("is_anomaly", "is_corrupt", "flag_changed")
    assert sorted_rows(first.read(), *flag_columns) == [
        (None, True, False),
        (True, False, True),
    ]
    assert sorted_rows(second.read(), *flag_columns) == [
        (None, True, False),
        (True, False, False),
    ]
    assert data_files(zone.path) == files_before


def test_compaction_merges_small_files_splits_large_partitions_and_preserves_columns(
    spark, lake
):
    zone = lake.curated.with_columns(note="string")
    lake.curated.create(
        curated(spark, [reading(n / 100, n / 7) for n in range(20_000)])
    )
    for note in "abc":
        zone.append(curated(spark, [reading(None)]).withColumn("note", lit(note)))
    files_before = data_files(zone.path)
    compacted = zone.at(f"{lake.root}/compacted")

    report_df = compaction.compact(lake.curated, compacted.path, file_bytes=30_000)
    small, large = sorted_rows(report_df, "year", "files_before", "files_after")
    assert small == (None, 3, 1) and large[1] == 1 and large[2] > 2
    assert sorted_rows(compacted.read()) == sorted_rows(zone.read())
    assert Path(compacted.path, READY_MARKER).exists()
    assert data_files(zone.path) == files_before


def test_compaction_limits_rows_per_task(spark, lake, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 25, raising=False)
    readings = [
        reading(day * MINUTES_PER_DAY + n) for day in range(40) for n in range(10)
    ]
    lake.curated.create(curated(spark, readings))
    compacted = lake.curated.at(f"{lake.root}/compacted")
    report_df = compaction.compact(lake.curated, compacted.path)
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    assert (
        compacted.read().groupBy(task_id).count().agg(F.max("count")).first()[0]
        < 25 + 10
    )
    assert sorted_rows(report_df, "files_after") == [(1,)] * 40
    assert sorted_rows(compacted.read()) == sorted_rows(lake.curated.read())


def test_raw_compaction_compresses_files_and_sizes_them_by_uncompressed_text(
    feed, lake
):
    records = feed.send(*(payload(n / 100) for n in range(1000)))
    lake.raw.create(zones.raw_rows(get_valid_readings(records)))
    first, second = (lake.raw.at(f"{lake.root}/{name}") for name in ("once", "twice"))
    assert sorted_rows(compaction.compact(lake.raw, first.path), "files_after") == [
        (1,)
    ]
    bytes_before, bytes_after = (
        sum(map(len, data_files(zone.path).values())) for zone in (lake.raw, first)
    )
    assert bytes_after < bytes_before / 5
    assert (
        compaction.compact(first, second.path, file_bytes=bytes_before // 5)
        .first()
        .files_after
        > 2
    )
    assert (
        sorted_rows(first.read())
        == sorted_rows(second.read())
        == sorted_rows(lake.raw.read())
    )


def test_compaction_does_not_publish_output_with_missing_row(spark, lake, monkeypatch):
    lake.curated.create(curated(spark, [reading(value=20.0), reading(value=21.0)]))
    monkeypatch.setattr(
        compaction, "_deal_into_files", lambda df, _: df.filter("value = 20")
    )
    with pytest.raises(RuntimeError, match="had 2 rows and has 1"):
        compaction.compact(lake.curated, f"{lake.root}/compacted")
    assert not Path(lake.root, "compacted").exists()


@pytest.mark.parametrize("kept", ["year IS NOT NULL", "false"])
def test_compaction_does_not_publish_output_with_missing_partition(
    spark, lake, monkeypatch, kept
):
    lake.curated.create(curated(spark, [reading(), reading(None)]))
    monkeypatch.setattr(compaction, "_deal_into_files", lambda df, _: df.filter(kept))
    with pytest.raises(RuntimeError, match="had 1 rows and has None"):
        compaction.compact(lake.curated, f"{lake.root}/compacted")
    assert not Path(lake.root, "compacted").exists()


def test_compaction_counts_duplicates_and_handles_null_or_escaped_partition_values(
    spark, lake
):
    # The last sensor name is synthetic, chosen to require escaping in the partition path.
    readings = [
        reading(),
        reading(),
        reading(None, sensor=None, source=None),
        reading(sensor="a/{b} %"),
    ]
    for _ in range(2):
        lake.curated.append(curated(spark, readings))
    compacted = lake.curated.at(f"{lake.root}/compacted")
    assert sorted_rows(compaction.compact(lake.curated, compacted.path)) == [
        ("///", None, None, None, None, 2, 2, 1),
        ("a/{b} %/2026/5/27", "a/{b} %", 2026, 5, 27, 2, 2, 1),
        ("temperature/2026/5/27", "temperature", 2026, 5, 27, 4, 2, 1),
    ]
    assert sorted_rows(compacted.read()) == sorted_rows(lake.curated.read())


@pytest.mark.parametrize("name", ["raw", "curated"])
def test_compaction_handles_empty_zone(lake, name):
    zone = lake.zones[name]
    zone.create(zone.read())
    assert compaction.compact(zone, f"{lake.root}/compacted").isEmpty()
    assert Path(lake.root, "compacted", READY_MARKER).exists()


def test_ingest_resumes_without_data_loss_after_default_lake_maintenance(
    feed, lake, run
):
    ingest = ZoneWriters(feed.topic, lake, run)
    new_lake = replace(lake, root=f"{lake.root}-new")
    for minutes in ([0, 60], [30, 61]):
        feed.send(*map(payload, minutes))
        ingest.run_all()
    # Simulate the raw writer getting one batch ahead and stopping before it commits that batch.
    feed.send(payload(62))
    ingest.run_all(["raw"])
    delete_last_commit(run.part("raw"))
    part_file = next(Path(lake.raw.path).rglob("part-*.json"))
    shutil.copy(part_file, part_file.with_name("part-unfinished.json"))

    with crash_in(compaction, "_deal_into_files", on_call=2):
        maintain_lake(ingest, new_lake)
    assert sorted_rows(maintain_lake(ingest, new_lake), "window_start") == [(at(30),)]
    assert maintain_lake(ingest, new_lake).isEmpty()
    assert len(data_files(new_lake.raw.path)) == 1

    feed.send(payload(63), payload(90))
    replace(ingest, lake=new_lake).run_all()
    expected_times = [(at(minute),) for minute in (0, 30, 60, 61, 62, 63, 90)]
    assert sorted_rows(new_lake.curated.read(), "event_time") == expected_times
    assert (
        sorted_rows(zones.decode_raw_lines(new_lake.raw.read()), "event_time")
        == expected_times
    )
    windows = sorted_rows(
        new_lake.consumption.read(), "window_start", "observation_count"
    )
    assert windows == [(at(0), 1), (at(30), 1), (at(60), 4)]
    with pytest.raises(ValueError, match="lacks batch"):
        ingest.run_all()


def test_maintenance_restores_records_that_expired_before_curated_ingest(
    feed, lake, run
):
    ingest = ZoneWriters(feed.topic, lake, run)
    new_lake = replace(lake, root=f"{lake.root}-new")
    feed.send(payload(0))
    ingest.run_all(["raw"])
    Path(feed.topic.path, "0.parquet").unlink()
    feed.send(payload(60))
    ingest.run_all()
    assert sorted_rows(maintain_lake(ingest, new_lake), "window_start", "action") == [
        (at(0), "insert")
    ]
    assert sorted_rows(new_lake.curated.read(), "event_time") == [(at(0),), (at(60),)]


def test_compaction_preserves_streaming_window_averages(spark, awkward_tables):
    report_df = upkeep.consumption_compaction(spark, awkward_tables)
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, upkeep_sql.COMPACTED_WINDOWS, awkward_tables)
    files_before, files_after = zip(
        *sorted_rows(report_df, "files_before", "files_after")
    )
    assert max(files_before) > 1 and set(files_after) == {1}


def test_retention_expires_only_old_lines_present_in_curated_zone(spark, feed, lake):
    feed.send(*[payload(0)] * 2, payload(1, source=None), payload(2), arrival=at(59))
    feed.send(payload(0), arrival=at(60))
    records = feed.send(payload(3), arrival=at(49 * 60))
    # The line is intentionally truncated.
    malformed_df = literal_table(
        spark, [('{"sensor":"te', START)], SCHEMAS["archived_raw_lines"]
    )
    raw_df = zones.raw_rows(get_valid_readings(records))
    lake.raw.create(raw_df.union(zones.with_ingestion_partitions(malformed_df)))
    history_df = curated(spark, [reading(0), reading(1, source=None)])
    retained = lake.raw.at(f"{lake.root}/1")
    first_report_df = retention.expire_raw_lines(lake.raw, history_df, retained.path)
    recent_partitions = [(at(60), False, 1, 1, 0, 0), (at(49 * 60), False, 1, 1, 0, 0)]
    assert sorted_rows(first_report_df) == [
        (at(0), True, 5, 2, 1, 1),
        *recent_partitions,
    ]
    second_report_df = retention.expire_raw_lines(
        retained, history_df, f"{lake.root}/2"
    )
    assert sorted_rows(second_report_df) == [
        (at(0), True, 2, 2, 1, 1),
        *recent_partitions,
    ]


def test_quarantine_replay_repairs_and_appends_readings_exactly_once(feed, lake):
    repairable = [payload(sensor=" Temperature "), *[payload(value="36.5")] * 2]
    repairable += [
        payload(0, 68, unit="F"),
        payload(0, 0.45675, sensor="humidity", unit="ratio"),
    ]
    unrepairable = [
        payload(value="2e1"),
        payload(value=40, unit="F", timestamp=1.5),
        b"made up junk",
    ]
    curation.quarantine_records(feed.send(*repairable, *unrepairable), lake)
    files_before = data_files(lake.quarantine.path)
    for _ in range(2):
        recovered_df = curation.replay_quarantine(lake)
    assert sorted_rows(
        recovered_df, "record_offset", "value", "unit", "is_anomaly"
    ) == [
        (0, 20.0, "C", False),
        (1, 36.5, "C", True),
        (2, 36.5, "C", True),
        (3, 20.0, "C", False),
        (4, 45.68, "%", False),
    ]
    assert (
        lake.curated.read().count() == 5
        and data_files(lake.quarantine.path) == files_before
    )


def test_rebuild_refuses_to_overwrite_data_not_written_by_a_rebuild(spark, feed, lake):
    lake.raw.create(zones.raw_rows(get_valid_readings(feed.send(payload(1)))))
    history_df = curated(spark, [reading(0)])
    appended_zone = lake.curated.at(f"{lake.root}/grown")
    lake.curated.create(history_df)
    curation.rebuild_from_raw(lake, appended_zone)
    appended_zone.append(history_df)
    for zone in (lake.curated, appended_zone):
        files_before = data_files(zone.path)
        with pytest.raises(ValueError, match="could destroy"):
            curation.rebuild_from_raw(lake, zone)
        assert data_files(zone.path) == files_before


def test_daily_statistics_apply_each_completed_arrival_day_exactly_once(
    spark, feed, lake
):
    DailyStatistics(lake).load_history(curated(spark, [reading(YESTERDAY, 20.0)]))
    DailyStatistics(lake).apply_finished_days(feed.send(payload(YESTERDAY, 30.0)))
    feed.send(payload(YESTERDAY, 40.0), arrival=at(MINUTES_PER_DAY))
    records = feed.send(
        payload(YESTERDAY, 45.0), arrival=datetime(2200, 1, 1, tzinfo=UTC)
    )
    for _ in range(2):
        DailyStatistics(lake).apply_finished_days(records)
    assert sorted_rows(DailyStatistics(lake).read()) == [
        ("temperature", date(2026, 5, 26), 3, 30.0, 20.0, 40.0, 1, date(2026, 5, 28))
    ]


def test_inventory_describes_every_partition(spark, awkward_tables):
    inventory_df = upkeep.lake_folder_inventory(spark, awkward_tables)
    contents_df = inventory_df.drop("data_files", "data_bytes")
    assert_matches_sql(contents_df, upkeep_sql.FOLDER_CONTENTS, awkward_tables)
    sizes = sorted_rows(inventory_df, "data_files", "data_bytes")
    assert sum(file_count for file_count, _ in sizes) == len(inventory_df.inputFiles())
    assert all(size > 0 for _, size in sizes)


def test_republished_history_decodes_to_the_same_readings(spark, awkward_tables):
    records = upkeep.archive_republish(spark, awkward_tables)
    assert_matches_sql(
        records.drop("payload"), upkeep_sql.REPUBLISHED_FIELDS, awkward_tables
    )
    field_names = ("sensor", "value", "unit", "timestamp", "source", "anomaly")
    for _, payload_json, *field_values in sorted_rows(records):
        expected_fields = [
            pair for pair in zip(field_names, field_values) if pair[1] is not None
        ]
        assert list(json.loads(payload_json).items()) == expected_fields
