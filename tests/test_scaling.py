"""Tests for scalability on large tables: scan pruning, skew handling and broadcast limits."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    when,
)

from gaugelake.jobs import compaction, inserts
from gaugelake.models import thresholds
from gaugelake.operators import (
    delays,
    lateness,
    lookups,
    offsets,
    reads,
    reports,
    series,
    zones,
)
from gaugelake.operators.duplicates import CURATED_DEDUP_KEYS
from gaugelake.operators.ordering import with_running_aggregate
from gaugelake.operators.readings import decode_records, get_valid_readings
from gaugelake.plans import (
    analytics_sql,
    ingest,
    ingest_sql,
    learning_sql,
    live,
    live_sql,
    quality_sql,
    topic,
    topic_sql,
    upkeep,
    upkeep_sql,
)
from gaugelake.session import session_settings
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import READING_COLUMNS
from gaugelake.sources.literals import literal_table
from tests.builders import MINUTES_PER_DAY, START, curated, reading
from tests.comparing import assert_matches_sql, sorted_rows


@pytest.fixture
def plan_text(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def awkward(spark, awkward_tables):
    return ExportReader(spark, awkward_tables)


def test_month_and_date_range_filters_prune_partitions(spark, lake):
    days = [-28, -27, -26, 4, 5]
    rows = [reading(day * MINUTES_PER_DAY) for day in days] + [
        reading(sensor="humidity")
    ]
    lake.curated.create(curated(spark, rows))
    # Corrupt the files that should be pruned, so opening any of them fails.
    for pruned_glob in ("*humidity/*/*/*", "*/*/month=4/day=29", "*/*/month=6/*"):
        next(Path(lake.curated.path).glob(f"{pruned_glob}/*.parquet")).write_bytes(
            b"not parquet"
        )
    curated_df = lake.curated.read()
    assert reports.filter_by_month(curated_df, "temperature", 2026, 5).count() == 2
    cross_month_df = reports.filter_by_date_range(
        curated_df, "temperature", date(2026, 4, 30), date(2026, 5, 1)
    )
    assert sorted_rows(cross_month_df, "month", "day") == [(4, 30), (5, 1)]


def test_payload_is_parsed_once_and_other_columns_are_pruned(awkward, plan_text):
    plan = plan_text(
        get_valid_readings(awkward.records()).filter("is_anomaly").select("event_time")
    )
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<record_value:binary>" in plan and "Python" not in plan


def test_recent_anomalies_pushes_down_filter_and_limits_before_shuffle(
    awkward, plan_text
):
    plan = plan_text(reads.query_recent_anomalies(awkward.history(), "humidity"))
    assert "EqualTo(is_anomaly,true)" in plan
    assert "WindowGroupLimit" in plan and "10, Partial" in plan


def test_starting_offsets_are_pushed_down_to_scan(awkward, plan_text):
    plan = plan_text(awkward.topic().read(start={1: 500}))
    assert (
        "And(EqualTo(record_partition,1),GreaterThanOrEqual(record_offset,500))" in plan
    )


def test_skewed_arrival_batch_is_spread_across_partitions(spark, monkeypatch):
    batch = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100).alias("batch")
    time = timestamp_seconds("id").alias("t")
    arrivals_df = spark.range(9000, numPartitions=12).select(batch, time)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": "12"}
    ):
        assignments = sorted_rows(
            lateness._with_prior_max_time(arrivals_df, "t").select(
                "batch", spark_partition_id()
            )
        )
    hot_partitions = [partition_id for batch, partition_id in assignments if batch == 0]
    assert max(map(hot_partitions.count, set(hot_partitions))) < len(hot_partitions) / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_null_keys_and_mixed_key_types(
    spark, how
):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id")).cast("int")
    skewed_df = spark.range(900, numPartitions=6).withColumn("key", key)
    lookup_rows = [(n, str(n)) for n in (None, 7, 2**40, *range(500))]
    lookup_df = literal_table(spark, lookup_rows, "key long, name string")
    salted_df = lookups.join_salted(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.dtypes == unsalted_df.dtypes and sorted_rows(
        salted_df
    ) == sorted_rows(unsalted_df)


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_dedup_scan_stays_bounded_when_table_grows_tenfold(spark, lake):
    def build_readings(ids_df):
        event_time = timestamp_millis(unix_millis(lit(START)) + col("id") * 100)
        defaults = {name: lit(value) for name, value in zip(READING_COLUMNS, reading())}
        return zones.curated_rows(
            ids_df.withColumns({**defaults, "event_time": event_time})
        )

    scanned_counts = []
    for size in (50_000, 500_000):
        zone = replace(lake.curated.at(f"{lake.root}/{size}"), order_by=("event_time",))
        zone.create(build_readings(spark.range(size)))
        batch_df = build_readings(
            literal_table(spark, [(5,), (size - 1,), (size,)], "id long")
        )
        new_df = inserts.find_absent(zone, batch_df, CURATED_DEDUP_KEYS)
        scanned_counts.append(count_scanned_rows(new_df))
        assert new_df.count() == 1
    assert 0 < scanned_counts[1] <= 1.5 * scanned_counts[0]


def test_broadcast_prefilter_is_skipped_when_footers_show_small_table(
    spark, lake, plan_text
):
    batch_df = curated(spark, [reading(minute) for minute in range(10)])
    lake.curated.create(batch_df)
    # Corrupt the file so that only its footer is readable.
    file = next(Path(lake.curated.path).rglob("part-*.parquet"))
    content = file.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    file.with_name(f".{file.name}.crc").unlink()
    assert "Broadcast" not in plan_text(
        inserts.find_absent(lake.curated, batch_df, CURATED_DEDUP_KEYS)
    )


@pytest.mark.parametrize(("minute", "sifted"), [(0, True), (None, True), (1, False)])
def test_broadcast_prefilter_requires_many_existing_rows_in_batch_time_range(
    spark, lake, plan_text, minute, sifted
):
    lake.curated.create(curated(spark, [reading(0), reading(None)] * 8 + [reading(1)]))
    batch_df = curated(spark, [reading(minute), reading(minute, source=None)])
    new_df = inserts.find_absent(lake.curated, batch_df, CURATED_DEDUP_KEYS)
    assert ("Broadcast" in plan_text(new_df)) == sifted
    assert sorted_rows(new_df, "source") == [(None,)]


def test_compaction_counts_output_rows_from_parquet_footers(
    spark, lake, plan_text, monkeypatch
):
    lake.curated.create(curated(spark, [reading(), reading(None)]))
    original_materialize = compaction.materialize
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_text(df))
        return original_materialize(df)

    monkeypatch.setattr(compaction, "materialize", capture_plan_and_materialize)
    compaction.compact(lake.curated, f"{lake.root}/compacted")
    assert "PushedAggregation: [COUNT(*)]" in plans[-1]
    assert "Join" not in plans[-1] and "content" not in plans[-1]


def test_restart_does_not_reread_counted_raw_files(spark, sample_tables, monkeypatch):
    original_run_ingest = ingest.run_ingest
    corrupted_files = set()

    def corrupt_then_ingest(topic, root, *args):
        for file in Path(root).glob("raw/**/part-*.json"):
            # Corrupt the file so that reading it fails checksum validation.
            file.write_bytes(bytes(file.stat().st_size))
            corrupted_files.add(file)
        original_run_ingest(topic, root, *args)

    monkeypatch.setattr(ingest, "run_ingest", corrupt_then_ingest)
    sizes_df = ingest.three_zone_restart(spark, sample_tables)
    assert corrupted_files
    assert_matches_sql(sizes_df, ingest_sql.THREE_ZONE_RESTART, sample_tables)


def test_duplicates_are_detected_when_time_range_count_is_capped(
    spark, lake, monkeypatch
):
    existing_rows = [
        reading(minute) for minute in (None, -3000, 0, 0.5, 7, 300, 301, 700)
    ]
    lake.curated.create(curated(spark, existing_rows))
    monkeypatch.setattr(inserts, "_TIME_RANGES", 3)
    batch_df = curated(spark, [*existing_rows, reading(8)])
    new_df = inserts.find_absent(lake.curated, batch_df, CURATED_DEDUP_KEYS)
    assert sorted_rows(new_df) == sorted_rows(curated(spark, [reading(8)]))


def test_lookup_too_large_to_broadcast_salts_only_hot_key(
    spark, monkeypatch, plan_text
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100)
    skewed_df = spark.range(9000, numPartitions=12).select(key.alias("key"))
    lookup_df = literal_table(
        spark, [(n, f"name {n}") for n in range(90)], "key bigint, name string"
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": "12"}
    ):
        broadcast_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], "left")
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
        salted_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], "left")
        assert "SortMergeJoin" in plan_text(
            salted_df
        ) and "SortMergeJoin" not in plan_text(broadcast_df)
        assert sorted_rows(salted_df) == sorted_rows(broadcast_df)
        assignments = sorted_rows(salted_df.select("key", spark_partition_id()))
    hot_partitions = [partition_id for key, partition_id in assignments if key == 0]
    assert max(map(hot_partitions.count, set(hot_partitions))) < len(hot_partitions) / 2
    assert len({assignment for assignment in assignments if assignment[0] != 0}) == 99


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(topic.rules_join, topic_sql.RULES_JOIN, id="rules"),
        pytest.param(topic.consumer_backlog, topic_sql.CONSUMER_BACKLOG, id="backlog"),
        pytest.param(upkeep.archive_reflag, upkeep_sql.ARCHIVE_REFLAG, id="reflag"),
        pytest.param(
            ingest.resume_from_offsets, ingest_sql.RESUME_FROM_OFFSETS, id="resume"
        ),
        pytest.param(
            live.baseline_deviation_stream,
            live_sql.BASELINE_DEVIATION_STREAM,
            id="live",
        ),
    ],
)
def test_result_is_the_same_without_broadcast(
    spark, awkward_tables, monkeypatch, plan, statement
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(plan(spark, awkward_tables), statement, awkward_tables)


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = curated(spark, [reading(n / 100, n / 7) for n in range(8000)]).repartition(4)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        lake.curated.create(df)
    assert len(lake.curated.read().inputFiles()) > 1


@pytest.mark.parametrize(("limit", "sifted"), [(4, True), (3, False)])
def test_only_small_batches_are_broadcast(
    spark, lake, monkeypatch, plan_text, limit, sifted
):
    existing_rows = [reading(0), reading(None, source=None)]
    lake.curated.create(
        curated(spark, existing_rows + [reading(source=str(n)) for n in range(18)])
    )
    batch_df = curated(spark, [*existing_rows, reading(1), reading(1)])
    monkeypatch.setattr(inserts, "MAX_SIFTING_ROWS", limit)
    new_df = inserts.find_absent(lake.curated, batch_df, CURATED_DEDUP_KEYS)
    assert ("Broadcast" in plan_text(new_df)) == sifted
    assert sorted_rows(new_df) == sorted_rows(curated(spark, [reading(1)]))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_total_accumulates_across_blocks(spark, inclusive):
    df = spark.range(40).withColumn("odd", col("id") % 2)
    block = floor(col("id") / 7)
    totals_df = with_running_aggregate(
        df,
        "total",
        F.sum,
        "id",
        groups=["odd"],
        order=["id"],
        block=block,
        inclusive=inclusive,
    )
    frame_ids = {n: range(n % 2, n + inclusive, 2) for n in range(40)}
    expected = [(n, sum(ids) if ids else None) for n, ids in frame_ids.items()]
    assert sorted_rows(totals_df, "id", "total") == expected


@pytest.mark.parametrize("block", [timedelta(minutes=7), timedelta(hours=2)])
def test_run_detection_is_independent_of_block_size(awkward, block):
    stuck_runs_df = series.stuck_runs(awkward.history(), block=block)
    assert_matches_sql(stuck_runs_df, quality_sql.STUCK_SENSOR_RUNS, awkward.folder)
    episodes_df = series.anomaly_episodes(awkward.history(), block=block)
    assert_matches_sql(episodes_df, analytics_sql.ANOMALY_EPISODES, awkward.folder)


def test_exact_percentile_is_independent_of_bucket_width(awkward):
    lag_df = delays.hourly_lag(get_valid_readings(awkward.records()), band_millis=1000)
    assert_matches_sql(lag_df, topic_sql.INGEST_LAG, awkward.folder)


def test_consumer_lag_is_independent_of_block_size(awkward):
    lag_df = offsets.compute_consumer_lag(
        awkward.commits(), awkward.records(), block_offsets=7
    )
    assert_matches_sql(lag_df, topic_sql.CONSUMER_BACKLOG, awkward.folder)


def test_learned_thresholds_are_independent_of_bucketing(spark, sample_tables):
    thresholds_df = thresholds.learn_thresholds(
        decode_records(ExportReader(spark, sample_tables).records()), 40
    )
    assert_matches_sql(thresholds_df, learning_sql.LEARNED_THRESHOLDS, sample_tables)
