"""Tests for stored tables, the commit log, CSV exports, scratch storage and Kafka column mapping."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gaugelake.rules import HUMIDITY, STANDARD_RULES
from gaugelake.session import session_settings
from gaugelake.sources import topic
from gaugelake.sources.csv_folder import export_csv, write_csv
from gaugelake.sources.journal import CommitLog
from gaugelake.sources.literals import literal_table
from gaugelake.sources.rule_table import collect_rules, rules_as_table
from gaugelake.sources.scratch import materialize, get_scratch_root
from gaugelake.sources.storage import Location
from gaugelake.sources.stored_table import StoredTable
from tests.builders import START, data_files
from tests.comparing import sorted_rows
from tests.crashes import crash_in


@pytest.fixture
def totals(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "totals"), {"key": "string", "n": "bigint"}, ("key",)
    )


def counts(spark, **counts_by_key):
    return literal_table(spark, counts_by_key.items(), "key string, n bigint")


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.sum("n").alias("n"))


def test_partition_lookup_handles_nulls_and_special_characters(spark, totals):
    keys = [
        None,
        "007",
        "a/b=c% é",
        "{x,y}",
        "[*?]",
        "back\\slash",
        "tab\t",
        "#:'\"^",
        "%41",
    ]
    expected_df = literal_table(spark, [(key, 1) for key in keys], totals.schema)
    totals.create(expected_df.unionByName(counts(spark, x=1, A=1)))
    actual_df = totals.read_folders_of(expected_df)
    assert sorted_rows(actual_df) == sorted_rows(expected_df)
    assert len(actual_df.inputFiles()) == len(keys)
    assert set(totals.values_below()) == {*keys[1:], "x", "A"}


def test_append_is_idempotent_after_crash_between_file_moves(spark, totals):
    totals.create(counts(spark, a=1))
    with crash_in(Location, "move_to", on_call=2):
        CommitLog(totals).append("batch", counts(spark, a=10, b=20))
    for _ in range(2):
        CommitLog(totals).append("batch", counts(spark, a=10, b=20))
    assert sorted_rows(totals.read()) == [("a", 1), ("a", 10), ("b", 20)]


def test_upsert_that_crashes_after_publishing_is_not_reapplied(spark, totals):
    totals.create(counts(spark, a=1))
    with crash_in(Location, "touch", on_call=2):
        CommitLog(totals).upsert("batch", counts(spark, a=10), add_up)
    CommitLog(totals).upsert("batch", counts(spark, a=10), add_up)
    assert sorted_rows(totals.read()) == [("a", 11)]


def test_upsert_recovers_partition_lost_during_overwrite(spark, totals):
    totals.create(counts(spark, a=1, b=2))
    with crash_in(StoredTable, "replace_folders"):
        CommitLog(totals).upsert("first", counts(spark, a=10), add_up)
    shutil.rmtree(Path(totals.path, "key=a"))
    CommitLog(totals).upsert("second", counts(spark, a=100), add_up)
    assert sorted_rows(totals.read()) == [("a", 111), ("b", 2)]


def test_append_rejects_table_owned_by_streaming_file_sink(spark, totals):
    Path(totals.path, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="belongs to one stream"):
        totals.append(counts(spark, a=1))


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'say "x", y',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#高原",
        '""',
        "null",
    ]
    rows = [(text, 0.1 + 0.2, START.replace(microsecond=1)) for text in texts]
    df = literal_table(spark, rows, "text string, value double, instant timestamp")
    assert sorted_rows(export_csv(df, str(tmp_path / "export"))) == sorted_rows(df)


def test_write_csv_overwrites_only_previous_exports(spark, tmp_path):
    report_path = str(tmp_path / "report")
    write_csv(counts(spark, old=1), report_path)
    write_csv(counts(spark, new=None).coalesce(1), report_path)
    assert list(data_files(report_path).values()) == [b"key,n\nnew,\n"]
    with pytest.raises(ValueError, match="no earlier export"):
        write_csv(counts(spark, a=1), str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_rules_returns_all_rules_and_rejects_duplicates(spark):
    assert collect_rules(rules_as_table(spark, STANDARD_RULES)) == list(STANDARD_RULES)
    with pytest.raises(ValueError, match="more than one rule"):
        collect_rules(rules_as_table(spark, [HUMIDITY, HUMIDITY]))
    many_rules = [replace(HUMIDITY, sensor=f"probe {n}") for n in range(300)]
    assert collect_rules(rules_as_table(spark, many_rules)) == many_rules


def test_session_settings_are_restored(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    with session_settings(spark, {existing_key: "17", unset_key: "5"}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("17", "5")
    assert spark.conf.getAll == original_conf


def test_kafka_topic_defaults_to_earliest_offsets_and_acks_all(spark):
    kafka = topic.KafkaTopic(
        spark, "broker.invalid:9092", options={"kafka.retries": "9"}
    )
    consumer = kafka.consumer_options()
    producer = kafka.producer_options()
    assert (consumer["startingOffsets"], consumer["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert (producer["kafka.acks"], producer["kafka.retries"]) == ("all", "9")
    assert consumer["subscribe"] == producer["topic"] == "sensor-events"


def test_kafka_starting_offsets_are_clamped_to_available_range(spark, monkeypatch):
    offset_ranges = {
        0: range(100, 200),
        1: range(100, 200),
        2: range(7, 9),
        3: range(0, 5),
    }
    monkeypatch.setattr(topic.KafkaTopic, "extents", lambda _: offset_ranges)
    options = topic.KafkaTopic(spark, "broker.invalid:9092").consumer_options(
        {0: 150, 1: 90, 3: 8}
    )
    expected_offsets = {"0": 150, "1": 100, "2": 7, "3": 5}
    assert json.loads(options["startingOffsets"]) == {"sensor-events": expected_offsets}


def test_kafka_columns_map_to_records_and_back(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = topic.from_kafka_columns(
        literal_table(spark, [(b"k", b"v", 2, 7, START)], schema)
    )
    assert records.dtypes == literal_table(spark, [], topic.RECORD_SCHEMA).dtypes
    assert sorted_rows(records) == [(2, 7, b"k", b"v", START)]
    assert topic.to_kafka_columns(records).first().asDict() == {
        "key": b"k",
        "value": b"v",
    }
