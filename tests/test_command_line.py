"""Test the CLI commands end to end against a small data lake."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from gaugelake.cli import main
from gaugelake.jobs.daily_statistics import DailyStatistics
from gaugelake.plans.catalogue import PLANS
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import literal_table
from tests.builders import START, curated, list_data_folders, payload, reading
from tests.comparing import sorted_rows

RULES_WITH_CO2 = """sensor,unit,valid_min,valid_max,anomaly_below,anomaly_above
temperature,C,15,45,,25
co2,ppm,350,5000,,1400
"""


@pytest.fixture
def gaugelake(spark, feed, lake, tmp_path, capsys):
    """Provide a CLI runner that expands uppercase placeholders to shared options and returns stdout."""
    (tmp_path / "rules.csv").write_text(RULES_WITH_CO2)
    shared_options = {
        "TOPIC": ["--topic-folder", feed.topic.path],
        "LAKE": ["--lake", lake.root],
        "CHECKPOINTS": ["--checkpoints", str(tmp_path / "checkpoints")],
        "ONCE": [
            "--checkpoints",
            str(tmp_path / "checkpoints"),
            "--trigger",
            "available-now",
        ],
        "RULES": ["--rules", str(tmp_path / "rules.csv")],
    }

    def run_command(command, *extra_args):
        argv = [
            arg
            for token in command.split()
            for arg in shared_options.get(token, [token])
        ]
        assert main([*argv, *map(str, extra_args)], spark) == 0
        return capsys.readouterr().out

    return run_command


def read_csv_rows(directory):
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_report_and_query_commands_after_ingest(gaugelake, feed, tmp_path):
    payloads = [
        payload(0, 20.0),
        payload(10, 40.0),
        payload(value=21.0, timestamp=None),
    ]
    feed.send(*payloads)
    gaugelake("ingest TOPIC LAKE ONCE")

    output = gaugelake("analytics LAKE --month 2026-05 --output", tmp_path / "reports")
    assert "|3         |2           |" in output
    assert read_csv_rows(tmp_path / "reports" / "temperature_daily") == [
        {"year": "", "month": "", "day": "", "avg_temp": "21.0", "anomaly_count": "0"},
        {
            "year": "2026",
            "month": "5",
            "day": "27",
            "avg_temp": "30.0",
            "anomaly_count": "1",
        },
    ]
    gaugelake(
        "sql LAKE --csv", tmp_path / "answer", "SELECT max(value) AS top FROM curated"
    )
    assert read_csv_rows(tmp_path / "answer") == [{"top": "40.0"}]

    assert json.loads(gaugelake("sensors LAKE")) == ["temperature"]
    assert json.loads(gaugelake("latest temperature TOPIC")) == [payloads[1]]
    assert json.loads(gaugelake("stats temperature LAKE"))[0]["avg_value"] == 30.0
    assert json.loads(gaugelake("anomalies temperature LAKE"))[0]["value"] == 40.0
    assert gaugelake("inventory LAKE").count("|iot") == 2
    assert gaugelake("totals LAKE").count("|temperature") == 3
    assert gaugelake("reconcile LAKE").count("|temperature") == 2
    assert gaugelake("roll-up LAKE").count("|temperature") == 3
    assert "|40.0     |40.0     |" in gaugelake("audit-history episodes LAKE")
    assert "|bad_timestamp|1 " in gaugelake("audit-topic faults TOPIC")
    assert "|-600000 " in gaugelake("audit-delays by-source TOPIC")
    assert "|temperature|3 " in gaugelake("ingest-and-report TOPIC LAKE CHECKPOINTS")


def test_adding_sensor_rule_enables_backfill_and_ingest(gaugelake, feed, lake):
    feed.send(payload(), payload(value=1500, sensor="co2"))
    gaugelake("ingest TOPIC LAKE ONCE --shared")
    gaugelake("backfill-sensors TOPIC LAKE RULES")
    feed.send(payload(1, 1600, sensor="co2"))
    gaugelake("ingest TOPIC LAKE ONCE RULES --shared")
    anomalies = json.loads(gaugelake("anomalies co2 LAKE RULES"))
    assert [anomaly["value"] for anomaly in anomalies] == [1600.0, 1500.0]


def test_repair_windows_adds_late_reading_to_averages(gaugelake, feed, lake):
    for minutes in ([1, 8], [2]):
        feed.send(*map(payload, minutes))
        gaugelake("ingest TOPIC LAKE ONCE --shared")
    assert sorted_rows(lake.consumption.read(), "observation_count") == [(1,)]
    assert "update" in gaugelake("repair-windows LAKE")
    assert sorted_rows(lake.consumption.read(), "observation_count") == [(2,)]


@pytest.mark.parametrize(
    ("words", "folder"),
    [
        ("ingest TOPIC LAKE ONCE --zones quarantine", "quarantine/records"),
        ("ingest-distinct TOPIC LAKE ONCE", "sensor_type=humidity"),
        ("watch-averages TOPIC LAKE ONCE", "use_case=sensor_averages"),
        ("live-averages TOPIC LAKE ONCE", "use_case=live_averages"),
        ("latest-state TOPIC LAKE ONCE", "use_case=latest_readings"),
        ("trends TOPIC LAKE ONCE", "use_case=sensor_trends"),
        ("sessions TOPIC LAKE ONCE", "use_case=source_sessions"),
        ("alerts TOPIC LAKE ONCE", "use_case=multi_sensor_alerts"),
        ("deviations TOPIC LAKE ONCE", "use_case=baseline_deviations"),
        ("quarantine TOPIC LAKE", "quarantine/records"),
        ("merge TOPIC LAKE", "sensor_type=humidity"),
        ("backfill-windows LAKE", "use_case=sensor_averages"),
    ],
)
def test_command_populates_target_table(spark, gaugelake, feed, lake, words, folder):
    lake.curated.create(
        curated(spark, [reading(value=20.0 + n % 2) for n in range(30)])
    )
    feed.send(
        payload(1, 40.0),
        payload(2, 92.0, sensor="humidity"),
        payload(60),
        b"made up junk",
    )
    gaugelake(words)
    assert any(folder in path for path in list_data_folders(lake.root))


def test_rewrite_commands_write_to_new_lake(spark, gaugelake, feed, lake, tmp_path):
    feed.send(payload(value=30.0))
    gaugelake("ingest TOPIC LAKE ONCE --shared")
    assert "30.0" not in gaugelake("repair LAKE")
    for command, is_anomaly in [
        ("rebuild", False),
        ("compact", False),
        ("reflag RULES", True),
    ]:
        new_lake = Lake(spark, str(tmp_path / command))
        gaugelake(f"{command} LAKE --to", new_lake.root)
        assert sorted_rows(new_lake.curated.read(), "value", "is_anomaly") == [
            (30.0, is_anomaly)
        ]
    feed.send(payload(value=31.0))
    gaugelake("ingest TOPIC ONCE --zones curated --lake", new_lake.root)
    assert sorted_rows(new_lake.curated.read(), "value") == [(30.0,), (31.0,)]


def test_ingest_resumes_after_maintenance_commands(spark, gaugelake, feed, tmp_path):
    new_lake = Lake(spark, str(tmp_path / "new"))
    feed.send(payload(1), payload(8), payload(2, "21"))
    gaugelake("ingest TOPIC LAKE ONCE --zones raw curated consumption quarantine")
    assert "|false |2 " in gaugelake("expire-raw LAKE --to", new_lake.root)
    gaugelake("maintain TOPIC LAKE CHECKPOINTS --to", new_lake.root)
    assert "|21.0 " in gaugelake("replay-quarantine --lake", new_lake.root)
    assert "update" in gaugelake("repair-windows CHECKPOINTS --lake", new_lake.root)
    feed.send(payload(9))
    gaugelake("ingest TOPIC ONCE --lake", new_lake.root)
    assert (new_lake.raw.read().count(), new_lake.curated.read().count()) == (3, 4)


def test_posts_and_history_are_published(spark, gaugelake, feed, lake, tmp_path):
    # The request bodies are synthetic test data.
    posts = [(1, START, '{"sensor": "humidity", "value": 50}'), (2, START, "{}")]
    literal_table(spark, posts, SCHEMAS["reading_posts"]).write.parquet(
        str(tmp_path / "posts")
    )
    output = gaugelake("publish TOPIC", tmp_path / "posts")
    assert "accepted" in output and "invalid_body" in output
    lake.curated.create(curated(spark, [reading()]))
    gaugelake("republish LAKE TOPIC")
    gaugelake("post TOPIC", '{"sensor": "pressure", "value": 1000}')
    keys = sorted_rows(feed.topic.read(), "record_key")
    assert keys == [(b"humidity",), (b"pressure",), (b"temperature",)]


def test_daily_statistics_are_initialized_from_history(spark, gaugelake, feed, lake):
    lake.curated.create(curated(spark, [reading(value=20.0)]))
    feed.send(payload(value=30.0))
    gaugelake("update-daily-stats TOPIC LAKE --history", lake.curated.path)
    assert sorted_rows(DailyStatistics(lake).read(), "record_count", "avg_value") == [
        (2, 25.0)
    ]


def test_resume_initializes_offset_log(gaugelake, feed, lake, tmp_path):
    feed.send(payload())
    gaugelake("resume TOPIC LAKE ONCE --offsets", tmp_path / "offsets")
    assert lake.curated.read().count() == 1 and list_data_folders(
        str(tmp_path / "offsets")
    )


def test_plans_are_listed_and_run_by_name(gaugelake, awkward_tables):
    listed_plans = json.loads(gaugelake("plans"))
    assert listed_plans.keys() == PLANS.keys() and all(listed_plans.values())
    assert "|pressure" in gaugelake("plan sensor_types", awkward_tables)


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in guide] == []


def test_invalid_argument_prints_error_without_traceback(spark, lake, capsys):
    assert main(["stats", "humidity", "--days", "91", "--lake", lake.root], spark) == 2
    assert (
        capsys.readouterr().err
        == "gaugelake: days must be an integer in 1..90, not 91\n"
    )
