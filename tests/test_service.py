"""Tests for the service's argument validation and responses."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from gaugelake.jobs import publishing, service
from gaugelake.operators.posts import convert_posts_to_records, validate_posts
from gaugelake.operators.readings import decode_records
from gaugelake.operators.request_log import validate_requests
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.literals import literal_table
from gaugelake.streaming.ingest import ZoneWriters
from gaugelake.streaming.runner import await_all
from tests.builders import MINUTES_PER_DAY, START, curated, payload, reading
from tests.comparing import sorted_rows


def days_ago(days):
    return -days * MINUTES_PER_DAY


@pytest.mark.parametrize(
    ("call", "sensor", "count"),
    [
        (service.latest, "co2", 1),
        (service.latest, "humidity", 0),
        (service.daily_stats, "Humidity", 7),
        (service.daily_stats, "humidity", 0),
        (service.daily_stats, "humidity", 91),
        (service.daily_stats, "humidity", "abc"),
        (service.daily_stats, "humidity", 2.0),
        (service.anomalies, None, 10),
        (service.anomalies, "", 10),
        (service.anomalies, "humidity", 101),
        (service.anomalies, "humidity", True),
    ],
)
def test_invalid_argument_is_rejected_before_reading_data(call, sensor, count):
    with pytest.raises(ValueError):
        call(None, sensor, count)


def test_latest_orders_by_event_time(feed):
    payloads = [
        payload(5, 21.0),
        payload(9, 99.0),
        payload(1, 23.0),
        payload(20, sensor="humidity"),
    ]
    feed.send(*payloads)
    assert service.latest(feed.topic, "temperature", 2) == [payloads[1], payloads[0]]
    assert service.latest(feed.topic, "pressure") == []


def test_latest_supports_large_limits(spark, feed):
    payloads = [payload(minute / 10) for minute in range(2000)]
    for start in range(4):
        feed.send(*payloads[start::4])
    assert service.latest(feed.topic, "temperature", 1500) == payloads[:499:-1]


def test_cached_result_is_updated_from_new_records_only(feed, tmp_path):
    def get_latest(sensor):
        return service.latest(feed.topic, sensor, 2, memory=str(tmp_path / "memory"))

    feed.send(payload(5), payload(9), payload(3, sensor="humidity"))
    assert get_latest("temperature") == service.latest(feed.topic, "temperature", 2)
    # Overwrite the consumed records; the new values only appear if those offsets are reread.
    feed.next_offset = 0
    feed.send(payload(99), payload(99), payload(99))
    feed.send(payload(7), payload(1))
    for _ in range(2):
        assert get_latest("temperature") == [payload(9), payload(7)]
    assert (get_latest("humidity"), get_latest("pressure")) == (
        [payload(3, sensor="humidity")],
        [],
    )


def test_queries_scan_only_as_far_back_as_needed(spark, lake):
    zone = lake.curated
    rows = [
        reading(days_ago(days), 20.0 + days / 100) for days in (0, 18, 19, 150, 500)
    ]
    rows += [
        reading(days_ago(19) + 0.01, 40.0, True),
        reading(days_ago(19) + 1, 38.0, True),
    ]
    zone.create(curated(spark, [*rows, reading(None, 44.0, True)]))
    # Corrupt the file in the oldest date partition, so opening it fails.
    next(Path(zone.path).glob("*/year=2025/month=1/*/*.parquet")).write_bytes(
        b"not parquet"
    )

    stats = service.daily_stats(zone, "temperature", days=4)
    assert [(day["date"], day["record_count"]) for day in stats] == [
        ("2025-12-28", 1),
        ("2026-05-08", 3),
        ("2026-05-09", 1),
        ("2026-05-27", 1),
    ]
    assert service.anomalies(zone, "temperature", limit=2) == [
        {"value": 38.0, "timestamp": "2026-05-08T08:01:00"},
        {"value": 40.0, "timestamp": "2026-05-08T08:00:00.600000"},
    ]
    assert service.anomalies(zone, "humidity") == []


def test_partitions_from_uncommitted_batches_are_ignored(feed, lake, run):
    feed.send(payload())
    await_all(ZoneWriters(feed.topic, lake, run).start("curated"))
    zone = lake.curated
    for sensor in ("temperature", "humidity"):
        Path(zone.path, f"sensor_type={sensor}/year=2026/month=6/day=1").mkdir(
            parents=True
        )
    assert service.sensor_types(zone) == ["temperature"]
    assert [day["date"] for day in service.daily_stats(zone, "temperature", 1)] == [
        "2026-05-27"
    ]


def test_validate_posts_returns_first_error_or_parsed_value(spark):
    # The request bodies are synthetic.
    cases = {
        "{}": ("invalid_body", None),
        '{"sensor": "humidity", "value": 1': ("invalid_body", None),
        '{"sensor": "co2"}': ("missing_field", None),
        '{"sensor": null, "value": null}': ("unknown_sensor", None),
        '{"sensor": "humidity", "value": null}': ("bad_value", None),
        '{"sensor": "humidity", "value": "20F"}': ("bad_value", None),
        '{"sensor": "humidity", "value": "true"}': ("bad_value", None),
        '{"sensor": "humidity", "value": {"a": 1, "a": 2}}': ("bad_value", None),
        '{"value": [{"a": {"b": 1, "b": 2}}, 3], "sensor": "humidity"}': (
            "bad_value",
            None,
        ),
        '{"sensor": "humidity", "value": true}': ("accepted", 1.0),
        '{"sensor": "humidity", "value": " -1.5E3 "}': ("accepted", -1500.0),
        '{"sensor": "humidity", "value": "+INF"}': ("accepted", float("inf")),
    }
    rows = [(request_id, START, body) for request_id, body in enumerate(cases)]
    validated_rows = sorted_rows(
        validate_posts(literal_table(spark, rows, SCHEMAS["reading_posts"]))
    )
    assert [(outcome, value) for _, outcome, _, value in validated_rows] == list(
        cases.values()
    )


def test_single_post_is_published_with_current_timestamp_or_rejected(feed):
    with pytest.raises(ValueError, match="missing_field"):
        service.post(feed.topic, '{"sensor": "humidity"}')
    start_ms = int(time.time() * 1000)
    published = service.post(
        feed.topic, '{"sensor": "humidity", "value": 200, "unit": "%"}'
    )["reading"]
    assert start_ms <= published["timestamp"] <= time.time() * 1000
    assert (published["value"], published["source"], published["anomaly"]) == (
        200.0,
        "api",
        False,
    )
    assert service.latest(feed.topic, "humidity", 2) == [published]


def test_single_post_returns_partition_and_offset(feed):
    feed.next_offset = 41
    feed.send(payload())
    body = '{"sensor": "temperature", "value": 20}'
    responses = [service.post(feed.topic, body) for _ in range(2)]
    assert [(response["partition"], response["offset"]) for response in responses] == [
        (0, 42),
        (0, 43),
    ]


def test_posted_unit_decodes_to_empty_string_null_or_json_text(spark):
    duplicate_key_json = '{"a":1,"a":2}'
    cases = {
        "": "",
        ',"unit":null': None,
        ',"unit":5': "5",
        f',"unit":{duplicate_key_json}': duplicate_key_json,
    }
    bodies = (
        f'{{"sensor":"humidity","value":50,"note":"null"{unit}}}' for unit in cases
    )
    rows = [(request_id, START, body) for request_id, body in enumerate(bodies)]
    records_df = convert_posts_to_records(
        literal_table(spark, rows, SCHEMAS["reading_posts"])
    )
    assert sorted_rows(decode_records(records_df), "request_id", "unit") == list(
        enumerate(cases.values())
    )


def test_read_posted_records_excludes_non_post_records(spark, feed):
    feed.send(payload())
    post = (7, START, '{"sensor": "humidity", "value": "50", "source": "ignored"}')
    duplicate_posts_df = literal_table(spark, [post, post], SCHEMAS["reading_posts"])
    publishing.publish_posts(duplicate_posts_df, feed.topic)
    published_df = publishing.read_posted_records(feed.topic)
    assert sorted_rows(published_df, "request_id", "record_key", "payload") == [
        (
            7,
            "humidity",
            '{"sensor":"humidity","value":50.0,"unit":"","timestamp":1779868800000,'
            '"source":"api","anomaly":false}',
        )
    ]


def test_validate_requests_returns_first_error_or_row_limit(spark):
    cases = {
        ("Stats", "humidity", None, None): ("unknown_route", None),
        ("sensors", "co2", "abc", None): ("ok", None),
        ("anomalies", "", None, "0"): ("missing_sensor", None),
        ("stats", None, None, None): ("unknown_sensor", None),
        ("stats", "humidity", "abc", None): ("bad_days", None),
        ("stats", "humidity", None, "abc"): ("ok", 7),
        ("stats", "humidity", " +090 ", None): ("ok", 90),
        ("anomalies", "humidity", None, "1e1"): ("bad_limit", None),
        ("anomalies", "humidity", "abc", None): ("ok", 10),
    }
    rows = [(request_id, START, *request) for request_id, request in enumerate(cases)]
    validated_rows = sorted_rows(
        validate_requests(literal_table(spark, rows, SCHEMAS["read_requests"]))
    )
    assert [row[1:] for row in validated_rows] == list(cases.values())
