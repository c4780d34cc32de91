"""Tests for audits and queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from gaugelake.models.thresholds import learn_thresholds
from gaugelake.operators import (
    duplicates,
    lateness,
    offsets,
    quality,
    request_log,
    series,
)
from gaugelake.operators.readings import get_valid_readings
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.literals import literal_table
from gaugelake.sources.topic import RECORD_SCHEMA
from tests.builders import at, curated, payload, reading
from tests.comparing import sorted_rows

TODAY = date(2026, 5, 27)


def test_latest_request_uses_only_records_available_at_request_time(spark, feed):
    feed.send(payload(5, 21.0), arrival=at(10))
    feed.send(payload(3, 22.0), arrival=at(20))
    records = feed.send(payload(25, 99.0), arrival=at(30))
    cases = [(1, 9, "temperature"), (2, 10, "temperature"), (3, 29, "temperature")]
    cases += [
        (4, 30, "temperature"),
        (4, 30, "temperature"),
        (5, 40, "humidity"),
        (6, 40, "co2"),
    ]
    rows = [
        (request_id, at(minute), "latest", sensor, None, None)
        for request_id, minute, sensor in cases
    ]
    requests_df = literal_table(spark, rows, SCHEMAS["read_requests"])
    responses_df = request_log.answer_latest_requests(requests_df, records)
    assert sorted_rows(responses_df, "request_id", "record_offset", "value") == [
        (1, None, None),
        (2, 0, 21.0),
        (3, 0, 21.0),
        (4, 2, 99.0),
        (5, None, None),
    ]


def test_consumer_lag_counts_records_rather_than_offset_difference(spark):
    arrivals = [(0, 100, 1), (0, 101, 3), (0, 105, 2), (1, 7, 4)]
    records = [
        (partition, offset, None, None, at(minute))
        for partition, offset, minute in arrivals
    ]
    commits = [("raw", 0, 106, at(0)), ("raw", 0, 101, at(1)), ("raw", 1, 8, at(0))]
    commits += [("curated", 0, 90, at(0))]
    lag_df = offsets.compute_consumer_lag(
        literal_table(spark, commits, SCHEMAS["consumer_offsets"]),
        literal_table(spark, records, RECORD_SCHEMA),
    )
    assert sorted_rows(lag_df) == [
        ("curated", 0, 90, 3, at(1), 10),
        ("curated", 1, None, 1, at(4), 0),
        ("raw", 0, 101, 2, at(2), 0),
        ("raw", 1, 8, 0, None, 0),
    ]


def test_reporting_gap_requires_more_than_six_hours_without_readings(spark):
    times = {
        "steady": [0, 360, 720, 1000],
        "paused": [0, 361, 700],
        "gone": [100],
        None: [0, 5000],
    }
    rows = [
        reading(minute, source=source)
        for source, minutes in times.items()
        for minute in minutes
    ]
    assert sorted_rows(series.reporting_gaps(curated(spark, rows))) == [
        ("gone", at(100), None, 900 * 60),
        ("paused", at(0), at(361), 361 * 60),
    ]


def late_readings(feed):
    """Return readings where minutes 11, 10.5, 9 (twice) and 4 arrive after minute 13."""
    feed.send(payload(13), arrival=at(13))
    late_payloads = [
        *map(payload, (11, 10.5, 9, 4)),
        payload(9, 40.0),
        payload(timestamp=-1),
    ]
    return get_valid_readings(feed.send(*late_payloads, arrival=at(14)))


def test_late_reading_is_dropped_only_if_its_window_has_closed(feed):
    audit_df = lateness.late_arrival_audit(late_readings(feed))
    assert sorted_rows(audit_df) == [("temperature", TODAY, 6, 2, 1, 3)]


def test_longer_watermark_delay_drops_fewer_readings(feed):
    partial_windows_df = lateness.compute_partial_windows(late_readings(feed))
    tradeoff_df = lateness.compute_lateness_tradeoff(
        partial_windows_df, delay_seconds=[180, 181, 481]
    )
    assert sorted_rows(tradeoff_df) == [(180, 3, 1, 2), (181, 1, 0, 1), (481, 0, 0, 0)]


def test_scorecard_counts_each_type_of_data_quality_issue(feed):
    payloads = [
        *[payload(9, 40.0)] * 3,
        payload(8),
        payload(7.5),
        payload(timestamp=None),
    ]
    payloads += [payload(20, 99.0), payload(sensor="co2", source=None), b"made up junk"]
    assert sorted_rows(
        quality.build_source_scorecard(feed.send(*payloads, arrival=at(10)))
    ) == [
        (None, 1, 1, 0, 0, 0, 0, None),
        ("site", 7, 1, 2, 1, 1, 3, at(9)),
    ]


def test_reconciliation_counts_total_rows_and_distinct_readings(spark):
    shared = [reading(0), reading(1, source=None)]
    raw_df = curated(spark, [*shared, reading(0), reading(2), reading(None)])
    curated_df = curated(
        spark, [*shared, reading(2, 21.0), reading(2, 21.0), reading(3)]
    )
    assert sorted_rows(duplicates.reconcile_zones(raw_df, curated_df)) == [
        ("temperature", None, 1, 0, 0, 1, 0),
        ("temperature", TODAY, 4, 5, 2, 1, 2),
    ]


def test_learned_thresholds_tolerate_mislabeled_readings_inside_and_outside_range(
    spark,
):
    flags = [(1, True), (2, False), (3, False), (4, True), (5, False), (6, False)]
    flags += [(7, True), (8, True), (9, False), (5, None), (float("nan"), False)]
    rows = [("probe", float(value), flag) for value, flag in flags]
    payloads_df = literal_table(
        spark, rows, "sensor string, value double, anomaly boolean"
    )
    assert sorted_rows(learn_thresholds(payloads_df)) == [("probe", 9, 2.0, 6.0, 2)]


def test_align_series_forward_fills_only_within_time_limit(spark):
    rows = [
        reading(0, 20.0),
        reading(4, 22.0),
        reading(6, 50.0, sensor="humidity"),
        reading(None),
    ]
    aligned_df = series.align_series(
        curated(spark, rows), ["temperature", "humidity"], carry_for=at(10) - at(0)
    )
    assert sorted_rows(aligned_df) == [
        ("site", at(0), 21.0, None, 2, 0),
        ("site", at(5), 21.0, 50.0, 1, 1),
        ("site", at(10), 21.0, 50.0, 0, 2),
        ("site", at(15), None, 50.0, 0, 1),
    ]
