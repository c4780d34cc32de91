"""Test edge cases in decoding, validation and anomaly flagging. The malformed payloads are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql.functions import col, unix_millis, when

from gaugelake.functions.clock import (
    MAX_EPOCH_MILLIS,
    parse_iso_timestamp,
    format_iso_timestamp,
)
from gaugelake.operators import quality, zones
from gaugelake.operators.posts import validate_posts
from gaugelake.operators.readings import (
    PAYLOAD_COLUMNS,
    validate_records,
    decode_records,
    encode_records,
    get_valid_readings_by_rule_table,
    get_valid_readings,
)
from gaugelake.rules import STANDARD_RULES
from gaugelake.sources.exports import SCHEMAS, ExportReader
from gaugelake.sources.lake import READING_COLUMNS
from gaugelake.sources.literals import literal_table
from gaugelake.sources.rule_table import rules_as_table
from tests.builders import START, payload
from tests.comparing import assert_same_rows, sorted_rows


def collect_sorted_by_offset(records_df, *columns):
    return [row[1:] for row in sorted_rows(records_df, "record_offset", *columns)]


def test_payloads_other_than_single_json_object_decode_to_nulls(feed):
    valid = b'{"sensor": "humidity", "value": 50}'
    malformed = [
        None,
        b"",
        b"  ",
        b"null",
        b"50",
        b"words",
        b"[" + valid + b"]",
        valid[:-1],
    ]
    malformed += [
        valid + valid,
        valid + b"," + valid,
        valid + b" x",
        valid.replace(b'"', b"'"),
    ]
    malformed += [b'{"sensor": "\xff", "value": 50}']
    decoded_df = decode_records(feed.send(*malformed))
    assert sorted_rows(decoded_df, "is_object", *PAYLOAD_COLUMNS) == [
        (False, *[None] * 6)
    ] * len(malformed)


def test_json_injection_cannot_escape_decoder_wrapper(spark, feed):
    valid_json = '{"sensor":"temperature","value":20,"timestamp":1779840000000}'
    suffixes = [
        '],"x":[1',
        '],"_closed":true}',
        "]}",
        ',{}],"x":[1',
        '],"x":[{}',
        ',{"_":true}]}',
    ]
    texts = [valid_json + suffix for suffix in suffixes]
    records_df = feed.send(*(text.encode() for text in texts))
    assert set(sorted_rows(quality.classify_records(records_df), "reason")) == {
        ("unparseable",)
    }
    lines_df = literal_table(
        spark, [(text, START) for text in texts], SCHEMAS["archived_raw_lines"]
    )
    assert zones.get_readable_raw_lines(lines_df).isEmpty()
    posts_df = literal_table(
        spark, [(1, START, text) for text in texts], SCHEMAS["reading_posts"]
    )
    assert sorted_rows(validate_posts(posts_df), "outcome") == [("invalid_body",)]


def test_only_canonical_infinity_spelling_is_parsed(feed):
    reasons = {
        '"Infinity"': "out_of_range",
        "-Infinity": "out_of_range",
        '"+INF"': "bad_field",
        '"-INF"': "bad_field",
        '"+Infinity"': "bad_field",
        "+INF": "unparseable",
    }
    records_df = feed.send(
        *(f'{{"sensor":"humidity","value":{text}}}'.encode() for text in reasons)
    )
    assert collect_sorted_by_offset(
        quality.classify_records(records_df), "reason"
    ) == list(zip(reasons.values()))
    assert collect_sorted_by_offset(decode_records(records_df), "value") == [
        (math.inf,),
        (-math.inf,),
        *[(None,)] * 4,
    ]


def test_type_mismatch_nulls_only_the_affected_field(feed):
    records_df = feed.send(
        payload(value="20.5", timestamp=7),
        payload(timestamp=1.5),
        payload(timestamp=2**63),
        payload(timestamp=7, anomaly="true"),
        payload(timestamp=7, source={"id": 1}, extra={"value": 99}),
    )
    columns = ("value", "timestamp_ms", "anomaly", "source", "mistyped")
    assert collect_sorted_by_offset(decode_records(records_df), *columns) == [
        (None, 7, False, "site", True),
        (20.0, None, False, "site", True),
        (20.0, None, False, "site", True),
        (20.0, 7, None, "site", True),
        (20.0, 7, False, '{"id":1}', False),
    ]


def test_valid_ranges_are_inclusive_and_anomaly_thresholds_are_exclusive(feed):
    normal = (True, False)
    anomalous = (True, True)
    invalid = (False, None)
    cases = [
        ("temperature", 14.99, invalid),
        ("temperature", 15, normal),
        ("temperature", 35.0, normal),
        ("temperature", 35.01, anomalous),
        ("temperature", 45.0, anomalous),
        ("temperature", math.nan, invalid),
        ("temperature", "Infinity", invalid),
        ("temperature", None, invalid),
        ("Temperature", 20.0, invalid),
        ("humidity", 90.0, normal),
        ("humidity", 95, anomalous),
        ("humidity", 95.01, invalid),
        ("pressure", 980, anomalous),
        ("pressure", 990.0, normal),
        ("pressure", 1030.0, normal),
        ("pressure", 1030.01, anomalous),
        ("co2", 400.0, invalid),
    ]
    records_df = feed.send(
        *(payload(value=value, sensor=sensor) for sensor, value, _ in cases)
    )
    anomaly_flag = when(col("is_valid"), col("is_anomaly"))
    actual = collect_sorted_by_offset(
        validate_records(records_df).withColumn("flag", anomaly_flag),
        "is_valid",
        "flag",
    )
    assert actual == [expected for *_, expected in cases]


def test_out_of_range_or_missing_timestamp_keeps_reading_with_null_event_time(feed):
    timestamps = [0, MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS + 1, -1, 2**63 - 1, None]
    readings_df = get_valid_readings(
        feed.send(*(payload(timestamp=millis) for millis in timestamps))
    )
    actual = collect_sorted_by_offset(
        readings_df.withColumn("millis", unix_millis("event_time")), "millis"
    )
    assert actual == [(0,), (MAX_EPOCH_MILLIS,), *[(None,)] * 4]


def test_reason_reports_first_failed_validation(feed):
    records_df = feed.send(
        b'{"value": "20"',
        payload(value="20", sensor="co2"),
        payload(value=1e9, sensor="co2"),
        payload(value=1e9, timestamp=-1),
        payload(timestamp=-1),
        payload(unit=5, source=None),
    )
    reasons = [
        "unparseable",
        "bad_field",
        "unknown_sensor",
        "out_of_range",
        "bad_timestamp",
        "ok",
    ]
    assert collect_sorted_by_offset(quality.classify_records(records_df), "reason") == [
        (reason,) for reason in reasons
    ]


def test_raw_line_uses_fixed_json_format(feed):
    records_df = feed.send(payload(value=36, unit=None, source='é "B"\\', extra=1))
    assert sorted_rows(zones.raw_rows(get_valid_readings(records_df))) == [
        (
            '{"sensor":"temperature","value":36.0,"timestamp":1779868800000,'
            '"source":"é \\"B\\"\\\\","anomaly":false,"kafka_ts":"2026-05-27T08:00:00.000Z",'
            '"event_time":"2026-05-27T08:00:00.000Z","is_anomaly_detected":true}',
            *(START, 2026, 5, 27, 8),
        )
    ]


def test_encode_decode_round_trip(spark):
    input_rows = [
        ("temperature", 0.1 + 0.2, "", -1, 'a "b", \\c\n高原', True),
        ("humidity", math.nan, None, None, None, None),
        ("é", -math.inf, " ", 2**63 - 1, "", False),
    ]
    schema = "a string, b double, c string, d bigint, e string, f boolean"
    records_df = encode_records(
        literal_table(spark, input_rows, schema).toDF(*PAYLOAD_COLUMNS)
    )
    assert_same_rows(
        sorted_rows(decode_records(records_df), "record_key", *PAYLOAD_COLUMNS),
        [(row[0].encode(), *row) for row in input_rows],
    )


def test_rule_table_matches_inline_rules(spark, awkward_tables):
    records_df = ExportReader(spark, awkward_tables).records()
    valid_df = get_valid_readings_by_rule_table(
        records_df, rules_as_table(spark, STANDARD_RULES)
    )
    assert sorted_rows(valid_df, *READING_COLUMNS) == sorted_rows(
        get_valid_readings(records_df), *READING_COLUMNS
    )
    classified_df = quality.classify_records(
        records_df, rules_as_table(spark, STANDARD_RULES)
    )
    assert sorted_rows(classified_df) == sorted_rows(
        quality.classify_records(records_df)
    )


def test_format_iso_timestamp_omits_zero_fractional_seconds(spark):
    timestamps = [
        START,
        START.replace(microsecond=1000),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    formatted_df = literal_table(spark, zip(timestamps), "t timestamp").select(
        format_iso_timestamp("t")
    )
    assert sorted_rows(formatted_df) == sorted(
        (t.replace(tzinfo=None).isoformat(),) for t in timestamps
    )


def test_parse_iso_timestamp_requires_timezone(spark):
    texts = ["2026-05-27T08:00:00.000Z", "2026-05-27T10:00:00.000+02:00"]
    texts += ["2026-05-27T08:00:00.000", "2026-13-27T08:00:00.000Z", "now"]
    input_df = literal_table(spark, enumerate(texts), "n int, text string")
    parsed_rows = sorted_rows(input_df.select("n", parse_iso_timestamp(col("text"))))
    assert [timestamp for _, timestamp in parsed_rows] == [
        START,
        START,
        None,
        None,
        None,
    ]
