"""Generate small edge-case tables with many ties, boundary values, nulls and malformed records.

All records, request bodies and corrupt payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_SCHEMAS = {
    "topic_records": {
        "record_partition": _LONG,
        "record_offset": _LONG,
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "ingestion_ts": _TIMESTAMP,
    },
    "archived_readings": {
        "sensor_type": _TEXT,
        "value": _DOUBLE,
        "unit": _TEXT,
        "event_time": _TIMESTAMP,
        "is_anomaly": pa.bool_(),
        "source": _TEXT,
    },
    "archived_raw_lines": {"raw_json": _TEXT, "ingestion_ts": _TIMESTAMP},
    "consumer_offsets": {
        "consumer": _TEXT,
        "record_partition": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIMESTAMP,
    },
    "reading_posts": {"request_id": _LONG, "received_at": _TIMESTAMP, "body": _TEXT},
    "read_requests": {
        "request_id": _LONG,
        "received_at": _TIMESTAMP,
        **dict.fromkeys(("route", "sensor", "days_arg", "limit_arg"), _TEXT),
    },
    "sensor_rules": {
        "sensor": _TEXT,
        "unit": _TEXT,
        **dict.fromkeys(
            ("valid_min", "valid_max", "anomaly_below", "anomaly_above"), _DOUBLE
        ),
    },
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Arrival times cluster around the ingest plans' restart time, a day boundary and a month boundary.
_PEAK_TIMES = [
    datetime(2026, 5, 30, 12, tzinfo=UTC),
    datetime(2026, 5, 31, tzinfo=UTC),
    datetime(2026, 6, 1, tzinfo=UTC),
]
_ARCHIVE_TIMES = [
    _EPOCH,
    datetime(2025, 5, 1, tzinfo=UTC),
    datetime(2026, 4, 20, tzinfo=UTC),
    datetime(2026, 5, 11, tzinfo=UTC),
    datetime(2026, 5, 11, 7, tzinfo=UTC),
]
_VALUES = {
    "temperature": [14.99, 15, 20, 20.0, 35.0, 35.01, 45.0, 45.01],
    "humidity": [29.99, 30.0, 90.0, 90.01, 95, 95.01],
    "pressure": [980.0, 989.99, 990.0, 1030.0, 1030.01, 1040.0],
    "co2": [349.0, 350.0, 1400.0, 1400.5],
    "007": [1.0, 2.0],
    "a/b=c% é": [-1.0, 0.0],
    "Temperature": [20.0],
}
_SENSORS = ["temperature", "humidity", "pressure"] * 4 + list(_VALUES)
_SOURCES = ["hub"] * 5 + [
    "hub ",
    "HUB",
    "",
    None,
    'dock "B", bay\\9',
    "two\nlines",
    "高原",
]
_UNITS = ["C", "C", "%", "hPa", "", " ", None]
_EDGE_CASE_FIELDS = {
    "sensor": [None, "", 5, "humidity "],
    "value": [
        None,
        "20.5",
        "",
        "NaN",
        float("nan"),
        float("inf"),
        "-Infinity",
        True,
        [20],
        {},
    ],
    "unit": [1, True, ["C"]],
    "timestamp": [
        None,
        0,
        1,
        -1,
        1.5,
        "1",
        1_780_000_000,
        253_402_300_800_000,
        2**63 - 1,
        2**63,
    ],
    "source": [17, {"id": 1}],
    "anomaly": [None, "true", 1],
    "extra": [{"value": 99, "sensor": "x"}, "x" * 2000],
}
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    '[{"sensor": "humidity"}]',
    "{'sensor': 'humidity'}",
]
_POSTED_VALUES = [
    *(20, 36.5, 1000, -3, True, False, None, [20], {"raw": 20}),
    *("20", " 40.5 ", "+9.1e1", "1.e3", ".5", "nan", "-NaN", "INF", "-Infinity"),
    *("", "true", "20F", "20d", "0x14", "2,5", "1e", "20\n", "٢٠"),
]
_REQUEST_ARGUMENTS = [
    None,
    None,
    "1",
    "2",
    "90",
    "91",
    "100",
    "101",
    "0",
    "-1",
    "+3",
    " 4 ",
    "007",
]
_REQUEST_ARGUMENTS += ["", "2.5", "1e1", "week", "9" * 25, "3\n", "٣", "+ 3"]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write every table with seeded random edge-case data, typically a few hundred rows each."""
    rng = random.Random(seed)
    records, payloads = _generate_records(rng)
    history = _generate_history(rng, payloads)
    _write_tables(
        folder,
        topic_records=records,
        archived_readings=history,
        archived_raw_lines=_generate_raw_lines(rng, history),
        consumer_offsets=_generate_offset_commits(rng),
        reading_posts=_add_duplicates(
            rng,
            [
                (i, _generate_arrival_time(rng), _generate_request_body(rng))
                for i in range(300)
            ],
        ),
        read_requests=_add_duplicates(
            rng, [_generate_request(rng, i) for i in range(300)]
        ),
        sensor_rules=[
            ("temperature", "C", 15.0, 45.0, None, 30.0),
            ("pressure", "hPa", 985.0, 1040.0, 990.0, 1030.0),
            ("co2", "ppm", 350.0, 5000.0, None, 1400.0),
            ("a/b=c% é", "", -1.0, 0.0, 0.0, None),
            ("wind_speed", "m/s", 0.0, 60.0, None, None),
        ],
    )


def write_empty_tables(folder: Path) -> None:
    """Write every table with its schema and no rows."""
    _write_tables(folder, **dict.fromkeys(_SCHEMAS, []))


def _write_tables(folder: Path, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        columns = _SCHEMAS[name]
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_arrival_time(rng: random.Random) -> datetime:
    jitter = timedelta(
        seconds=30 * rng.randint(-30, 30), microseconds=rng.choice([0, 0, -1, 1])
    )
    return rng.choice(_PEAK_TIMES) + jitter


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _maybe_corrupt_json(rng: random.Random, text: str) -> str | None:
    """Return ``text`` or, 10% of the time, a truncated, extended, empty or non-object payload."""
    if rng.random() > 0.1:
        return text
    corruptions = [
        text[: rng.randrange(len(text))],
        text + text,
        text + " x",
        f"{text},{text}",
        "{ }",
    ]
    return rng.choice(corruptions + _NON_OBJECT_PAYLOADS)


def _generate_payload(rng: random.Random, arrival: datetime) -> dict:
    sensor = rng.choice(_SENSORS)
    delay = timedelta(minutes=rng.choice([0, 0, 0, 1, 2, 3, 7, 10, 12, 60, 1440, -2]))
    event_time = arrival.replace(second=0, microsecond=0) - delay
    payload = {
        "sensor": sensor,
        "value": rng.choice(_VALUES[sensor]),
        "unit": rng.choice(_UNITS),
        "timestamp": int(event_time.timestamp()) * 1000
        + rng.choice([0, 0, 0, 0, -1, 1]),
        "source": rng.choice(_SOURCES),
        "anomaly": rng.random() < 0.4,
    }
    if rng.random() < 0.25:
        field = rng.choice(list(_EDGE_CASE_FIELDS))
        payload[field] = rng.choice(_EDGE_CASE_FIELDS[field])
    if rng.random() < 0.05:
        del payload[rng.choice(list(payload))]
    return dict(rng.sample(list(payload.items()), len(payload)))


def _generate_records(rng: random.Random) -> tuple[list[tuple], list[dict]]:
    next_offset = {0: 60, 1: 65_400, 5: 2**40}
    records, payloads = [], []
    for _ in range(900):
        arrival = _generate_arrival_time(rng)
        is_resend = payloads and rng.random() < 0.15
        payload = (
            {**rng.choice(payloads), "unit": "again"}
            if is_resend
            else _generate_payload(rng, arrival)
        )
        payloads.append(payload)
        text = _maybe_corrupt_json(
            rng, json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        )
        value = b'{"source": "\xff"}' if rng.random() < 0.01 else text and text.encode()
        key = rng.choice(
            [str(payload.get("sensor")).encode()] * 8 + [None, b"humidity", b"\xff"]
        )
        partition = rng.choice(list(next_offset))
        records.append((partition, next_offset[partition], key, value, arrival))
        next_offset[partition] += rng.choice([1] * 12 + [2, 3, 63, 64])
    return records, payloads


def _generate_history(rng: random.Random, payloads: list[dict]) -> list[tuple]:
    rows = []
    for _ in range(150):
        sensor = rng.choice(
            [name for name in _SENSORS if name not in ("co2", "a/b=c% é")]
        )
        source = rng.choice(_SOURCES)
        value = rng.choice(_VALUES[sensor])
        is_anomaly = None
        event_time = rng.choice(_ARCHIVE_TIMES) + timedelta(
            minutes=30 * rng.randint(-8, 8)
        )
        for _ in range(rng.randint(1, 12)):
            if rng.random() < 0.1:
                value = rng.choice(_VALUES[sensor]) * rng.choice([1, 1, 1, 10])
            if sensor != "007" and rng.random() < 0.4:
                is_anomaly = rng.choice([True, True, False, None])
            nullable_time = event_time if rng.random() > 0.03 else None
            rows.append(
                (sensor, value, rng.choice(_UNITS), nullable_time, is_anomaly, source)
            )
            event_time += timedelta(
                minutes=rng.choice([0, 5, 30]), microseconds=rng.choice([0, 0, 1])
            )
    for payload in rng.sample(payloads, 150):
        if (
            payload.get("sensor") == "humidity"
            and payload.get("value") in _VALUES["humidity"]
        ):
            millis = payload.get("timestamp")
            has_valid_timestamp = isinstance(millis, int) and 0 <= millis < 2**42
            event_time = (
                _EPOCH + timedelta(milliseconds=millis) if has_valid_timestamp else None
            )
            source = (
                payload.get("source")
                if isinstance(payload.get("source"), str)
                else None
            )
            rows.append(("humidity", payload["value"], "%", event_time, None, source))
    return _add_duplicates(rng, rows)


def _generate_raw_lines(rng: random.Random, history: list[tuple]) -> list[tuple]:
    lines = []
    for sensor, value, _, event_time, is_anomaly, source in rng.choices(
        history[:100], k=250
    ):
        tz = timezone(timedelta(hours=rng.choice([0, 2, -5.5])))
        iso_time = event_time and event_time.astimezone(tz).isoformat(
            timespec="milliseconds"
        )
        fields = {
            "sensor": rng.choice([sensor] * 20 + ["", None]),
            "value": rng.choice([value] * 10 + [value + 1] * 3 + ["20", None]),
            "unit": rng.choice(_UNITS),
            "source": source,
            "anomaly": not is_anomaly,
            "event_time": rng.choice(
                [iso_time and iso_time.replace("+00:00", "Z")] * 15 + ["soon"]
            ),
            "is_anomaly_detected": is_anomaly,
        }
        text = json.dumps({k: v for k, v in fields.items() if v is not None})
        lines.append((_maybe_corrupt_json(rng, text) or "", rng.choice(_PEAK_TIMES)))
    return _add_duplicates(rng, lines)


def _generate_offset_commits(rng: random.Random) -> list[tuple]:
    offsets_by_partition = {
        0: [0, 60, 126, 700, 10**6],
        1: [65_000, 65_535, 65_536, 66_000],
        9: [3],
    }
    return [
        (consumer, partition, rng.choice(offsets), rng.choice(_PEAK_TIMES))
        for consumer in ("raw", "curated", "Curated", "")
        for partition, offsets in offsets_by_partition.items()
        for _ in range(3)
    ]


def _generate_request_body(rng: random.Random) -> str | None:
    fields = {
        "sensor": rng.choice(_SENSORS + [None, 5, ["humidity"]]),
        "value": rng.choice(_POSTED_VALUES),
        "unit": rng.choice(_UNITS + [7, 1.0, False, ["C"], {"b": 1, "a": 2}]),
        "source": "handheld",
    }
    return _maybe_corrupt_json(
        rng, json.dumps({k: v for k, v in fields.items() if rng.random() > 0.1})
    )


def _generate_request(rng: random.Random, request_id: int) -> tuple:
    route = rng.choice(
        ["latest", "stats", "anomalies"] * 3 + ["sensors", "Stats", "", None]
    )
    sensor = rng.choice(_SENSORS + ["", None])
    received_at = _generate_arrival_time(rng) - timedelta(
        days=rng.choice([0] * 9 + [30])
    )
    return (
        request_id,
        received_at,
        route,
        sensor,
        rng.choice(_REQUEST_ARGUMENTS),
        rng.choice(_REQUEST_ARGUMENTS),
    )
