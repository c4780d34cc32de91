"""Helpers for building small sets of synthetic test readings."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.clock import date_parts
from gaugelake.operators.readings import get_valid_readings
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.literals import arrow_table, literal_table
from gaugelake.sources.topic import RECORD_SCHEMA, FolderTopic

START = datetime(2026, 5, 27, 8, tzinfo=UTC)
MINUTES_PER_DAY = 24 * 60


def at(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after ``START``."""
    return START + timedelta(minutes=minute)


def payload(minute: float = 0, value: object = 20.0, **members: object) -> dict:
    """Build a temperature payload as a site sends it; ``members`` override or add fields."""
    timestamp = round(at(minute).timestamp() * 1000)
    defaults = {
        "sensor": "temperature",
        "value": value,
        "unit": "C",
        "timestamp": timestamp,
    }
    return {**defaults, "source": "site", "anomaly": False, **members}


def reading(
    minute: float | None = 0,
    value: float = 20.0,
    flag: bool | None = False,
    sensor: str = "temperature",
    source: str | None = "site",
) -> tuple:
    """Build a curated row, with a null event time if ``minute`` is ``None``."""
    return sensor, value, "C", None if minute is None else at(minute), flag, source


def curated(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``reading`` rows and add the date part columns."""
    readings = literal_table(spark, rows, SCHEMAS["archived_readings"])
    return readings.withColumns(date_parts("event_time"))


def data_files(path: str) -> dict[str, bytes]:
    """Return the contents of each non-hidden file under ``path``, keyed by relative path."""
    relative_paths = (
        file.relative_to(path) for file in Path(path).rglob("*") if file.is_file()
    )
    visible_paths = (
        file
        for file in relative_paths
        if not any(part[0] in "._" for part in file.parts)
    )
    return {str(file): Path(path, file).read_bytes() for file in visible_paths}


def list_data_folders(path: str) -> set[str]:
    """Return the relative paths of the directories that contain non-hidden files."""
    return {str(Path(file).parent) for file in data_files(path)}


class TopicFeed:
    """A test producer that publishes batches of records to a single-partition ``FolderTopic``."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.topic = FolderTopic(spark, str(folder))
        self.next_offset = 0

    def send(
        self, *payloads: dict | bytes | None, arrival: datetime = START
    ) -> DataFrame:
        """Publish payloads atomically, keyed by sensor, and return all records in the topic."""
        records = [
            (0, offset, *_to_key_value(message), arrival)
            for offset, message in enumerate(payloads, self.next_offset)
        ]
        file = Path(self.topic.path, f"{self.next_offset}.parquet")
        temp_file = file.with_name(f"_{file.name}")
        pq.write_table(arrow_table(records, RECORD_SCHEMA), temp_file)
        temp_file.rename(file)
        self.next_offset += len(records)
        return self.topic.read()

    def readings(self) -> DataFrame:
        """Return a streaming DataFrame of the topic's valid readings."""
        return get_valid_readings(self.topic.stream())


def _to_key_value(message: dict | bytes | None) -> tuple[bytes | None, bytes | None]:
    if isinstance(message, dict):
        return message["sensor"].encode(), json.dumps(message).encode()
    return None, message
