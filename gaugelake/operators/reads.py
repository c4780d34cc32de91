"""Read queries exposed by the service. Arguments are validated before any data is read."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from gaugelake.functions.clock import format_iso_timestamp
from gaugelake.functions.measures import value_aggregates
from gaugelake.functions.numerals import parse_integer
from gaugelake.operators.ordering import get_top_n_per_group
from gaugelake.operators.readings import (
    PAYLOAD_COLUMNS,
    RECORD_ID,
    decode_records,
    recency_sort_keys,
    record_key_text,
)
from gaugelake.operators.reports import DATE_PARTS, partition_date
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names

Sensors = str | Sequence[str]


@dataclass(frozen=True)
class CountArgument:
    """A row limit argument with a default and a maximum value."""

    name: str
    default: int
    greatest: int

    def check(self, count: object) -> int:
        """Return ``count`` if it is an integer in range, else raise ``ValueError``."""
        if type(count) is not int or not 1 <= count <= self.greatest:
            raise ValueError(
                f"{self.name} must be an integer in 1..{self.greatest}, not {count!r}"
            )
        return count

    def from_text(self, text: Column) -> Column:
        """Parse a count, returning the default if missing and null if invalid or out of range."""
        count = when(text.isNull(), self.default).otherwise(parse_integer(text))
        return when(count.between(1, self.greatest), count)


DAYS_ARG = CountArgument("days", default=7, greatest=90)
LIMIT_ARG = CountArgument("limit", default=10, greatest=100)
COUNT_ARG = CountArgument("count", default=1, greatest=sys.maxsize)


def validate_sensors(
    sensors: Sensors | None, rules: Rules = STANDARD_RULES
) -> list[str]:
    """Return sensor names as a list; raise ``ValueError`` if none are given or any is unknown."""
    if not sensors:
        raise ValueError("a sensor is required")
    names = [sensors] if isinstance(sensors, str) else list(sensors)
    known_sensors = sensor_names(rules)
    for name in names:
        if name not in known_sensors:
            raise ValueError(
                f"unknown sensor {name!r}; known sensors are {', '.join(known_sensors)}"
            )
    return names


def get_readings_by_key(records: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return JSON object records keyed by one of ``sensors``, decoded but not validated."""
    filtered = records.filter(
        col("record_key").isin([name.encode() for name in sensors])
    )
    return (
        decode_records(filtered)
        .filter("is_object")
        .withColumn("sensor_key", record_key_text())
    )


def get_latest_records(
    records: DataFrame, sensors: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` decoded records per sensor key, ranked from 1 in ``place``."""
    sort_keys = [key.desc() for key in recency_sort_keys()]
    return get_top_n_per_group(
        get_readings_by_key(records, sensors), "sensor_key", sort_keys, count
    )


def latest_readings(
    records: DataFrame,
    sensors: Sensors,
    count: int = COUNT_ARG.default,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the latest ``count`` topic records per sensor, ranked from 1 in ``place``.

    Records are ranked by event time, so a late-arriving old reading does not outrank newer ones.
    """
    latest = get_latest_records(
        records, validate_sensors(sensors, rules), COUNT_ARG.check(count)
    )
    return latest.select(
        "sensor_key", "place", *RECORD_ID, *PAYLOAD_COLUMNS, "event_time"
    )


def get_latest_daily_stats(
    curated: DataFrame, sensors: Sequence[str], days: int
) -> DataFrame:
    """Aggregate each sensor's last ``days`` dates with data; ``place`` 1 is the latest date."""
    daily_stats = (
        curated.filter(col("sensor_type").isin(*sensors) & col("year").isNotNull())
        .groupBy("sensor_type", *DATE_PARTS)
        .agg(F.count("*").alias("record_count"), *value_aggregates())
    )
    latest = get_top_n_per_group(
        daily_stats, "sensor_type", [desc(part) for part in DATE_PARTS], days
    )
    date = partition_date().cast("string").alias("date")
    metric_cols = ("record_count", "avg_value", "min_value", "max_value")
    return latest.select("sensor_type", "place", date, *metric_cols)


def query_daily_stats(
    curated: DataFrame,
    sensors: Sensors,
    days: int = DAYS_ARG.default,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the count, mean, min and max for each sensor's last ``days`` dates with data."""
    return get_latest_daily_stats(
        curated, validate_sensors(sensors, rules), DAYS_ARG.check(days)
    ).drop("place")


def get_latest_anomalies(
    curated: DataFrame, sensors: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` anomalies per sensor, ranked in ``place``.

    Rows with a null event time are excluded. Ties are broken by descending value.
    """
    anomalies = curated.filter(
        col("sensor_type").isin(*sensors)
        & col("is_anomaly")
        & col("event_time").isNotNull()
    )
    latest = get_top_n_per_group(
        anomalies, "sensor_type", [desc("event_time"), desc("value")], limit
    )
    return latest.select("sensor_type", "place", "value", "event_time")


def query_recent_anomalies(
    curated: DataFrame,
    sensors: Sensors,
    limit: int = LIMIT_ARG.default,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the latest ``limit`` anomalies per sensor, with ISO-8601 timestamp strings."""
    latest = get_latest_anomalies(
        curated, validate_sensors(sensors, rules), LIMIT_ARG.check(limit)
    )
    return latest.withColumn("timestamp", format_iso_timestamp("event_time")).drop(
        "event_time"
    )
