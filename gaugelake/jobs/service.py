"""Web service handlers that return small results as plain Python values.

Queries read only the most recent partitions they need, so latency does not increase as history
grows. Only the requested number of rows is collected to the driver.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import islice
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gaugelake.jobs import publishing
from gaugelake.jobs.topic_tail import TopicTail
from gaugelake.operators import posts, reads
from gaugelake.operators.readings import payload_json_fields
from gaugelake.operators.reads import DAYS_ARG, LIMIT_ARG, COUNT_ARG
from gaugelake.rules import STANDARD_RULES, Rules
from gaugelake.sources.exports import SCHEMAS
from gaugelake.sources.literals import literal_table
from gaugelake.sources.stored_table import PartitionValues, StoredTable
from gaugelake.sources.topic import Topic

QueryResult = list[dict[str, Any]]


def sensor_types(zone: StoredTable) -> list[str]:
    """List the sensor types that have data, opening one file per sensor partition."""
    curated_df = zone.read()
    sensors = sorted(zone.values_below())
    return [
        name
        for name in sensors
        if not curated_df.filter(col("sensor_type") == name).isEmpty()
    ]


def latest(
    topic: Topic,
    sensor: str,
    count: int = COUNT_ARG.default,
    rules: Rules = STANDARD_RULES,
    memory: str | None = None,
) -> QueryResult:
    """Return the payloads of a sensor's latest ``count`` records, newest first.

    If ``memory`` is set to a state directory, only records added since the last call are read.
    """
    reads.validate_sensors(sensor, rules)
    COUNT_ARG.check(count)
    if memory:
        latest_df = (
            TopicTail(topic, memory, count, rules)
            .catch_up(sensor)
            .dropna(subset="place")
        )
    else:
        latest_df = reads.latest_readings(topic.read(), sensor, count, rules)
    return _sort_by_position(
        _collect_as_dicts(latest_df.select("place", *payload_json_fields()))
    )


def daily_stats(
    zone: StoredTable,
    sensor: str,
    days: int = DAYS_ARG.default,
    rules: Rules = STANDARD_RULES,
) -> QueryResult:
    """Return count, mean, min and max for a sensor's last ``days`` days with data, oldest first."""
    sensors, days = reads.validate_sensors(sensor, rules), DAYS_ARG.check(days)
    rows = _query_latest_partitions(
        zone,
        sensor,
        lambda df: reads.get_latest_daily_stats(df, sensors, days),
        days,
        dates=days,
    )
    return _sort_by_position(rows)[::-1]


def anomalies(
    zone: StoredTable,
    sensor: str,
    limit: int = LIMIT_ARG.default,
    rules: Rules = STANDARD_RULES,
) -> QueryResult:
    """Return the value and time of a sensor's latest ``limit`` anomalies, newest first."""
    sensors, limit = reads.validate_sensors(sensor, rules), LIMIT_ARG.check(limit)
    rows = _query_latest_partitions(
        zone,
        sensor,
        lambda df: reads.query_recent_anomalies(df, sensors, limit, rules),
        limit,
    )
    return _sort_by_position(rows)


def post(topic: Topic, body: str, rules: Rules = STANDARD_RULES) -> dict[str, Any]:
    """Publish one reading with the current timestamp and return it with its partition and offset.

    Raises ``ValueError`` if ``body`` fails validation.
    """
    request = (secrets.randbits(63), datetime.now(UTC), body)
    posts_df = literal_table(topic.spark, [request], SCHEMAS["reading_posts"])
    outcome = posts.validate_posts(posts_df, rules).first().outcome
    if outcome != "accepted":
        raise ValueError(f"the reading is refused: {outcome}")
    receipt_df = publishing.publish_with_receipts(posts_df, topic, rules).select(
        struct(*payload_json_fields()).alias("reading"),
        col("record_partition").alias("partition"),
        col("record_offset").alias("offset"),
    )
    return receipt_df.first().asDict(recursive=True)


def _query_latest_partitions(
    zone: StoredTable,
    sensor: str,
    query: Callable[[DataFrame], DataFrame],
    num_rows: int,
    dates: int = 1,
) -> QueryResult:
    """Run ``query`` on a sensor's latest ``dates`` partitions.

    The lookback grows until the result has ``num_rows`` rows or no older partitions remain.
    """
    while True:
        partitions = list(islice(_iter_partitions_desc(zone, (sensor,)), dates))
        rows = _collect_as_dicts(
            query(zone.read_folders(partitions)).drop("sensor_type")
        )
        if len(rows) == num_rows or len(partitions) < dates:
            return rows
        dates *= 4


def _iter_partitions_desc(
    zone: StoredTable, prefix: PartitionValues
) -> Iterator[PartitionValues]:
    """Lazily list the leaf date partitions under ``prefix``, newest first."""
    if len(prefix) == len(zone.partition_by):
        yield prefix
        return
    for value in sorted(zone.values_below(prefix), key=int, reverse=True):
        yield from _iter_partitions_desc(zone, (*prefix, value))


def _collect_as_dicts(df: DataFrame) -> QueryResult:
    return [row.asDict() for row in df.collect()]


def _sort_by_position(rows: QueryResult) -> QueryResult:
    sorted_rows = sorted(rows, key=itemgetter("place"))
    return [
        {name: value for name, value in row.items() if name != "place"}
        for row in sorted_rows
    ]
