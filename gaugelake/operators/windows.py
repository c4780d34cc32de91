"""Event-time aggregations of readings: tumbling, sliding and session windows, alerts and roll-ups.

Functions that take readings support batch input and, after ``apply_watermark``, streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    create_map,
    explode,
    lit,
    session_window,
    when,
    window,
)

from gaugelake.functions.clock import (
    DAY,
    HOUR,
    date_parts,
    format_interval,
    month_start,
    period_start,
)
from gaugelake.functions.measures import sum_flags, rollup_aggregates, value_aggregates

# Five-minute windows with a two-minute watermark delay for late readings.
WINDOW_DURATION = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=2)

WINDOW_KEY = ("window_start", "window_end", "sensor_type")


def apply_watermark(
    readings: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Set a watermark so windows close once the latest event time is ``lateness`` past their end."""
    return readings.withWatermark("event_time", format_interval(lateness))


def event_window(
    duration: timedelta = WINDOW_DURATION, slide: timedelta | None = None
) -> Column:
    """Build an epoch-aligned ``event_time`` window: tumbling, or sliding if ``slide`` is set.

    Rows with a null event time are dropped.
    """
    return window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )


def window_bounds() -> list[Column]:
    """Return ``window_start`` and ``window_end`` for rows grouped by ``event_window``."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def window_aggregates() -> list[Column]:
    """Return the per-window aggregates stored in the consumption zone."""
    counts = [
        F.count("*").alias("observation_count"),
        sum_flags().alias("anomaly_count"),
    ]
    return [*value_aggregates(), *counts]


def compute_window_averages(
    readings: DataFrame, *extra_aggs: Column, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute mean, min, max, counts and any ``extra_aggs`` per sensor and non-empty window."""
    windows = readings.groupBy(event_window(duration), "sensor_type").agg(
        *window_aggregates(), *extra_aggs
    )
    return windows.select(*window_bounds(), "*").drop("window")


def to_consumption_rows(windows: DataFrame) -> DataFrame:
    """Add the consumption zone's UTC date parts, derived from ``window_start``."""
    return windows.withColumns(date_parts("window_start"))


def merge_windows(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per window and sensor."""
    return partial_aggs.groupBy(*WINDOW_KEY).agg(
        *rollup_aggregates("observation_count")
    )


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up window aggregates by hour, day and month, weighting means by reading count."""
    periods = create_map(
        *(lit("hour"), period_start("window_start", HOUR)),
        *(lit("day"), period_start("window_start", DAY)),
        *(lit("month"), month_start("window_start")),
    )
    group_cols = ("grain", "sensor_type", "period_start")
    count_cols = ("window_count", "observation_count")
    return (
        windows.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("window_count"), *rollup_aggregates("observation_count")
        )
        .select(
            *group_cols,
            *count_cols,
            "avg_value",
            "min_value",
            "max_value",
            "anomaly_count",
        )
    )


def compute_sliding_averages(
    readings: DataFrame,
    duration: timedelta = timedelta(minutes=15),
    slide: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Compute the mean and anomaly rate per sensor over sliding windows starting every ``slide``."""
    windows = readings.groupBy(event_window(duration, slide), "sensor_type").agg(
        F.count("*").alias("observation_count"),
        avg("value").alias("avg_value"),
        (100.0 * sum_flags() / F.count("*")).alias("anomaly_rate_pct"),
    )
    return windows.select(*window_bounds(), "*").drop("window")


def source_sessions(
    readings: DataFrame, gap_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group each source's readings into sessions split by gaps longer than ``gap_duration``."""
    return (
        readings.groupBy(
            "source", session_window("event_time", format_interval(gap_duration))
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("readings"),
            count_if("is_anomaly").alias("anomalies"),
        )
        .drop("session_window")
    )


def multi_sensor_alerts(
    readings: DataFrame, sensors: Sequence[str], min_sensors: int = 2
) -> DataFrame:
    """Find windows in which at least ``min_sensors`` of a source's ``sensors`` were anomalous."""
    # Normal readings must still advance the watermark. A filter that does not reference event_time
    # would be pushed down below the watermark, and then only the next anomaly could close a window.
    anomaly_time = when(
        col("is_anomaly") & col("source").isNotNull(), col("event_time")
    )
    counts = {
        f"{name}_anomalies": count_if(col("sensor_type") == name) for name in sensors
    }
    windows = (
        readings.filter(anomaly_time.isNotNull())
        .groupBy("source", event_window())
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("event_time").alias("first_anomaly"),
            sum((count > 0).cast("int") for count in counts.values()).alias(
                "anomalous_sensors"
            ),
        )
    )
    alerts = windows.filter(col("anomalous_sensors") >= min_sensors)
    window_start = col("window.start").alias("window_start")
    return alerts.select("source", window_start, *counts, "first_anomaly")
