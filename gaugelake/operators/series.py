"""Time series analysis per source: reporting gaps, stuck values and anomaly episodes.

The data is skewed: one source may hold a third of all rows. To avoid processing a whole series in
one task, series are partitioned into time blocks and only boundary rows are compared across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    timestamp_micros,
    when,
)

from gaugelake.functions.clock import (
    DAY,
    SECOND,
    floor_div,
    micros,
    micros_between,
    period_index,
)

SERIES_KEYS = ("source", "sensor_type")

_SERIES_BLOCK_KEYS = ("block", *SERIES_KEYS)


def filter_series_readings(curated: DataFrame) -> DataFrame:
    """Keep rows with a non-null source and event time."""
    return curated.filter(col("source").isNotNull() & col("event_time").isNotNull())


def reporting_gaps(
    curated: DataFrame, silence: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps longer than ``silence`` in each source's readings.

    A gap that is still open at the dataset's latest event time has a null ``gap_end``.
    """
    readings = filter_series_readings(curated)
    # A gap longer than a block cannot lie inside one, so each block's first and last time suffice.
    blocks = readings.groupBy("source", period_index("event_time", silence)).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("gap_start")
    )
    gap_end = lead("first").over(Window.partitionBy("source").orderBy("first"))
    max_event_time = readings.agg(F.max("event_time")).scalar()
    gap_micros = micros_between("gap_start", coalesce("gap_end", max_event_time))
    return (
        blocks.select("source", "gap_start", gap_end.alias("gap_end"))
        .filter(gap_micros > micros(silence))
        .withColumn("gap_seconds", floor_div(gap_micros, micros(SECOND)))
    )


def align_series(
    curated: DataFrame,
    sensors: Sequence[str],
    slot_duration: timedelta = timedelta(minutes=5),
    carry_for: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Resample each source's readings to epoch-aligned slots, with one mean column per sensor.

    Missing means are forward-filled for up to ``carry_for``; ``carried`` counts the filled sensors.
    To avoid sorting the series, each mean is exploded into the few slots it can fill, and each
    slot selects the most recent non-null mean.
    """
    sensor_values = [
        when(col("sensor_type") == sensor, col("value")) for sensor in sensors
    ]
    mean_cols = [f"mean_{index}" for index in range(len(sensors))]
    slots = (
        filter_series_readings(curated)
        .filter(col("sensor_type").isin(*sensors))
        .groupBy("source", period_index("event_time", slot_duration).alias("slot"))
        .agg(
            count("*").alias("readings"),
            *(avg(v).alias(name) for v, name in zip(sensor_values, mean_cols)),
        )
    )
    age = col("age")
    sensor_ages = [when(col(name).isNotNull(), age) for name in mean_cols]
    slot_start = timestamp_micros((col("slot") + age) * micros(slot_duration)).alias(
        "slot_start"
    )
    return (
        slots.withColumn(
            "age", explode(sequence(lit(0), lit(carry_for // slot_duration)))
        )
        .groupBy("source", slot_start)
        .agg(
            *(
                min_by(*mean_and_age).alias(sensor)
                for sensor, *mean_and_age in zip(sensors, mean_cols, sensor_ages)
            ),
            F.sum(when(age == 0, col("readings")).otherwise(0)).alias("readings"),
            sum(
                when(F.min(sensor_age) > 0, 1).otherwise(0)
                for sensor_age in sensor_ages
            ).alias("carried"),
        )
    )


def stuck_runs(
    curated: DataFrame, min_instants: int = 6, block: timedelta = DAY
) -> DataFrame:
    """Find runs of a constant sensor value over at least ``min_instants`` consecutive timestamps."""
    points = _aggregate_by_event_time(curated, col("value"))
    constant_value = when(col("min_value") == col("max_value"), col("min_value"))
    return _find_runs(points, constant_value, block, min_instants=min_instants).select(
        *SERIES_KEYS,
        col("first").alias("run_start"),
        col("last").alias("run_end"),
        col("state").alias("value"),
        "instants",
    )


def anomaly_episodes(
    curated: DataFrame,
    max_pause: timedelta = timedelta(minutes=30),
    block: timedelta = DAY,
) -> DataFrame:
    """Find runs of consecutive anomalous timestamps at most ``max_pause`` apart in each series."""
    points = _aggregate_by_event_time(curated, when(col("is_anomaly"), col("value")))
    anomaly_state = when(col("min_value").isNotNull(), True)
    return _find_runs(points, anomaly_state, block, max_pause=max_pause).select(
        *SERIES_KEYS,
        col("first").alias("episode_start"),
        col("last").alias("episode_end"),
        "instants",
        "min_value",
        "max_value",
    )


def _aggregate_by_event_time(curated: DataFrame, value: Column) -> DataFrame:
    """Compute the min and max of ``value`` per series and event time."""
    return (
        filter_series_readings(curated)
        .groupBy(*SERIES_KEYS, "event_time")
        .agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    )


def _find_runs(
    points: DataFrame,
    state: Column,
    block: timedelta,
    max_pause: timedelta | None = None,
    min_instants: int = 1,
) -> DataFrame:
    """Find each series' maximal runs of points with the same non-null state (gaps and islands)."""
    spans = points.select(
        *SERIES_KEYS,
        period_index("event_time", block).alias("block"),
        col("event_time").alias("first"),
        col("event_time").alias("last"),
        state.alias("state"),
        lit(1).alias("instants"),
        "min_value",
        "max_value",
    ).withColumns(
        {
            "opens": lag("first").over(_block_window()).isNull(),
            "closes": lead("first").over(_block_window()).isNull(),
            "continues": _continues_previous_span(max_pause),
            "next_state": lead("state").over(_block_window()),
        }
    )
    is_boundary = col("opens") | col("closes")
    is_qualifying_run = col("state").isNotNull() & (col("instants") >= min_instants)
    matches_adjacent = col("continues") | (col("state") == col("next_state"))
    block_runs = _merge_spans(
        spans.filter(is_boundary | is_qualifying_run | matches_adjacent)
    )

    # Interior runs are already complete and keep their block. Boundary runs share one null block
    # per series, where each block's first run directly follows the previous block's last run.
    candidate_runs = (
        block_runs.filter(is_boundary | is_qualifying_run)
        .withColumn("block", when(~is_boundary, col("block")))
        .withColumn("continues", col("opens") & _continues_previous_span(max_pause))
    )
    return _merge_spans(candidate_runs).filter(is_qualifying_run)


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_BLOCK_KEYS).orderBy("first")


def _continues_previous_span(max_pause: timedelta | None) -> Column:
    """Check whether a span has the previous span's state and starts within ``max_pause``, if set."""
    same_state = col("state") == lag("state").over(_block_window())
    if max_pause is None:
        return same_state
    gap_micros = micros_between(lag("last").over(_block_window()), "first")
    return same_state & (gap_micros <= micros(max_pause))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each span flagged as ``continues`` into the previous span."""
    cumulative_window = _block_window().rowsBetween(Window.unboundedPreceding, 0)
    max_agg_cols = ("last", "max_value", "state", "opens", "closes")
    return (
        spans.withColumn(
            "run", F.sum(when(col("continues"), 0).otherwise(1)).over(cumulative_window)
        )
        .groupBy(*_SERIES_BLOCK_KEYS, "run")
        .agg(
            F.min("first").alias("first"),
            F.min("min_value").alias("min_value"),
            F.sum("instants").alias("instants"),
            *(F.max(name).alias(name) for name in max_agg_cols),
        )
    )
