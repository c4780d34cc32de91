"""Baseline statistics and outlier detection for each source and sensor, based on its history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    stddev_samp,
    when,
)

from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.readings import RECORD_ID
from gaugelake.operators.series import SERIES_KEYS
from gaugelake.sources.literals import arrow_schema
from gaugelake.sources.scratch import materialize

MIN_READINGS = 30
Z_SCORE_THRESHOLD = 3.0

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-6
_CLIPPED_SCHEMA = (
    "source string, sensor_type string, readings bigint, kept bigint, rounds int, "
    "baseline_mean double, baseline_stddev double"
)


def compute_baselines(
    curated: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute the mean and sample stddev of each non-constant series with enough readings."""
    moments = _compute_moments(_select_series_values(curated).groupBy(*SERIES_KEYS))
    is_eligible = (col("kept") >= min_readings) & (col("baseline_stddev") > 0)
    return moments.filter(is_eligible).select(
        *SERIES_KEYS, "baseline_mean", "baseline_stddev"
    )


def detect_outliers(
    readings: DataFrame, history: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return the batch or streaming readings whose absolute z-score exceeds ``z_threshold``.

    Baselines are computed from ``history`` once, at call time.
    """
    baselines = materialize(compute_baselines(history))
    z_score = (col("value") - col("baseline_mean")) / col("baseline_stddev")
    output_cols = (
        *RECORD_ID,
        *SERIES_KEYS,
        "event_time",
        "value",
        "baseline_mean",
        "baseline_stddev",
    )
    return (
        join_lookup(readings, baselines, SERIES_KEYS, typical_rows=history)
        .select(*output_cols, z_score.alias("z_score"))
        .filter(F.abs("z_score") > z_threshold)
    )


def clipped_baselines(
    curated: DataFrame,
    min_readings: int = MIN_READINGS,
    max_passes: int = 10,
    max_gathered: int = 200_000,
) -> DataFrame:
    """Compute robust baselines by sigma clipping until convergence or ``max_passes``.

    A series of up to ``max_gathered`` values is collected into one row and clipped in memory, using
    a single shuffle. Longer series stay distributed and need one aggregation per pass. ``rounds``
    counts the passes that removed at least one value.
    """
    values_df = _select_series_values(curated)
    exceeds_limit = col("kept") > max(max_gathered, min_readings)
    long_moments = materialize(
        _compute_moments(values_df.groupBy(*SERIES_KEYS)).filter(exceeds_limit)
    )
    if long_moments.isEmpty():
        return _sigma_clip_arrays(values_df, min_readings, max_passes)
    joined_df = join_lookup(
        values_df, long_moments.select(*SERIES_KEYS, "kept"), SERIES_KEYS, how="left"
    )
    is_long = col("kept").isNotNull()
    long_values_df = materialize(joined_df.filter(is_long).drop("kept"))
    short_baselines = _sigma_clip_arrays(
        joined_df.filter(~is_long), min_readings, max_passes
    )
    long_baselines = _sigma_clip_distributed(long_values_df, long_moments, max_passes)
    return short_baselines.unionByName(long_baselines.select(*short_baselines.columns))


def _select_series_values(curated: DataFrame) -> DataFrame:
    return curated.filter(col("source").isNotNull()).select(*SERIES_KEYS, "value")


def _compute_moments(grouped: GroupedData) -> DataFrame:
    min_value = F.min("value")
    max_value = F.max("value")
    return grouped.agg(
        count("*").alias("kept"),
        avg("value").alias("baseline_mean"),
        when(min_value == max_value, 0.0)
        .otherwise(stddev_samp("value"))
        .alias("baseline_stddev"),
        min_value.alias("lowest"),
        max_value.alias("highest"),
    )


def _sigma_clip_distributed(
    values_df: DataFrame, moments: DataFrame, max_passes: int
) -> DataFrame:
    """Sigma-clip distributed series. Retained values form a range, so only its bounds are tracked."""

    def is_outlier(col_name: str) -> Column:
        max_deviation = Z_SCORE_THRESHOLD * col("baseline_stddev") + _TOLERANCE
        return F.abs(col(col_name) - col("baseline_mean")) > max_deviation

    has_outliers = is_outlier("lowest") | is_outlier("highest")
    is_inlier = col("value").between(col("lowest"), col("highest")) & ~is_outlier(
        "value"
    )
    state_df = moments.withColumns({"readings": col("kept"), "rounds": lit(0)})
    for iteration in range(1, max_passes + 1):
        unconverged_df = state_df.filter(has_outliers)
        if unconverged_df.isEmpty():
            break
        inliers_df = join_lookup(values_df, unconverged_df, SERIES_KEYS).filter(
            is_inlier
        )
        updated_df = _compute_moments(
            inliers_df.groupBy(*SERIES_KEYS, "readings")
        ).withColumn("rounds", lit(iteration))
        state_df = materialize(state_df.filter(~has_outliers).unionByName(updated_df))
    return state_df


def _sigma_clip_arrays(
    values_df: DataFrame, min_readings: int, max_passes: int
) -> DataFrame:
    """Sigma-clip each series as a single array. Each must be short enough to fit in memory."""
    schema = arrow_schema(_CLIPPED_SCHEMA)

    # Both closures are serialized by value, so executors do not need this library installed.
    def clip_series(series: np.ndarray) -> tuple[int, int, int, float, float]:
        inliers = series
        for iteration in range(max_passes + 1):
            mean = inliers.mean()
            stddev = inliers.std(ddof=1) if np.ptp(inliers) else 0.0
            is_outlier = (
                np.abs(inliers - mean) > Z_SCORE_THRESHOLD * stddev + _TOLERANCE
            )
            if iteration == max_passes or not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
        return len(series), len(inliers), iteration, mean, stddev

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats_cols = zip(
                *(clip_series(series.values.to_numpy()) for series in batch["values"])
            )
            yield pa.record_batch(
                [*batch.select(SERIES_KEYS).columns, *stats_cols], schema=schema
            )

    return (
        values_df.groupBy(*SERIES_KEYS)
        .agg(collect_list("value").alias("values"))
        .filter(size("values") >= min_readings)
        .mapInArrow(clip_batches, _CLIPPED_SCHEMA)
    )
