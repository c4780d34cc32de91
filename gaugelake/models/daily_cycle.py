"""Fit a daily cycle per series: ``value = level + sin_coef * sin(angle) + cos_coef * cos(angle)``.

The period is one UTC day. Least squares needs only the means and covariances of a series, so all
series are fitted in a single aggregation regardless of their length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
    var_pop,
)

from gaugelake.functions.clock import DAY, micros, micros_since_period_start, utc_hour
from gaugelake.operators.series import SERIES_KEYS, filter_series_readings

COEFFICIENTS = ("level", "sin_coef", "cos_coef")


def day_angle(timestamp: Column | str) -> Column:
    """Return the time of day in radians: 2 * pi times the elapsed fraction of the UTC day."""
    return 2 * math.pi * (micros_since_period_start(timestamp, DAY) / micros(DAY))


def expected_value(timestamp: Column | str) -> Column:
    """Return the value predicted at ``timestamp`` by the row's ``COEFFICIENTS``."""
    angle = day_angle(timestamp)
    return col("level") + col("sin_coef") * sin(angle) + col("cos_coef") * cos(angle)


def compute_cycle_moments(curated: DataFrame) -> DataFrame:
    """Compute the means and covariances of sine, cosine and value for each series.

    Also counts the distinct hours of the day that the series covers.
    """
    angle = day_angle("event_time")
    features_df = filter_series_readings(curated).withColumns(
        {"sin": sin(angle), "cos": cos(angle), "hour": utc_hour("event_time")}
    )
    return features_df.groupBy(*SERIES_KEYS).agg(
        count("*").alias("readings"),
        bit_count(bit_or(expr("shiftleft(1, hour)"))).alias("hours"),
        (F.min("value") < F.max("value")).alias("varies"),
        *(avg(name).alias(f"mean_{name}") for name in ("sin", "cos", "value")),
        *(var_pop(name).alias(f"var_{name}") for name in ("sin", "cos", "value")),
        covar_pop("sin", "cos").alias("cov_sin_cos"),
        covar_pop("sin", "value").alias("cov_sin_value"),
        covar_pop("cos", "value").alias("cov_cos_value"),
    )


def solve_cycle_coefficients(moments_df: DataFrame) -> DataFrame:
    """Add ``COEFFICIENTS`` by solving the normal equations from ``compute_cycle_moments``."""
    var_sin = col("var_sin")
    var_cos = col("var_cos")
    cov_sin_cos = col("cov_sin_cos")
    cov_sin_value = col("cov_sin_value")
    cov_cos_value = col("cov_cos_value")
    determinant = var_sin * var_cos - cov_sin_cos * cov_sin_cos
    slopes = {
        "sin_coef": try_divide(
            cov_sin_value * var_cos - cov_cos_value * cov_sin_cos, determinant
        ),
        "cos_coef": try_divide(
            cov_cos_value * var_sin - cov_sin_value * cov_sin_cos, determinant
        ),
    }
    mean_cycle = col("sin_coef") * col("mean_sin") + col("cos_coef") * col("mean_cos")
    return moments_df.withColumns(slopes).withColumn(
        "level", col("mean_value") - mean_cycle
    )


def fit_daily_cycles(curated: DataFrame, min_hours: int = 8) -> DataFrame:
    """Return the daily cycle coefficients and RMSE of each series.

    Skips constant series and those covering fewer than ``min_hours`` distinct hours of the day.
    """
    moments_df = compute_cycle_moments(curated).filter(
        (col("hours") >= min_hours) & col("varies")
    )
    explained_variance = col("sin_coef") * col("cov_sin_value") + col("cos_coef") * col(
        "cov_cos_value"
    )
    rmse = sqrt(greatest(col("var_value") - explained_variance, lit(0.0)))
    return solve_cycle_coefficients(moments_df).select(
        *SERIES_KEYS, "readings", *COEFFICIENTS, rmse.alias("rmse")
    )
