"""Reports over curated rows. Anomaly flags are used as stored and rows are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    make_date,
    stddev_samp,
)

from gaugelake.functions.measures import sum_flags

DATE_PARTS = ("year", "month", "day")


def partition_date() -> Column:
    """Build a date from the partition columns; filtering on it enables partition pruning."""
    return make_date(*DATE_PARTS)


def top_anomaly_days(curated: DataFrame, days: int = 5) -> DataFrame:
    """Return the dates with the most anomalies, breaking ties by earliest date, nulls first."""
    return (
        curated.groupBy(*DATE_PARTS)
        .agg(sum_flags().alias("anomalies"))
        .orderBy(desc_nulls_last("anomalies"), *DATE_PARTS)
        .limit(days)
    )


def sensor_totals(curated: DataFrame) -> DataFrame:
    """Compute row count, mean, min, max, sample stddev and anomaly percentage per sensor type."""
    return curated.groupBy("sensor_type").agg(
        count("*").alias("row_count"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        stddev_samp("value").alias("stddev_value"),
        (100.0 * sum_flags() / count("*")).alias("anomaly_rate_pct"),
    )


def sensor_stats(curated: DataFrame) -> DataFrame:
    """Return ``sensor_totals`` without the row count."""
    return sensor_totals(curated).drop("row_count")


def temperature_daily(curated: DataFrame) -> DataFrame:
    """Compute the daily mean temperature and anomaly count, sorted by date with nulls first."""
    return (
        curated.filter(col("sensor_type") == "temperature")
        .groupBy(*DATE_PARTS)
        .agg(avg("value").alias("avg_temp"), sum_flags().alias("anomaly_count"))
        .orderBy(*DATE_PARTS)
    )


def sensor_types(curated: DataFrame) -> DataFrame:
    """Return the distinct sensor types in the data, including retired ones."""
    return curated.select("sensor_type").distinct()


def filter_by_month(
    curated: DataFrame, sensor: str, year: int, month: int
) -> DataFrame:
    """Filter to one sensor and month, pruning other partitions when reading from storage."""
    in_month = (col("year") == year) & (col("month") == month)
    return curated.filter((col("sensor_type") == sensor) & in_month)


def filter_by_date_range(
    curated: DataFrame, sensor: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter to one sensor and an inclusive date range, pruning other partitions."""
    return curated.filter(
        (col("sensor_type") == sensor) & partition_date().between(start_date, end_date)
    )


def full_count(curated: DataFrame) -> DataFrame:
    """Return the curated row count as a single row; Parquet provides it from file footers."""
    return curated.agg(count("*").alias("full_count"))


def count_zone_rows(
    curated: DataFrame, sensor: str, year: int, month: int
) -> DataFrame:
    """Return one row with ``full_count`` and a partition-pruned count for one sensor and month."""
    pruned_count = filter_by_month(curated, sensor, year, month).agg(count("*"))
    return full_count(curated).select("*", pruned_count.scalar().alias("pruned_count"))
