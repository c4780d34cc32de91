"""Ingestion lag metrics for readings. Clock skew appears as negative or very large lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_millis

from gaugelake.functions.clock import HOUR, floor_div, period_start
from gaugelake.operators.profiles import approximate_percentiles

_LAG_BUCKET_MS = 1 << 20


def with_lag(readings: DataFrame) -> DataFrame:
    """Add ``lag_ms``, dropping readings without an event time."""
    lag = unix_millis("ingestion_ts") - col("timestamp_ms")
    return readings.filter(col("event_time").isNotNull()).withColumn("lag_ms", lag)


def hourly_lag(readings: DataFrame, band_millis: int = _LAG_BUCKET_MS) -> DataFrame:
    """Compute the mean, min, max and exact p95 lag per sensor and ingestion hour.

    To avoid sorting a full hour of readings in one task, a lag histogram locates the bucket that
    contains the p95 rank. Only that bucket's distinct lags, at most ``band_millis``, are sorted.
    """
    group_keys = ["sensor_type", "ingestion_hour"]
    lag_counts_df = (
        with_lag(readings)
        .withColumn("ingestion_hour", period_start("ingestion_ts", HOUR))
        .groupBy(*group_keys, "lag_ms")
        .agg(count("*").alias("copies"))
        .withColumn("band", floor_div(col("lag_ms"), band_millis))
    )
    histogram_df = lag_counts_df.groupBy(*group_keys, "band").agg(
        F.sum("copies").alias("size"),
        F.sum(col("lag_ms").cast("decimal(19,0)") * col("copies")).alias("total"),
        F.min("lag_ms").alias("least"),
        F.max("lag_ms").alias("greatest"),
    )
    hour_window = Window.partitionBy(*group_keys)
    hourly_count = F.sum("size").over(hour_window)
    count_below_bucket = F.sum("size").over(hour_window.orderBy("band")) - col("size")
    p95_buckets_df = histogram_df.select(
        struct(*group_keys, "band").alias("hour_band"),
        "size",
        hourly_count.alias("readings"),
        (F.sum("total").over(hour_window).cast("double") / hourly_count).alias(
            "avg_lag_ms"
        ),
        F.min("least").over(hour_window).alias("min_lag_ms"),
        F.max("greatest").over(hour_window).alias("max_lag_ms"),
        (floor_div(95 * hourly_count + 99, 100) - count_below_bucket).alias(
            "rank_in_band"
        ),
    ).filter(col("rank_in_band").between(1, col("size")))
    running_window = Window.partitionBy("hour_band").orderBy("lag_ms")
    return (
        lag_counts_df.select(
            struct(*group_keys, "band").alias("hour_band"), "lag_ms", "copies"
        )
        .join(p95_buckets_df, "hour_band")
        .withColumn(
            "reached", F.sum("copies").over(running_window) - col("rank_in_band")
        )
        .filter(col("reached").between(0, col("copies") - 1))
        .select(
            *(f"hour_band.{name}" for name in group_keys),
            "readings",
            "avg_lag_ms",
            "min_lag_ms",
            "max_lag_ms",
            col("lag_ms").alias("p95_lag_ms"),
        )
    )


def source_lag_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 lag per source to help detect slow links and clock skew."""
    percentiles = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    return approximate_percentiles(
        with_lag(readings), ["source"], "lag_ms", percentiles, accuracy
    )
