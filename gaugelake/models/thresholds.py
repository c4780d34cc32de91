"""Learn each sensor's normal band from the noisy anomaly labels set by producers.

Including a value in the band classifies its normal examples correctly and its anomalous examples
incorrectly; the difference between the two counts is the value's gain. The best band is the
maximum-sum subarray of gains ordered by value, that is, the largest increase in the prefix sum
from a low point to a later high point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from gaugelake.functions.limits import is_finite


def learn_thresholds(
    payloads_df: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Return the band that misclassifies the fewest examples for each sensor.

    Ties are broken by the lowest band, then the widest. The search is exact: distinct values are
    range-partitioned into ``num_slices`` evenly sized slices (chosen by Spark if omitted), each
    slice is searched independently, and per-slice summaries are merged to find bands that span
    multiple slices.
    """
    gains_df = (
        payloads_df.dropna(subset=["sensor", "anomaly"])
        .filter(is_finite(col("value")))
        .groupBy("sensor", "value")
        .agg(count("*").alias("examples"), count_if(~col("anomaly")).alias("normal"))
        .withColumn("gain", 2 * col("normal") - col("examples"))
    )
    repartition_args = (
        [num_slices, "sensor", "value"] if num_slices else ["sensor", "value"]
    )
    sliced_df = gains_df.repartitionByRange(*repartition_args).withColumn(
        "slice", spark_partition_id()
    )
    best_bands_df = (
        _merge_slice_summaries(_summarise_slices(sliced_df))
        .groupBy("sensor")
        .agg(
            *(F.sum(name).alias(name) for name in ("examples", "normal")),
            F.max("band").alias("band"),
        )
    )
    return best_bands_df.select(
        "sensor",
        "examples",
        (-col("band.negated_min")).alias("normal_min"),
        col("band.max").alias("normal_max"),
        (col("normal") - col("band.gain")).alias("errors"),
    )


def _summarise_slices(gains_df: DataFrame) -> DataFrame:
    """Compute the totals, minimum and maximum prefix sums, and best band per sensor and slice."""
    running_window = (
        Window.partitionBy("sensor", "slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum, value = col("total"), col("value")
    return (
        gains_df.withColumn("total", F.sum("gain").over(running_window))
        .withColumn(
            "low",
            F.min(_point_struct(prefix_sum - col("gain"), value)).over(running_window),
        )
        .withColumn("high", _point_struct(prefix_sum, value))
        .groupBy("sensor", "slice")
        .agg(
            *(F.sum(name).alias(name) for name in ("examples", "normal", "gain")),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max(_band_struct(col("low"), col("high"))).alias("band"),
        )
    )


def _merge_slice_summaries(summaries_df: DataFrame) -> DataFrame:
    """Replace each slice's best band with one starting in an earlier slice if that is better."""
    slice_window = Window.partitionBy("sensor").orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def add_prior_gain(name: str) -> Column:
        return _point_struct(col("before") + col(f"{name}.total"), col(f"{name}.value"))

    earlier_low = col("earlier_low")
    cross_slice_band = when(
        earlier_low.isNotNull(), _band_struct(earlier_low, add_prior_gain("high"))
    )
    return (
        summaries_df.withColumn(
            "before", coalesce(F.sum("gain").over(preceding_window), lit(0))
        )
        .withColumn("earlier_low", F.min(add_prior_gain("low")).over(preceding_window))
        .withColumn("band", greatest("band", cross_slice_band))
    )


def _point_struct(prefix_sum: Column, value: Column) -> Column:
    return struct(prefix_sum.alias("total"), value.alias("value"))


def _band_struct(low: Column, high: Column) -> Column:
    """Build the band between two points as a struct ordered so that better bands sort higher."""
    return struct(
        (high["total"] - low["total"]).alias("gain"),
        (-low["value"]).alias("negated_min"),
        high["value"].alias("max"),
    )
