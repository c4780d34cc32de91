"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when


def sum_flags(flag_col: str = "is_anomaly") -> Column:
    """Count true flags. Return null if all flags are null, since the count is unknown."""
    return F.sum(col(flag_col).cast("int"))


def value_aggregates() -> list[Column]:
    """Return the ``avg_value``, ``min_value`` and ``max_value`` aggregates for grouped readings."""
    return [
        avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def rollup_aggregates(count_col: str) -> list[Column]:
    """Merge partial aggregates as if the underlying readings were aggregated directly.

    Requires the ``value_aggregates`` columns, ``anomaly_count`` and a row count in ``count_col``.
    """
    weighted_mean = F.sum(col("avg_value") * col(count_col)) / F.sum(count_col)
    # Reuse the mean of a single-row group to avoid floating-point drift over repeated merges.
    mean = when(count("*") == 1, F.min("avg_value")).otherwise(weighted_mean)
    return [
        mean.alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum(count_col).alias(count_col),
        F.sum("anomaly_count").alias("anomaly_count"),
    ]


def share_pct(count_col: str, within: str) -> Column:
    """Return ``count_col`` as a percentage of its total over a window partitioned by ``within``."""
    return 100.0 * col(count_col) / F.sum(count_col).over(Window.partitionBy(within))
