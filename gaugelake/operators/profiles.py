"""Approximate statistics over curated history, using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from gaugelake.operators.reports import partition_date

# 2^14 registers give a standard error below 1%.
_LOG2_REGISTERS = 14


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute each group's row count and percentiles, with a relative rank error of 1/accuracy."""
    estimates = percentile_approx(value_col, list(percentiles.values()), accuracy)
    summary = df.groupBy(*group_cols).agg(
        count("*").alias("readings"), estimates.alias("at")
    )
    percentile_cols = (
        col("at")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return summary.select(*group_cols, "readings", *percentile_cols)


def value_percentiles(curated: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate monthly percentiles per sensor, for reviewing valid ranges and anomaly limits."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    group_cols = ["sensor_type", "year", "month"]
    return approximate_percentiles(curated, group_cols, "value", percentiles, accuracy)


def active_sources(curated: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct counts of all sources and of sources with anomalies.

    The input is scanned once: each monthly HyperLogLog sketch is the union of its daily sketches.
    """
    # Hash the source name because the sketch ignores empty strings.
    source_hash = xxhash64("source")
    daily_sketches = (
        curated.filter(col("source").isNotNull() & col("year").isNotNull())
        .groupBy(partition_date().alias("date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(source_hash, _LOG2_REGISTERS).alias("seen"),
            hll_sketch_agg(when(col("is_anomaly"), source_hash), _LOG2_REGISTERS).alias(
                "flagged"
            ),
        )
    )
    periods = create_map(lit("day"), col("date"), lit("month"), trunc("date", "month"))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("sources"),
            hll_sketch_estimate(hll_union_agg("flagged")).alias("anomalous_sources"),
        )
    )
