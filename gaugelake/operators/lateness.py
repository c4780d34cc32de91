"""Batch analysis of late data in the windowed stream, based on ingestion times.

Readings are assumed to arrive in micro-batches, one per epoch-aligned period. A batch's watermark
is the maximum event time of all earlier batches minus the allowed lateness. Windows that end at or
before the watermark are closed, and readings that arrive for them are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    struct,
    unix_millis,
    when,
)

from gaugelake.functions.clock import (
    SECOND,
    micros,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.ordering import with_running_aggregate
from gaugelake.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_DURATION,
    event_window,
    window_bounds,
    window_aggregates,
)
from gaugelake.sources.scratch import materialize

TRIGGER_INTERVAL = timedelta(seconds=30)
LATENESS_OPTIONS_SECONDS = (0, 30, 120, 600, 3600, 86400)

_BATCHES_PER_TASK = 10_000


def late_arrival_audit(
    readings: DataFrame,
    period: timedelta = TRIGGER_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count on-time, late-but-kept and dropped readings per sensor and ingestion date."""
    ingestion_date = utc_date("ingestion_ts").alias("ingestion_date")
    arrivals_df = (
        readings.filter(col("event_time").isNotNull())
        .groupBy(_batch_index(period), ingestion_date, "sensor_type", "event_time")
        .agg(count("*").alias("copies"))
    )
    is_dropped = _is_window_closed(
        period_start("event_time", WINDOW_DURATION), "seen", lateness
    )
    is_late = micros_between("event_time", "seen") > micros(lateness)
    status = when(is_dropped, "dropped").when(is_late, "late_kept").otherwise("on_time")
    status_counts = (
        F.sum(when(col("fate") == name, col("copies")).otherwise(0)).alias(name)
        for name in ("on_time", "late_kept", "dropped")
    )
    return (
        _with_prior_max_time(materialize(arrivals_df), "event_time")
        .withColumn("fate", status)
        .groupBy("sensor_type", "ingestion_date")
        .agg(F.sum("copies").alias("readings"), *status_counts)
    )


def compute_partial_windows(
    readings: DataFrame, period: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Compute partial window aggregates per batch, with the prior max event time as ``seen``.

    This is the only scan of the readings. Output size scales with the time range, not data volume.
    """
    partials_df = (
        readings.groupBy(_batch_index(period), event_window(), "sensor_type")
        .agg(*window_aggregates(), F.max("event_time").alias("newest"))
        .select(*window_bounds(), "*")
        .drop("window")
    )
    return _with_prior_max_time(materialize(partials_df), "newest")


def compute_lateness_tradeoff(
    partials_df: DataFrame, delay_seconds: Sequence[int] = LATENESS_OPTIONS_SECONDS
) -> DataFrame:
    """Count dropped readings, dropped anomalies and affected windows for each watermark delay."""
    delays = lit(list(delay_seconds))
    overdue_micros = micros_between("window_end", "seen")
    exceeded_delays = F.filter(
        delays, lambda delay: overdue_micros >= delay.cast("long") * micros(SECOND)
    )
    dropped_df = (
        partials_df.withColumn("delay_seconds", explode(exceeded_delays))
        .groupBy("delay_seconds")
        .agg(
            F.sum("observation_count").alias("dropped"),
            F.sum("anomaly_count").alias("dropped_anomalies"),
            count_distinct("sensor_type", "window_start").alias("windows_affected"),
        )
    )
    delays_df = partials_df.sparkSession.tvf.explode(delays).toDF("delay_seconds")
    return delays_df.join(dropped_df, "delay_seconds", "left").fillna(0)


def fast_clocks(
    readings: DataFrame,
    period: timedelta = TRIGGER_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Find sources that send future-dated readings, and the data loss they cause for all sources.

    A reading counts towards a source's ``lost_readings`` if that source's event time closed its
    window, and the window would still be open with event times capped at ingestion time.
    """
    lead_ms = unix_millis("event_time") - unix_millis("ingestion_ts")
    fast_source = when(lead_ms > 0, struct("source")).alias("fast")
    arrivals_df = materialize(
        readings.filter(col("event_time").isNotNull())
        .groupBy(
            _batch_index(period),
            period_start("event_time", WINDOW_DURATION).alias("start"),
            fast_source,
        )
        .agg(
            count("*").alias("readings"),
            F.max(lead_ms).alias("lead"),
            F.max("event_time").alias("claimed"),
            F.max(least("event_time", "ingestion_ts")).alias("credible"),
        )
    )
    prior_max_df = (
        _compute_prior_max_time(arrivals_df, struct("claimed", "fast.source"), "leader")
        .select("batch", col("leader.claimed").alias("seen"), "leader.source")
        .join(
            _compute_prior_max_time(arrivals_df, "credible", "credibly_seen"), "batch"
        )
    )
    dropped_df = (
        join_lookup(arrivals_df, materialize(prior_max_df), ["batch"])
        .filter(_is_window_closed("start", "seen", lateness))
        .filter(~_is_window_closed("start", "credibly_seen", lateness))
        .select("source", col("readings").alias("lost"))
    )
    future_dated_df = arrivals_df.filter(col("fast").isNotNull()).select(
        "fast.source", "readings", "lead"
    )
    return (
        future_dated_df.unionByName(dropped_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("readings").alias("readings_ahead"),
            F.max("lead").alias("max_lead_ms"),
            coalesce(F.sum("lost"), lit(0)).alias("lost_readings"),
        )
    )


def _batch_index(period: timedelta) -> Column:
    return period_index("ingestion_ts", period).alias("batch")


def _is_window_closed(
    window_start: Column | str, max_time_col: str, lateness: timedelta
) -> Column:
    """Return whether the watermark derived from ``max_time_col`` has reached the window's end."""
    return coalesce(
        micros_between(window_start, max_time_col)
        >= micros(WINDOW_DURATION + lateness),
        lit(False),
    )


def _with_prior_max_time(df: DataFrame, time_col: str) -> DataFrame:
    return join_lookup(
        df, materialize(_compute_prior_max_time(df, time_col, "seen")), ["batch"]
    )


def _compute_prior_max_time(
    df: DataFrame, time_col: Column | str, output_col: str
) -> DataFrame:
    """Return, for each batch, the maximum ``time_col`` of all earlier batches as ``output_col``.

    The result is null for the first batch.
    """
    batch_max_df = df.groupBy("batch").agg(F.max(time_col).alias("peak"))
    block = floor(col("batch") / _BATCHES_PER_TASK)
    prior_max_df = with_running_aggregate(
        batch_max_df,
        output_col,
        F.max,
        "peak",
        order=["batch"],
        block=block,
        inclusive=False,
    )
    return prior_max_df.select("batch", output_col)
