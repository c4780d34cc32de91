"""Jobs that span the whole lake."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gaugelake.functions.clock import period_start
from gaugelake.operators import reports, zones
from gaugelake.operators.readings import AnyRules
from gaugelake.operators.windows import WINDOW_DURATION
from gaugelake.rules import STANDARD_RULES
from gaugelake.sources.csv_folder import export_csv
from gaugelake.sources.lake import Lake
from gaugelake.sources.topic import Topic
from gaugelake.streaming.ingest import ZoneWriters
from gaugelake.streaming.runner import AVAILABLE_NOW, StreamRun, await_all


def ingest_and_report(
    topic: Topic, lake: Lake, checkpoint_root: str, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Stream unread topic records into the curated zone, then export the zone's sensor totals."""
    ingest = ZoneWriters(topic, lake, StreamRun(checkpoint_root, AVAILABLE_NOW), rules)
    await_all(ingest.start("curated"))
    totals_df = reports.sensor_totals(lake.curated.read())
    return export_csv(totals_df, f"{lake.root}/reports/sensor_totals")


def compute_zone_totals(lake: Lake) -> DataFrame:
    """Return row, reading and anomaly counts and the sum of values per zone and sensor.

    Raw and curated totals should match. Consumption totals exclude open windows, late readings and
    readings with no event time.
    """
    reading_metrics = {
        "readings": lit(1),
        "anomalies": col("is_anomaly").cast("int"),
        "value_sum": col("value"),
    }
    window_metrics = {
        "readings": col("observation_count"),
        "anomalies": col("anomaly_count"),
        "value_sum": col("avg_value") * col("observation_count"),
    }
    zone_dfs = {
        "raw": zones.decode_raw_lines(lake.raw.read()).withColumns(reading_metrics),
        "curated": lake.curated.read().withColumns(reading_metrics),
        "consumption": lake.consumption.read().withColumns(window_metrics),
    }
    metric_dfs = (
        df.select(lit(name).alias("zone"), "sensor_type", *reading_metrics)
        for name, df in zone_dfs.items()
    )
    return (
        reduce(DataFrame.unionByName, metric_dfs)
        .groupBy("zone", "sensor_type")
        .agg(
            F.count("*").alias("stored_rows"),
            *(F.sum(name).alias(name) for name in reading_metrics),
        )
    )


def build_window_reconciliation(lake: Lake, corrections_df: DataFrame) -> DataFrame:
    """Return each zone's reading count and the restored count per sensor and five-minute window.

    Readings with no event time are grouped under a null window.
    """
    group_keys = (
        "sensor_type",
        period_start("event_time", WINDOW_DURATION).alias("window_start"),
    )
    source_dfs = (
        zones.decode_raw_lines(lake.raw.read()).select(
            *group_keys, lit(1).alias("raw")
        ),
        lake.curated.read().select(*group_keys, lit(1).alias("curated")),
        lake.consumption.read(),
        corrections_df.select("sensor_type", "window_start", "missed"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("sensor_type", "window_start")
        .agg(
            F.count("raw").alias("raw_rows"),
            F.count("curated").alias("curated_rows"),
            F.sum("observation_count").alias("observation_count"),
            F.max("avg_value").alias("avg_value"),
            coalesce(F.sum("missed"), lit(0)).alias("restored"),
        )
    )


def zone_sizes(lake: Lake, **overrides: DataFrame) -> DataFrame:
    """Return the stored row count and reading count for each zone, including empty zones.

    For a zone named in ``overrides``, count the given DataFrame instead of the full zone.
    """
    zone_aggs = {
        "raw": (lake.raw, F.count("*")),
        "curated": (lake.curated, F.count("*")),
        "consumption": (lake.consumption, coalesce(F.sum("observation_count"), lit(0))),
    }
    size_dfs = (
        (overrides[name] if name in overrides else zone.read()).agg(
            lit(name).alias("zone"),
            F.count("*").alias("stored_rows"),
            count.alias("readings"),
        )
        for name, (zone, count) in zone_aggs.items()
    )
    return reduce(DataFrame.unionByName, size_dfs)
