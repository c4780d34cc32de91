"""Analytics plans over the historical readings in the curated zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugelake.jobs import analytics
from gaugelake.jobs.consumption import backfill_windows
from gaugelake.jobs.daily_statistics import DailyStatistics
from gaugelake.operators import duplicates, profiles, reports, series, windows
from gaugelake.operators.readings import get_valid_readings
from gaugelake.plans.workspace import create_empty_lake, create_lake_with_history
from gaugelake.rules import sensor_names
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.scratch import new_scratch_path


def analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the analytics job on the curated zone and return one row per report, item and measure."""
    lake = create_lake_with_history(ExportReader(spark, tables_dir))
    results = analytics.run_analytics(spark, lake.curated.path, f"{lake.root}/reports")
    return analytics.unpivot_reports(results)


def top_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the five days with the most anomalies."""
    return _report("top_anomaly_days", spark, tables_dir)


def sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the mean, min, max, standard deviation and anomaly rate per sensor type."""
    return _report("sensor_stats", spark, tables_dir)


def temperature_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the daily mean temperature and anomaly count."""
    return _report("temperature_daily", spark, tables_dir)


def full_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the historical readings without scanning any columns."""
    return reports.full_count(ExportReader(spark, tables_dir).history())


def pruned_count(
    spark: SparkSession,
    tables_dir: str,
    sensor: str = "temperature",
    year: int = 2026,
    month: int = 5,
) -> DataFrame:
    """Count all curated rows, and the rows for one sensor and month using partition pruning."""
    zone = create_lake_with_history(ExportReader(spark, tables_dir)).curated
    return reports.count_zone_rows(zone.read(), sensor, year, month)


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the consumption zone from all historical readings and read it back."""
    zone = create_empty_lake(spark).consumption
    backfill_windows(ExportReader(spark, tables_dir).history(), zone)
    return zone.read()


def consumption_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the stored five-minute windows up to hours, days and months."""
    return windows.roll_up(window_averages(spark, tables_dir))


def daily_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a daily statistics table from history, then upsert each daily batch from the topic."""
    reader = ExportReader(spark, tables_dir)
    statistics = DailyStatistics(create_empty_lake(spark))
    statistics.load_history(reader.history())
    statistics.apply_deliveries(reader.records())
    return statistics.read()


def hot_cold_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily statistics over the deduplicated union of topic and historical readings."""
    reader = ExportReader(spark, tables_dir)
    return duplicates.compute_hot_cold_daily_stats(
        get_valid_readings(reader.records()), reader.history()
    )


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each source's readings."""
    return series.reporting_gaps(ExportReader(spark, tables_dir).history())


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group consecutive anomalies into episodes per source and sensor."""
    return series.anomaly_episodes(ExportReader(spark, tables_dir).history())


def aligned_site_series(
    spark: SparkSession, tables_dir: str, carry_for: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Resample each source to five minutes with one column per sensor, forward-filling short gaps."""
    history = ExportReader(spark, tables_dir).history()
    return series.align_series(history, sensor_names(), carry_for=carry_for)


def value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each sensor's values."""
    return profiles.value_percentiles(ExportReader(spark, tables_dir).history())


def active_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active and anomalous sources per day and month."""
    return profiles.active_sources(ExportReader(spark, tables_dir).history())


def _report(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    history = ExportReader(spark, tables_dir).history()
    return analytics.write_report(name, history, new_scratch_path(spark, "reports"))
