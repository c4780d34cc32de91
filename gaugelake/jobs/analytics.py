"""Analytics job that computes the standard reports on the curated zone and writes them as CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gaugelake.operators import reports
from gaugelake.sources.csv_folder import export_csv
from gaugelake.sources.lake import Lake, open_curated_zone

CURATED_VIEW = "curated"

REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "top_anomaly_days": reports.top_anomaly_days,
    "sensor_stats": reports.sensor_stats,
    "temperature_daily": reports.temperature_daily,
}


def register_curated_view(spark: SparkSession, curated_root: str) -> DataFrame:
    """Register the curated zone as the ``curated`` temporary view and return its DataFrame."""
    curated = open_curated_zone(spark, curated_root).read()
    curated.createOrReplaceTempView(CURATED_VIEW)
    return curated


def run_sql(statement: str, lake: Lake) -> DataFrame:
    """Run SQL against the ``raw``, ``curated``, ``consumption`` and ``quarantine`` views."""
    for name, zone in lake.zones.items():
        # Registering a zone triggers a file listing, so skip zones the statement does not mention.
        if name in statement.lower():
            zone.read().createOrReplaceTempView(name)
    return lake.spark.sql(statement)


def write_report(name: str, curated: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/name`` with the named report from ``REPORTS`` and read it back."""
    return export_csv(REPORTS[name](curated), f"{output_dir}/{name}")


def run_analytics(
    spark: SparkSession,
    curated_root: str,
    output_dir: str,
    sensor: str = "temperature",
    year: int = 2026,
    month: int = 5,
) -> dict[str, DataFrame]:
    """Write all reports and return them by name, plus zone and sensor-month row ``counts``."""
    curated = register_curated_view(spark, curated_root)
    results = {name: write_report(name, curated, output_dir) for name in REPORTS}
    return {**results, "counts": reports.count_zone_rows(curated, sensor, year, month)}


def unpivot_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the ``run_analytics`` results into one row per report, item and measure."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        measure_cols = report.drop("sensor_type", *reports.DATE_PARTS).columns
        wide_df = report.select(
            lit(name).alias("report"),
            _report_item_key(report).alias("item"),
            *(col(col_name).cast("double") for col_name in measure_cols),
        )
        return wide_df.unpivot(["report", "item"], measure_cols, "measure", "amount")

    return reduce(
        DataFrame.unionByName, (unpivot_report(*result) for result in results.items())
    )


def _report_item_key(report: DataFrame) -> Column:
    """Return the key of a report row: its sensor type, its date or ``all`` for the whole zone."""
    if "sensor_type" in report.columns:
        return col("sensor_type")
    if "day" in report.columns:
        return coalesce(reports.partition_date().cast("string"), lit("undated"))
    return lit("all")
