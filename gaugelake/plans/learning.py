"""Plans that train models on historical readings and topic records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugelake.models import baselines, daily_cycle, thresholds
from gaugelake.models.climate_clusters import (
    ClimateClusterModel,
    compute_climate_features,
)
from gaugelake.models.forecast import HourlyForecastModel, compute_hourly_actuals
from gaugelake.operators.readings import decode_records, get_valid_readings
from gaugelake.rules import TEMPERATURE
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.scratch import materialize, new_scratch_path
from gaugelake.sources.stored_table import StoredTable

FORECAST_FROM = datetime(2026, 5, 27, tzinfo=UTC)


def clipped_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the baseline mean and standard deviation per source and sensor, excluding outliers."""
    return baselines.clipped_baselines(ExportReader(spark, tables_dir).history())


def source_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a six-cluster climate model, then use it to assign each source to a cluster."""
    features = materialize(
        compute_climate_features(ExportReader(spark, tables_dir).history())
    )
    model = ClimateClusterModel(spark, new_scratch_path(spark, "climate-clusters"))
    model.fit(features)
    return model.assign(features)


def learned_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the normal range per sensor that best matches producer anomaly flags on the topic."""
    return thresholds.learn_thresholds(
        decode_records(ExportReader(spark, tables_dir).records())
    )


def daily_cycle_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a daily cycle model per source and sensor, then read the coefficients back."""
    coefficients = daily_cycle.fit_daily_cycles(
        ExportReader(spark, tables_dir).history()
    )
    table = StoredTable.for_rows(coefficients, new_scratch_path(spark, "daily-cycles"))
    table.create(coefficients)
    return table.read()


def temperature_forecast(
    spark: SparkSession, tables_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Train on history before ``start`` and return hourly temperature forecasts with actuals."""
    reader = ExportReader(spark, tables_dir)
    model = HourlyForecastModel(
        spark, new_scratch_path(spark, "temperature-forecast"), TEMPERATURE
    )
    model.fit(reader.history(), before=start)
    return model.predict(
        compute_hourly_actuals(
            get_valid_readings(reader.records(), [TEMPERATURE]), start
        )
    )
