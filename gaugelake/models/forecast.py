"""Forecast a sensor's hourly mean at each source from the source's level and daily cycle.

The cycle of a source with little history is shrunk towards the fleet-wide cycle. A source with no
history falls back to the fleet-wide forecast.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from gaugelake.functions.clock import HOUR, period_start
from gaugelake.models.daily_cycle import (
    COEFFICIENTS,
    compute_cycle_moments,
    expected_value,
    solve_cycle_coefficients,
)
from gaugelake.rules import SensorRule
from gaugelake.sources.scratch import cached
from gaugelake.sources.stored_table import StoredTable

# The prior has the weight of this many readings distributed uniformly over the day, for which
# sine and cosine each have a variance of 0.5.
_PRIOR_READINGS = 24
_HARMONIC_VARIANCE = 0.5

_COEFFICIENT_COLUMNS = dict.fromkeys(COEFFICIENTS, "double")


@dataclass(frozen=True)
class HourlyForecastModel:
    """Hourly forecast model for the sensor in ``rule``, persisted under ``path``."""

    spark: SparkSession
    path: str
    rule: SensorRule

    def fit(self, curated_df: DataFrame, before: datetime) -> None:
        """Fit the model on the sensor's readings prior to the ``before`` cutoff and persist it."""
        training_df = curated_df.filter(
            (col("sensor_type") == self.rule.sensor) & (col("event_time") < before)
        ).withColumn("value", self._plausible(col("value")))
        with cached(compute_cycle_moments(training_df)) as moments_df:
            self._fleet.create(self._fit_fleet(moments_df))
            fleet_coefs = self._fleet.read().first()
            self._sources.create(
                _solve_ridge(moments_df, fleet_coefs.sin_coef, fleet_coefs.cos_coef)
            )

    def predict(self, hours_df: DataFrame) -> DataFrame:
        """Add the stored model's ``forecast`` for each ``source`` and ``hour_start``."""
        fleet_coefs = self._fleet.read().first().asDict()
        with_coefs_df = hours_df.join(self._sources.read(), "source", "left").fillna(
            fleet_coefs
        )
        forecast = self._plausible(expected_value(col("hour_start") + HOUR / 2))
        return with_coefs_df.select(*hours_df.columns, forecast.alias("forecast"))

    @property
    def _fleet(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/fleet", _COEFFICIENT_COLUMNS)

    @property
    def _sources(self) -> StoredTable:
        columns = {"source": "string", **_COEFFICIENT_COLUMNS}
        return StoredTable(self.spark, f"{self.path}/sources", columns)

    def _fit_fleet(self, moments_df: DataFrame) -> DataFrame:
        """Fit the fleet-wide cycle from moments averaged across sources.

        Falls back to a constant at the midpoint of the valid range if there is no history.
        """
        moment_cols = [
            name
            for name in moments_df.columns
            if name.startswith(("mean_", "var_", "cov_"))
        ]
        avg_moments_df = moments_df.agg(
            F.sum("readings").alias("readings"),
            *(avg(name).alias(name) for name in moment_cols),
        )
        midpoint = (self.rule.valid_min + self.rule.valid_max) / 2
        default_coefs = {"level": midpoint, "sin_coef": 0.0, "cos_coef": 0.0}
        return _solve_ridge(avg_moments_df, 0.0, 0.0).fillna(default_coefs)

    def _plausible(self, value: Column) -> Column:
        return least(
            greatest(value, lit(self.rule.valid_min)), lit(self.rule.valid_max)
        )


def compute_hourly_actuals(readings_df: DataFrame, since: datetime) -> DataFrame:
    """Count and average one sensor's readings per source and UTC hour, starting at ``since``."""
    return (
        readings_df.filter(col("source").isNotNull() & (col("event_time") >= since))
        .groupBy("source", period_start("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("readings"), avg("value").alias("actual"))
    )


def _solve_ridge(
    moments_df: DataFrame, prior_sin_coef: float, prior_cos_coef: float
) -> DataFrame:
    """Solve a ridge regression towards the prior; fewer readings mean stronger shrinkage."""
    penalty = _PRIOR_READINGS * _HARMONIC_VARIANCE / col("readings")
    penalised_moments = {
        "var_sin": col("var_sin") + penalty,
        "var_cos": col("var_cos") + penalty,
        "cov_sin_value": col("cov_sin_value") + penalty * prior_sin_coef,
        "cov_cos_value": col("cov_cos_value") + penalty * prior_cos_coef,
    }
    return solve_cycle_coefficients(moments_df.withColumns(penalised_moments))
