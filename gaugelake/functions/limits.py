"""Range and anomaly checks using rules defined in code or in rule table columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from gaugelake.rules import Rules, SensorRule

Limit = Column | float | None


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def within_range(value: Column, lower: Limit, upper: Limit) -> Column:
    """Check that a value is finite and within the inclusive bounds. Never returns null."""
    return coalesce(value.between(lower, upper) & is_finite(value), lit(False))


def exceeds_limits(value: Column, lower: Limit, upper: Limit) -> Column:
    """Check if a value is strictly outside the bounds, ignoring null bounds. Never returns null."""
    return coalesce((value < lit(lower)) | (value > lit(upper)), lit(False))


def is_valid(sensor: Column, value: Column, rules: Rules) -> Column:
    """Check if the sensor has a rule and the value is within that rule's valid range."""
    return _check_sensor_rule(
        sensor, rules, lambda rule: within_range(value, rule.valid_min, rule.valid_max)
    )


def is_anomalous(sensor: Column, value: Column, rules: Rules) -> Column:
    """Check if the sensor has a rule and the value is outside that rule's anomaly thresholds."""
    return _check_sensor_rule(
        sensor,
        rules,
        lambda rule: exceeds_limits(value, rule.anomaly_below, rule.anomaly_above),
    )


def _check_sensor_rule(
    sensor: Column, rules: Rules, predicate: Callable[[SensorRule], Column]
) -> Column:
    case_expr = when(sensor.isNull(), False)
    for rule in rules:
        case_expr = case_expr.when(sensor == rule.sensor, predicate(rule))
    return case_expr.otherwise(False)
