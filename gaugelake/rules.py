"""Valid ranges and anomaly thresholds for each sensor type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SensorRule:
    """A sensor's inclusive valid range and optional anomaly thresholds.

    A value is anomalous if it is strictly below ``anomaly_below`` or above ``anomaly_above``.
    """

    sensor: str
    unit: str
    valid_min: float
    valid_max: float
    anomaly_below: float | None = None
    anomaly_above: float | None = None


Rules = Sequence[SensorRule]

# The sensors that every site has, with their units, valid ranges and anomaly thresholds.
TEMPERATURE = SensorRule("temperature", "C", 15.0, 45.0, anomaly_above=35.0)
HUMIDITY = SensorRule("humidity", "%", 30.0, 95.0, anomaly_above=90.0)
PRESSURE = SensorRule(
    "pressure", "hPa", 980.0, 1040.0, anomaly_below=990.0, anomaly_above=1030.0
)

STANDARD_RULES: Rules = (TEMPERATURE, HUMIDITY, PRESSURE)


def sensor_names(rules: Rules = STANDARD_RULES) -> list[str]:
    """Return the sensor names in ``rules``, preserving their order."""
    return [rule.sensor for rule in rules]
