"""Recover readings that were rejected only because of their formatting or unit."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, translate, trim, when

from gaugelake.operators.readings import (
    AnyRules,
    validate_records,
    with_validation_flags,
)
from gaugelake.rules import HUMIDITY, PRESSURE, STANDARD_RULES, TEMPERATURE

# Non-standard units used by producers, each with a conversion to the sensor's standard unit.
UNIT_CONVERSIONS = (
    (TEMPERATURE, "F", lambda value: (value - 32) / 1.8),
    (HUMIDITY, "ratio", lambda value: value * 100),
    (PRESSURE, "kPa", lambda value: value * 10),
)
_DECIMAL_PATTERN = r"^-?[0-9]++(\.[0-9]++)?\z"


def recover_readings(
    records_df: DataFrame, rules: AnyRules = STANDARD_RULES
) -> DataFrame:
    """Return rejected records that pass validation after normalisation.

    Sensor names are trimmed and lowercased, quoted decimals are cast to numbers, and values with a
    unit in ``UNIT_CONVERSIONS`` are converted and rounded half up to two decimal places. The output
    schema matches ``get_valid_readings``.
    """
    rejected_df = validate_records(records_df, rules).filter(
        col("is_object") & ~col("is_valid")
    )
    raw_value = from_json(col("record_value").cast("string"), "value string")["value"]
    parsed_value = when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double"))
    sensor_name = translate(
        trim("sensor"), string.ascii_uppercase, string.ascii_lowercase
    )
    normalised_df = rejected_df.withColumns(
        {"sensor": sensor_name, "value": coalesce("value", parsed_value)}
    )
    revalidated_df = with_validation_flags(
        normalised_df.withColumns(_convert_units()), rules
    )
    return revalidated_df.filter("is_valid").withColumn("sensor_type", col("sensor"))


def _convert_units() -> dict[str, Column]:
    value, unit = col("value"), col("unit")
    for rule, from_unit, convert in UNIT_CONVERSIONS:
        needs_conversion = (col("sensor") == rule.sensor) & (col("unit") == from_unit)
        # The inner round removes floating-point error that could make an exact half round down.
        converted = F.round(F.round(convert(col("value")), 10), 2)
        value = when(needs_conversion, converted).otherwise(value)
        unit = when(needs_conversion, rule.unit).otherwise(unit)
    return {"value": value, "unit": unit}
