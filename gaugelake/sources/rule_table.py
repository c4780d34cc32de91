"""Sensor rules stored as a table, so adding a sensor only requires a new row."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from gaugelake.rules import Rules, SensorRule
from gaugelake.sources.csv_folder import read_csv
from gaugelake.sources.exports import SCHEMAS, read_export
from gaugelake.sources.literals import literal_table
from gaugelake.sources.scratch import materialize


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a ``.csv`` file with a header, or from a Parquet file or directory.

    The result is a snapshot, so editing the file cannot affect a running stream.
    """
    if path.endswith(".csv"):
        rules_df = read_csv(spark, path, SCHEMAS["sensor_rules"])
    else:
        rules_df = read_export(spark, "sensor_rules", path)
    return _validate_rule_table(materialize(rules_df))


def rules_as_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """Convert ``rules`` to a DataFrame with one row per rule."""
    return literal_table(spark, map(astuple, rules), SCHEMAS["sensor_rules"])


def collect_rules(rules_df: DataFrame) -> list[SensorRule]:
    """Collect the rules to the driver, for callers that validate a sensor name before reading."""
    return [
        SensorRule(**row.asDict()) for row in _validate_rule_table(rules_df).collect()
    ]


def _validate_rule_table(rules_df: DataFrame) -> DataFrame:
    if duplicate := rules_df.groupBy("sensor").count().filter("count > 1").first():
        raise ValueError(f"sensor {duplicate.sensor!r} has more than one rule")
    return rules_df
