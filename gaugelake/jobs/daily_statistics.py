"""Incrementally maintain a table of daily statistics per sensor."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, year

from gaugelake.functions.clock import utc_date
from gaugelake.functions.measures import rollup_aggregates, value_aggregates
from gaugelake.operators.readings import get_valid_readings
from gaugelake.rules import STANDARD_RULES, Rules
from gaugelake.sources.journal import CommitLog
from gaugelake.sources.lake import Lake
from gaugelake.sources.scratch import materialize
from gaugelake.sources.stored_table import StoredTable

_KEY_COLUMNS = ("sensor_type", "event_date", "year")
_COLUMN_TYPES = {
    "sensor_type": "string",
    "event_date": "date",
    "record_count": "bigint",
    "avg_value": "double",
    "min_value": "double",
    "max_value": "double",
    "anomaly_count": "bigint",
    "last_delivery": "date",
    "year": "int",
}


class DailyStatistics:
    """The daily statistics table in ``lake``.

    A delivery is the batch of records ingested on one UTC date. Each is applied exactly once.
    """

    def __init__(self, lake: Lake) -> None:
        self.table = StoredTable(
            lake.spark, lake.use_case("daily_statistics"), _COLUMN_TYPES, ("year",)
        )
        self._journal = CommitLog(self.table)

    def read(self) -> DataFrame:
        """Return one row per sensor and event date."""
        return self.table.read().drop("year")

    def load_history(self, curated_df: DataFrame) -> None:
        """Bootstrap the table in a single scan of the rows ingested before the first delivery."""
        self._journal.upsert(
            "history", _summarise(curated_df, lit(None).cast("date")), _merge
        )

    def apply_deliveries(
        self, records_df: DataFrame, rules: Rules = STANDARD_RULES
    ) -> None:
        """Upsert new deliveries in date order. ``records_df`` must contain only complete days.

        Readings are decoded and aggregated in one pass, regardless of the number of deliveries.
        """
        delivery_date = utc_date("ingestion_ts")
        days = sorted(
            day for (day,) in records_df.select(delivery_date).distinct().collect()
        )
        pending_days = [
            day for day in days if not self._journal.has_applied(_batch_name(day))
        ]
        if not pending_days:
            return
        recent_df = records_df.filter(
            col("ingestion_ts") >= _utc_midnight(pending_days[0])
        )
        stats_df = materialize(
            _summarise(get_valid_readings(recent_df, rules), delivery_date)
        )
        for day in pending_days:
            changes = stats_df.filter(col("last_delivery") == day)
            self._journal.upsert(_batch_name(day), changes, _merge)

    def apply_finished_days(
        self, records_df: DataFrame, rules: Rules = STANDARD_RULES
    ) -> None:
        """Apply deliveries from a live topic, skipping the current, incomplete UTC day."""
        today = datetime.now(UTC).date()
        self.apply_deliveries(
            records_df.filter(col("ingestion_ts") < _utc_midnight(today)), rules
        )


def _batch_name(day: date) -> str:
    return f"delivery-{day}"


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _summarise(readings_df: DataFrame, delivery_date: Column) -> DataFrame:
    event_date = utc_date("event_time").alias("event_date")
    return (
        readings_df.filter(col("event_time").isNotNull())
        .groupBy("sensor_type", event_date, delivery_date.alias("last_delivery"))
        .agg(
            count("*").alias("record_count"),
            *value_aggregates(),
            count_if("is_anomaly").alias("anomaly_count"),
        )
        .withColumn("year", year("event_date"))
    )


def _merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *rollup_aggregates("record_count"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )
