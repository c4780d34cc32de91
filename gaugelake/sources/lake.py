"""Zone layout of the data lake.

* raw: every valid reading as JSON, partitioned by ingestion hour, for replay and debugging;
* curated: the same readings as Parquet, partitioned by sensor and event date, for analysis;
* consumption: five-minute aggregates, partitioned by sensor and month, for dashboards;
* quarantine: suspect records with their original bytes, partitioned by ingestion date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gaugelake.functions.clock import MICROSECOND_FORMAT
from gaugelake.sources.stored_table import StoredTable

READING_COLUMNS = {
    "sensor_type": "string",
    "value": "double",
    "unit": "string",
    "event_time": "timestamp",
    "is_anomaly": "boolean",
    "source": "string",
}
WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "sensor_type": "string",
    "avg_value": "double",
    "min_value": "double",
    "max_value": "double",
    "observation_count": "bigint",
    "anomaly_count": "bigint",
}
_DATE_COLUMNS = {"year": "int", "month": "int", "day": "int"}
_RAW_COLUMNS = {
    "raw_json": "string",
    "ingestion_ts": "timestamp",
    **_DATE_COLUMNS,
    "hour": "int",
}
_QUARANTINE_COLUMNS = {
    "record_partition": "bigint",
    "record_offset": "bigint",
    "ingestion_ts": "timestamp",
    "reason": "string",
    "payload_bytes": "int",
    "record_key": "binary",
    "record_value": "binary",
    "ingestion_date": "date",
}
_RAW_OPTIONS = {"timestampFormat": MICROSECOND_FORMAT, "timeZone": "UTC"}


def open_curated_zone(spark: SparkSession, path: str) -> StoredTable:
    """The curated zone whose ``sensor_type=...`` folders lie directly under ``path``."""
    columns = {**READING_COLUMNS, **_DATE_COLUMNS}
    return StoredTable(spark, path, columns, ("sensor_type", *_DATE_COLUMNS))


@dataclass(frozen=True)
class Lake:
    """The data lake zones under one root directory."""

    spark: SparkSession
    root: str
    topic: str = "sensor-events"
    domain: str = "iot"

    @property
    def raw(self) -> StoredTable:
        """Valid readings as JSON lines."""
        path = f"{self.root}/raw/source=kafka/topic={self.topic}"
        partition_cols = (*_DATE_COLUMNS, "hour")
        return StoredTable(
            self.spark, path, _RAW_COLUMNS, partition_cols, "json", _RAW_OPTIONS
        )

    @property
    def curated(self) -> StoredTable:
        """Valid readings for this lake's domain, with anomaly flags."""
        return open_curated_zone(
            self.spark, f"{self.root}/curated/domain={self.domain}"
        )

    @property
    def curated_domains(self) -> StoredTable:
        """The curated zone across all domains, with ``domain`` as a partition column."""
        columns = {"domain": "string", **self.curated.columns}
        partition_cols = ("domain", *self.curated.partition_by)
        return StoredTable(self.spark, f"{self.root}/curated", columns, partition_cols)

    @property
    def consumption(self) -> StoredTable:
        """Five-minute aggregates per sensor."""
        columns = {**WINDOW_COLUMNS, **_DATE_COLUMNS}
        partition_cols = ("sensor_type", "year", "month")
        return StoredTable(
            self.spark, self.use_case("sensor_averages"), columns, partition_cols
        )

    @property
    def quarantine(self) -> StoredTable:
        """Corrupt or suspect topic records."""
        path = f"{self.root}/quarantine/records/topic={self.topic}"
        return StoredTable(self.spark, path, _QUARANTINE_COLUMNS, ("ingestion_date",))

    @property
    def unreadable_raw(self) -> StoredTable:
        """Raw lines that failed to parse during replay, stored unchanged."""
        return self.raw.at(f"{self.root}/quarantine/raw_lines/topic={self.topic}")

    @property
    def zones(self) -> dict[str, StoredTable]:
        """The four zone tables, keyed by name."""
        return {
            "raw": self.raw,
            "curated": self.curated,
            "consumption": self.consumption,
            "quarantine": self.quarantine,
        }

    def use_case(self, name: str) -> str:
        """Return the path of a use case's table in the consumption zone."""
        return f"{self.root}/consumption/use_case={name}"
