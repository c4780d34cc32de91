"""Streaming ingestion from the topic into the raw, curated and consumption zones.

Each zone has its own query and checkpoint, so one zone can lag, fail or be replayed without
affecting the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.clock import micros, micros_between
from gaugelake.operators import quality, windows, zones
from gaugelake.operators.readings import AnyRules, get_valid_readings
from gaugelake.rules import STANDARD_RULES
from gaugelake.sources.lake import Lake
from gaugelake.sources.topic import Topic
from gaugelake.streaming.runner import (
    DEFAULT_TRIGGER,
    StreamRun,
    await_all,
    start_append,
)

MAIN_ZONES = ("raw", "curated", "consumption")
ALL_ZONES = (*MAIN_ZONES, "quarantine")


@dataclass(frozen=True)
class ZoneWriters:
    """Streaming writers for the lake zones. Set ``shared`` to let batch jobs write to them too.

    Readings whose event time is more than ``max_lead`` ahead of their ingestion time are excluded
    from the averages, because they would advance the watermark and close windows prematurely.
    """

    topic: Topic
    lake: Lake
    run: StreamRun
    rules: AnyRules = STANDARD_RULES
    shared: bool = False
    lateness: timedelta = windows.ALLOWED_LATENESS
    max_lead: timedelta | None = None

    def start(self, zone: str) -> StreamingQuery:
        """Start the streaming query for ``zone``, which must be one of ``ALL_ZONES``."""
        df = self._rows(zone)
        table = self.lake.zones[zone]
        config = self.run.part(zone)
        return start_append(
            df, table, config, self.shared, stateless=zone != "consumption"
        )

    def run_all(self, zone_names: Sequence[str] = MAIN_ZONES) -> None:
        """Run the zone queries until they terminate. If one fails, stop all and raise its error."""
        queries = []
        try:
            for zone in zone_names:
                queries.append(self.start(zone))
            await_all(*queries)
        finally:
            for query in queries:
                query.stop()

    def _rows(self, zone: str) -> DataFrame:
        records = self.topic.stream()
        if zone == "quarantine":
            return quality.get_quarantine_records(records, self.rules)
        readings = get_valid_readings(records, self.rules)
        if zone == "raw":
            return zones.raw_rows(readings)
        if zone == "curated":
            return zones.curated_rows(readings)
        if self.max_lead is not None:
            lead_micros = micros_between("ingestion_ts", "event_time")
            readings = readings.filter(lead_micros <= micros(self.max_lead))
        final_windows = windows.compute_window_averages(
            windows.apply_watermark(readings, self.lateness)
        )
        return windows.to_consumption_rows(final_windows)


def run_ingest(
    source: Topic,
    lake_root: str,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    rules: AnyRules = STANDARD_RULES,
    shared: bool = False,
) -> None:
    """Ingest into the three main zones under ``lake_root``, resuming from any checkpoints."""
    lake = Lake(source.spark, lake_root)
    ZoneWriters(
        source, lake, StreamRun(checkpoint_root, trigger), rules, shared
    ).run_all()
