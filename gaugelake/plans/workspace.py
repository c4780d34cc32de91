"""Scratch lakes and checkpoint locations for the plans that write data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions.clock import DAY
from gaugelake.sources.deliveries import DeliverySimulator
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.lake import Lake
from gaugelake.sources.scratch import new_scratch_path
from gaugelake.streaming.ingest import ZoneWriters
from gaugelake.streaming.runner import AVAILABLE_NOW, StreamRun

# Replays do not need to wait between micro-batches.
IMMEDIATE_TRIGGER = "0 seconds"


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a new shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_lake_with_history(tables: ExportReader) -> Lake:
    """Create a lake and seed its curated zone with the archived readings."""
    lake = create_empty_lake(tables.spark)
    lake.curated.create(tables.history())
    return lake


def create_lake_from_daily_batches(tables: ExportReader, shared: bool = False) -> Lake:
    """Create a lake and populate its consumption zone by streaming the records in daily batches."""
    lake = create_empty_lake(tables.spark)
    simulator = DeliverySimulator.every(DAY, tables.records(), f"{lake.root}/topic")
    writers = ZoneWriters(
        simulator.topic, lake, create_stream_run(lake, IMMEDIATE_TRIGGER), shared=shared
    )
    replay_deliveries(simulator, writers.start("consumption"))
    return lake


def checkpoints(lake: Lake) -> str:
    """Return the checkpoint directory for the lake's streaming queries."""
    return f"{lake.root}/checkpoints"


def create_stream_run(lake: Lake, trigger: str = AVAILABLE_NOW) -> StreamRun:
    """Create a stream config that uses the lake's checkpoint directory.

    The default trigger processes all available data and then stops.
    """
    return StreamRun(checkpoints(lake), trigger)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the ``with`` block ends."""
    try:
        yield query
    finally:
        query.stop()


def replay_deliveries(simulator: DeliverySimulator, query: StreamingQuery) -> None:
    """Release batches one at a time, waiting for ``query`` to process each, then stop the query."""
    with running(query):
        for _ in simulator.release_each():
            query.processAllAvailable()
