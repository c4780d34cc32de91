"""End-to-end maintenance job for a lake written by the ingest job."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from gaugelake.jobs import compaction, consumption, curation
from gaugelake.sources.copies import is_copy_up_to_date
from gaugelake.sources.lake import Lake
from gaugelake.streaming.ingest import ZoneWriters
from gaugelake.streaming.runner import AVAILABLE_NOW


def maintain_lake(
    ingest: ZoneWriters, new_lake: Lake, file_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every zone into ``new_lake``, then backfill its curated and consumption zones.

    Stop the ingest job first, and restart it afterwards on ``new_lake`` with the same checkpoints.
    No rows are removed from the source lake. Reruns skip completed zones and backfill nothing
    twice, so an interrupted run can safely be retried. Returns the corrected windows.
    """
    if ingest.run.part("curated").progress(new_lake.spark).query_id() is None:
        raise ValueError(
            f"{ingest.run.checkpoint} holds no checkpoint of the ingest job"
        )
    for name, zone in ingest.lake.zones.items():
        if zone.location.exists() and not is_copy_up_to_date(
            new_lake.zones[name], zone
        ):
            compaction.compact(zone, new_lake.zones[name].path, file_bytes)
    # The curated writer may lag behind the raw writer. Drain its backlog first, or the repair would
    # treat unread records as missing and they would be written twice.
    catch_up_config = replace(ingest.run, trigger=AVAILABLE_NOW)
    replace(ingest, lake=new_lake, run=catch_up_config).run_all(["curated"])
    curation.repair_from_raw(new_lake.raw.read(), new_lake.curated)
    closed_until = (
        ingest.run.part("consumption").progress(new_lake.spark).closed_until()
    )
    curated_df = new_lake.curated.read()
    return consumption.repair_late_windows(
        curated_df, new_lake.consumption, closed_until
    )
