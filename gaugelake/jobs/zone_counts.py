"""Incrementally count the rows in each zone of a growing lake, avoiding repeated full scans.

Each count refreshes the file listing, so it sees the same files as any other reader. Data files
are immutable, so a path is enough to tell whether a file has already been counted.
"""

from __future__ import annotations

from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugelake.jobs import platform
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import literal_table
from gaugelake.sources.stored_table import StoredTable, parquet_aggregate_pushdown
from gaugelake.streaming.ingest import MAIN_ZONES

_SIZES_SCHEMA = "zone string, stored_rows bigint, readings bigint"


class _CountSnapshot(NamedTuple):
    files: frozenset[str] = frozenset()
    stored_rows: int = 0
    readings: int = 0


class ZoneCounter:
    """Compute ``zone_sizes`` for a lake, reusing previous counts where they are still valid."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._last = dict.fromkeys(MAIN_ZONES, _CountSnapshot())

    def sizes(self) -> DataFrame:
        """Return the current stored row count and reading count for each zone."""
        lake = self._lake
        baselines = {}
        uncounted_dfs = {}
        with parquet_aggregate_pushdown(lake.spark):
            for name, previous in self._last.items():
                baselines[name], uncounted_dfs[name] = _plan_incremental_count(
                    lake.zones[name], previous
                )
            increments = platform.zone_sizes(lake, **uncounted_dfs).collect()
        for name, row_count, reading_count in increments:
            baseline = baselines[name]
            self._last[name] = _CountSnapshot(
                baseline.files,
                baseline.stored_rows + row_count,
                baseline.readings + reading_count,
            )
        sizes = [
            (name, snapshot.stored_rows, snapshot.readings)
            for name, snapshot in self._last.items()
        ]
        return literal_table(lake.spark, sizes, _SIZES_SCHEMA).coalesce(1)


def _plan_incremental_count(
    zone: StoredTable, previous: _CountSnapshot
) -> tuple[_CountSnapshot, DataFrame]:
    """Return a snapshot of the current files with reusable counts, and the rows left to count."""
    zone_df = zone.read()
    files = frozenset(zone_df.inputFiles())
    if files == previous.files:
        return previous, zone_df.limit(0)
    new_file_names = {basename(path) for path in files - previous.files}
    skippable_files = {path for path in files if basename(path) not in new_file_names}
    # JSON has no footer row counts, so skip previously counted files, unless one was removed or
    # has the same name as a new file.
    if zone.format == "json" and skippable_files == previous.files:
        is_new = col("_metadata.file_name").isin(new_file_names)
        return previous._replace(files=files), (
            zone_df.filter(is_new) if skippable_files else zone_df
        )
    return _CountSnapshot(files), zone_df
