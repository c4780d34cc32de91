"""Replay stored records to a stream in batches based on their original ingestion time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, lit, struct

from gaugelake.functions.clock import DAY, period_index
from gaugelake.operators.lookups import join_lookup
from gaugelake.sources.scratch import materialize
from gaugelake.sources.storage import Location
from gaugelake.sources.topic import FolderTopic


class DeliverySimulator:
    """Stage records in numbered batches and publish each to ``topic`` only when it is released."""

    def __init__(self, records: DataFrame, number: Column, path: str) -> None:
        root = Location(records.sparkSession, path)
        self._held = root / "held"
        self._released = root / "released"
        batched_df = records.withColumn("delivery", number)
        batched_df.write.partitionBy("delivery").parquet(self._held.path)
        self._released.make_folder()
        self.topic = FolderTopic(records.sparkSession, self._released.path)

    @classmethod
    def every(
        cls, batch_interval: timedelta, records: DataFrame, path: str
    ) -> DeliverySimulator:
        """Create one batch per epoch-aligned interval of ingestion time."""
        return cls(records, period_index("ingestion_ts", batch_interval), path)

    @classmethod
    def split_at(
        cls, cutoffs: Sequence[datetime], records: DataFrame, path: str
    ) -> DeliverySimulator:
        """Split by ingestion time: batch 1 precedes all ``cutoffs``, and each starts a new batch."""
        cutoff_flags = (
            (col("ingestion_ts") >= cutoff).cast("int") for cutoff in cutoffs
        )
        return cls(records, sum(cutoff_flags, lit(1)), path)

    @classmethod
    def daily_prefixes(cls, records: DataFrame, path: str) -> DeliverySimulator:
        """Create daily batches, numbered by epoch day, that preserve each partition's offset order.

        After each batch, a partition has every record up to its highest offset ingested by that day.
        """
        day = period_index("ingestion_ts", DAY).alias("day")
        max_offsets_df = records.groupBy("record_partition", day).agg(
            F.max("record_offset").alias("peak")
        )
        daily_max_offsets = collect_list(struct("day", "peak")).alias("days")
        lookup_df = max_offsets_df.groupBy("record_partition").agg(daily_max_offsets)
        candidate_days = F.filter(
            "days", lambda entry: entry["peak"] >= col("record_offset")
        )
        batched_df = join_lookup(
            records, materialize(lookup_df), ["record_partition"]
        ).select(*records.columns, array_min(candidate_days)["day"].alias("delivery"))
        return cls(batched_df, col("delivery"), path)

    def release(self, number: int) -> None:
        """Publish batch ``number`` to the topic; do nothing if it has no records."""
        batch_dir = self._held / f"delivery={number}"
        if batch_dir.exists():
            batch_dir.move_to(self._released / str(number))

    def release_each(self) -> Iterator[int]:
        """Release the remaining batches in order, yielding each batch number after its release."""
        for number in sorted(
            int(name.partition("=")[2]) for name in self._held.names()
        ):
            self.release(number)
            yield number
