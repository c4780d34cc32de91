"""Idempotently insert rows that are missing from a stored table.

The table's contents are the only state, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from gaugelake.functions.clock import MAX_EPOCH_MILLIS, floor_div
from gaugelake.functions.conditions import any_of
from gaugelake.operators.duplicates import find_missing_rows
from gaugelake.sources.scratch import cached
from gaugelake.sources.stored_table import (
    PartitionValues,
    StoredTable,
    parquet_aggregate_pushdown,
)

# For batches up to this size, broadcast the 8-byte key hashes to prefilter the existing rows,
# provided that there are several existing rows per candidate.
MAX_SIFTING_ROWS = 2_000_000
_WORTH_SIFTING = 4

# Maximum number of ranges in a batch's time filter; using fewer only makes it less selective.
_TIME_RANGES = 64
_MILLIS_PER_MINUTE = 60_000


def find_absent(
    table: StoredTable,
    candidates: DataFrame,
    identity: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the first candidate by ``order`` for each ``identity`` key missing from ``table``.

    The key must start with a time column and determine the row's partition. Partition pruning and
    predicate pushdown limit the scan to the candidates' partitions and time ranges. Cache
    ``candidates``, as it is evaluated more than once.
    """
    partition_counts = {} if table.is_empty() else table.rows_per_folder(candidates)
    existing_df = table.read_folders(partition_counts)
    batch_size = sum(partition_counts.values())
    if partition_counts:
        existing_df = existing_df.filter(
            _build_time_range_filter(candidates, identity[0])
        )
    can_broadcast = 0 < batch_size <= MAX_SIFTING_ROWS
    if can_broadcast and _has_min_rows(
        existing_df, batch_size * _WORTH_SIFTING, table, partition_counts
    ):
        # Prefilter large partitions with a broadcast semi join to shuffle only possible matches.
        key_hash = xxhash64(*identity)
        key_hashes_df = broadcast(candidates.select(key_hash.alias("_digest")))
        existing_df = existing_df.withColumn("_digest", key_hash).join(
            key_hashes_df, "_digest", "left_semi"
        )
    return find_missing_rows(candidates, existing_df, identity, order)


def insert_missing_rows(
    table: StoredTable,
    candidates: DataFrame,
    identity: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Append the rows returned by ``find_absent`` without modifying existing files."""
    with cached(candidates):
        table.append(find_absent(table, candidates, identity, order))


def _has_min_rows(
    df: DataFrame,
    min_rows: int,
    table: StoredTable,
    partitions: Iterable[PartitionValues],
) -> bool:
    """Check whether ``df``, a time-filtered read of ``partitions``, has at least ``min_rows`` rows.

    Counting skips most of the data if ``table`` is sorted. Otherwise it may need a full scan, so
    first check the Parquet footers to see whether the unfiltered partitions have enough rows.
    """
    if not table.order_by:
        with parquet_aggregate_pushdown(table.spark):
            if table.read_folders(partitions).count() < min_rows:
                return False
    return df.count() >= min_rows


def _build_time_range_filter(df: DataFrame, time_col: str) -> Column:
    """Build a range predicate on ``time_col`` (timestamp or epoch millis) covering all of ``df``.

    The ranges exclude the largest gaps in the data, which are found from per-minute aggregates.
    """
    is_timestamp = dict(df.dtypes)[time_col] == "timestamp"
    epoch_time = unix_micros(time_col) if is_timestamp else col(time_col)
    millis = unix_millis(time_col) if is_timestamp else col(time_col)
    # Out-of-range times have high cardinality, so use one bucket on each side of the valid range.
    minute = when(
        millis.between(0, MAX_EPOCH_MILLIS), floor_div(millis, _MILLIS_PER_MINUTE)
    )
    bound_aggs = F.min(epoch_time).alias("first"), F.max(epoch_time).alias("last")
    minute_bounds_df = df.groupBy(minute, millis < 0).agg(*bound_aggs)
    ordered_window = Window.partitionBy(col("first").isNull()).orderBy("first")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = lag("last").over(ordered_window)
    gaps_df = minute_bounds_df.select(
        "first",
        coalesce(previous_end, F.max("last").over(unbounded_window)).alias("last"),
        (col("first").cast("double") - previous_end).alias("length"),
    )
    largest_gaps = gaps_df.orderBy(desc_nulls_first("length")).take(_TIME_RANGES)
    non_null_gaps = [gap for gap in largest_gaps if gap.first is not None]
    bounds = zip(
        sorted(gap.first for gap in non_null_gaps),
        sorted(gap.last for gap in non_null_gaps),
    )

    def to_time_literal(value: int) -> Column:
        return timestamp_micros(lit(value)) if is_timestamp else lit(value)

    predicates = [
        col(time_col).between(to_time_literal(start), to_time_literal(end))
        for start, end in bounds
    ]
    return any_of(
        predicates + [col(time_col).isNull()] * (len(non_null_gaps) < len(largest_gaps))
    )
