"""Offset ranges and consumer lag for the topic's partitions.

A topic has few partitions and each may be very large, so offsets are first aggregated into
fixed-size blocks to avoid sorting an entire partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    when,
)

from gaugelake.functions.clock import MINUTE, floor_div, period_index
from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.ordering import with_running_aggregate
from gaugelake.operators.readings import decode_records, record_key_text
from gaugelake.sources.scratch import materialize

_OFFSETS_PER_BITMAP = 63
_OFFSETS_PER_BLOCK = 1 << 16


def summarise_partitions(records_df: DataFrame) -> DataFrame:
    """Summarise each partition's offset range, size, missing offsets and null or incorrect keys."""
    totals_df = (
        decode_records(records_df)
        .groupBy("record_partition")
        .agg(
            count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum(coalesce(octet_length("record_value"), lit(0))).alias(
                "payload_bytes"
            ),
            count_if(col("record_key").isNull()).alias("null_keys"),
            count_if(col("sensor") != record_key_text()).alias("miskeyed"),
            F.min("ingestion_ts").alias("first_ingested"),
            F.max("ingestion_ts").alias("last_ingested"),
        )
    )
    num_intervals = col("records") - 1
    return totals_df.join(
        _count_consecutive_offsets(records_df), "record_partition"
    ).select(
        "record_partition",
        "records",
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") - num_intervals).alias(
            "lost_offsets"
        ),
        (num_intervals - col("adjacent")).alias("gaps"),
        "payload_bytes",
        "null_keys",
        "miskeyed",
        "first_ingested",
        "last_ingested",
    )


def _count_consecutive_offsets(records_df: DataFrame) -> DataFrame:
    """Count the pairs of consecutive offsets in each partition.

    Each bitmap holds 63 offsets. Its 64th bit overlaps with the first offset of the next bitmap, so
    every consecutive pair appears in exactly one bitmap.
    """
    bitmap_index = floor_div(col("record_offset"), _OFFSETS_PER_BITMAP)
    bit_index = pmod("record_offset", lit(_OFFSETS_PER_BITMAP)).cast("int")
    primary_bit = struct(bitmap_index.alias("bitmap"), bit_index.alias("bit"))
    overlap_bit = struct(
        (bitmap_index - 1).alias("bitmap"), lit(_OFFSETS_PER_BITMAP).alias("bit")
    )
    bits_to_set = when(bit_index == 0, array(primary_bit, overlap_bit)).otherwise(
        array(primary_bit)
    )
    adjacent_bits = col("bits").bitwiseAND(shiftrightunsigned("bits", 1))
    return (
        records_df.select("record_partition", inline(bits_to_set))
        .groupBy("record_partition", "bitmap")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("bits"))
        .groupBy("record_partition")
        .agg(F.sum(bit_count(adjacent_bits)).alias("adjacent"))
    )


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer and partition, even if it was a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset")).alias("last")
    group_keys = ("consumer", "record_partition")
    return (
        commits_df.groupBy(*group_keys).agg(latest_commit).select(*group_keys, "last.*")
    )


def expired_positions(
    earliest_offsets_df: DataFrame, committed_df: DataFrame
) -> DataFrame:
    """Return committed offsets below their partition's ``first_offset``, with the expired count."""
    expired_count = (col("first_offset") - col("next_offset")).alias("expired_offsets")
    return (
        committed_df.join(earliest_offsets_df, "record_partition")
        .select(
            "consumer", "record_partition", "next_offset", "first_offset", expired_count
        )
        .filter(col("expired_offsets") > 0)
    )


def assign_partitions_and_offsets(
    new_df: DataFrame, existing_df: DataFrame, time_col: str, *tie_breakers: str
) -> DataFrame:
    """Assign partitions and offsets that append the records of ``new_df`` to ``existing_df``.

    Each key goes to the partition holding most of its records, with ties going to the lowest
    partition and unseen keys to partition 0. Offsets continue without gaps in ``time_col`` order.
    """
    key_stats_df = materialize(
        existing_df.filter(col("record_offset").isNotNull())
        .groupBy("record_key", "record_partition")
        .agg(count("*").alias("records"), F.max("record_offset").alias("last"))
    )
    top_partition = min_by(
        "record_partition", struct(-col("records"), "record_partition")
    )
    key_partitions_df = key_stats_df.groupBy("record_key").agg(
        top_partition.alias("record_partition")
    )
    last_offsets_df = key_stats_df.groupBy("record_partition").agg(
        F.max("last").alias("last")
    )
    assigned_df = join_lookup(new_df, key_partitions_df, ["record_key"], "left").fillna(
        {"record_partition": 0}
    )
    numbered_df = with_running_aggregate(
        materialize(assigned_df.withColumn("one", lit(1).cast("long"))),
        "count",
        F.sum,
        "one",
        groups=["record_partition"],
        order=[time_col, *tie_breakers],
        block=period_index(time_col, MINUTE),
    )
    offset = (coalesce("last", lit(-1)) + col("count")).alias("record_offset")
    joined_df = join_lookup(numbered_df, last_offsets_df, ["record_partition"], "left")
    return joined_df.select(*new_df.columns, "record_partition", offset)


def compute_consumer_lag(
    commits_df: DataFrame,
    records_df: DataFrame,
    block_offsets: int = _OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Count pending records and expired offsets for every consumer and partition.

    Blocks entirely after the committed offset are counted from their aggregates. Individual records
    are checked only in the block that contains the committed offset.
    """
    group_keys = ["consumer", "record_partition"]
    position_block = floor_div(col("next_offset"), block_offsets).alias(
        "position_block"
    )
    committed_df = materialize(
        get_committed_offsets(commits_df).select(
            *group_keys, "next_offset", position_block
        )
    )
    offsets_df = records_df.withColumn(
        "block", floor_div(col("record_offset"), block_offsets)
    )
    block_stats_df = offsets_df.groupBy("record_partition", "block").agg(
        count("*").alias("records"),
        F.min("ingestion_ts").alias("oldest"),
        F.min("record_offset").alias("first_offset"),
    )
    consumers = committed_df.agg(collect_set("consumer")).scalar()
    is_pending = col("position_block").isNull() | (col("block") > col("position_block"))
    full_block_lag_df = (
        block_stats_df.withColumn("consumers", consumers)
        .withColumn("consumer", explode("consumers"))
        .join(committed_df, group_keys, "left")
        .groupBy(*group_keys, "next_offset")
        .agg(
            F.sum(when(is_pending, col("records")).otherwise(0)).alias("records"),
            F.min(when(is_pending, col("oldest"))).alias("oldest"),
            F.min("first_offset").alias("first_offset"),
        )
    )
    committed_blocks_df = committed_df.withColumnRenamed("position_block", "block")
    partial_block_lag_df = (
        join_lookup(offsets_df, committed_blocks_df, ["record_partition", "block"])
        .filter(col("record_offset") >= col("next_offset"))
        .groupBy(*group_keys)
        .agg(count("*").alias("rest"), F.min("ingestion_ts").alias("oldest_of_rest"))
    )
    return full_block_lag_df.join(partial_block_lag_df, group_keys, "left").select(
        *group_keys,
        "next_offset",
        (col("records") + coalesce("rest", lit(0))).alias("pending_records"),
        least("oldest", "oldest_of_rest").alias("oldest_pending"),
        greatest(col("first_offset") - col("next_offset"), lit(0)).alias(
            "expired_offsets"
        ),
    )
