"""Join a large, possibly skewed table to a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)

from gaugelake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16
_PIECES_PER_TASK = 4
_BUCKETS_PER_PIECE = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a single scan."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join a batch or streaming ``df`` to ``lookup_df``, spreading hot keys across tasks.

    The lookup is scanned to estimate its size and broadcast if it is small, so materialize it first
    if it is expensive to compute. Larger lookups use ``join_salted``, which counts the keys. If
    ``df`` is expensive to scan or is a stream, pass ``typical_rows`` as a representative sample;
    adaptive query execution handles any skew that the sample misses.
    """
    join_keys = list(join_keys)
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), join_keys, how)
    if df.isStreaming and typical_rows is None:
        return df.join(lookup_df, join_keys, how)
    return join_salted(df, lookup_df, join_keys, how, typical_rows)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``df`` in proportion to its frequency.

    Keys are counted by hash bucket, which keeps that shuffle small regardless of key cardinality
    or length. Only lookup rows in skewed buckets are replicated.
    """
    # Cast the keys because equal values of different types hash differently.
    cast_keys = (col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    total_splits = _PIECES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*cast_keys), lit(_BUCKETS_PER_PIECE * total_splits)).alias(
        "_bucket"
    )
    skewed_buckets_df = broadcast(
        _find_skewed_buckets(
            df if typical_rows is None else typical_rows, bucket, total_splits
        )
    )
    df = df.select("*", bucket).join(skewed_buckets_df, "_bucket", "left")
    lookup_df = lookup_df.select("*", bucket).join(skewed_buckets_df, "_bucket", "left")
    num_salts = coalesce("_pieces", lit(1))
    # Salt by partition ID: unlike any column, it separates identical rows. It is stable on retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts).drop(
        *skewed_buckets_df.columns
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.withColumn("_salt", all_salts).drop(
        *skewed_buckets_df.columns
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _find_skewed_buckets(df: DataFrame, bucket: Column, total_splits: int) -> DataFrame:
    """Return the buckets holding over ``1 / total_splits`` of the rows, with their salt counts.

    The result has at most ``total_splits`` rows.
    """
    bucket_counts_df = materialize(df.groupBy(bucket).count())
    row_fraction = col("count") / bucket_counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(row_fraction * total_splits).cast("int").alias("_pieces")
    return materialize(
        bucket_counts_df.select("_bucket", num_salts).filter(col("_pieces") > 1)
    )
