"""Apply the raw zone's retention policy, preserving readings that have not been curated."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from gaugelake.functions.clock import HOUR, micros, micros_between, period_start
from gaugelake.operators import zones
from gaugelake.operators.duplicates import CURATED_DEDUP_KEYS, find_missing_rows
from gaugelake.operators.lookups import join_lookup
from gaugelake.sources.copies import new_copy
from gaugelake.sources.scratch import materialize
from gaugelake.sources.stored_table import StoredTable

RETENTION_PERIOD = timedelta(hours=48)


def expire_raw_lines(
    zone: StoredTable,
    curated_df: DataFrame,
    target_path: str,
    retention: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Rewrite the raw zone to ``target_path``, omitting expired lines already in ``curated_df``.

    An hour is expired if it ended at least ``retention`` before the latest ingestion time. Lines
    that are unparseable or missing from the curated zone are retained. As with compaction, the
    source is not deleted: resume the stream at the new root, then drop the old one.

    Returns one row per hour with ``is_old``, line counts before and after, and counts of retained
    expired lines by reason.
    """
    hour_start = period_start("ingestion_ts", HOUR).alias("hour_start")
    with new_copy(zone, target_path) as (raw_df, target):
        max_ingestion_micros = raw_df.agg(F.max(unix_micros("ingestion_ts"))).first()[0]
        age_micros = micros_between(
            hour_start, timestamp_micros(lit(max_ingestion_micros).cast("long"))
        )
        is_expired = (age_micros >= micros(HOUR + retention)).alias("is_old")
        uncurated_df = materialize(
            _find_uncurated_lines(raw_df.filter(is_expired), curated_df)
        )
        target.create(
            raw_df.filter(~is_expired).unionByName(uncurated_df.select(*raw_df.columns))
        )
        metric_dfs = {
            "lines_before": raw_df,
            "lines_after": target.read(),
            "held_unreadable": uncurated_df.filter(~col("is_readable")),
            "held_missing": uncurated_df.filter("is_readable"),
        }
        tagged_dfs = (
            df.select(hour_start, is_expired, lit(name).alias("tag"))
            for name, df in metric_dfs.items()
        )
        count_aggs = (count_if(col("tag") == name).alias(name) for name in metric_dfs)
        grouped_by_hour = reduce(DataFrame.union, tagged_dfs).groupBy(
            "hour_start", "is_old"
        )
        return materialize(grouped_by_hour.agg(*count_aggs))


def _find_uncurated_lines(raw_df: DataFrame, curated_df: DataFrame) -> DataFrame:
    """Return raw lines that are unparseable or whose reading is missing from ``curated_df``."""
    decoded_df = zones.decode_raw_lines(raw_df)
    keys_df = decoded_df.filter("is_readable").select(*CURATED_DEDUP_KEYS)
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*CURATED_DEDUP_KEYS).alias("reading")
    missing_df = find_missing_rows(keys_df, curated_df, CURATED_DEDUP_KEYS)
    missing_df = materialize(missing_df.select(join_key, lit(True).alias("is_missing")))
    flagged_df = join_lookup(
        decoded_df.select("*", join_key), missing_df, ["reading"], how="left"
    )
    uncurated_df = flagged_df.filter(~col("is_readable") | col("is_missing"))
    return uncurated_df.select(*raw_df.columns, "is_readable")
