"""Deduplicate readings within a table and reconcile them across two tables.

Duplicates are found by grouping on the deduplication keys. Grouping is null-safe and uses map-side
partial aggregation, so even a heavily replayed reading is shuffled as only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct

from gaugelake.functions.clock import utc_date
from gaugelake.functions.measures import value_aggregates
from gaugelake.operators.readings import ARRIVAL_ORDER

# Topic readings are keyed by the payload timestamp, even if it is out of range; the zones store
# only the event time. Time comes first because Spark sorts fastest on a high-cardinality first key.
PAYLOAD_DEDUP_KEYS = ("timestamp_ms", "sensor_type", "source", "value")
CURATED_DEDUP_KEYS = ("event_time", "sensor_type", "source", "value")


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the earliest record of each valid reading, with its occurrence count in ``copies``."""
    deduplicated_df = readings_df.groupBy(*PAYLOAD_DEDUP_KEYS).agg(
        F.min(struct(*ARRIVAL_ORDER, "unit")).alias("first"), count("*").alias("copies")
    )
    return deduplicated_df.select(*PAYLOAD_DEDUP_KEYS, "first.*", "copies")


def find_missing_rows(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first candidate, sorted by ``order_by``, for each key not in ``existing_df``."""
    value_cols = [
        *order_by,
        *(name for name in candidates_df.columns if name not in (*keys, *order_by)),
    ]
    combined_df = candidates_df.withColumn("_new", lit(True)).unionByName(
        existing_df.select(*keys, lit(False).alias("_new")), allowMissingColumns=True
    )
    # Existing rows sort before candidates, so a candidate comes first only if its key is new.
    first_rows_df = combined_df.groupBy(*keys).agg(
        F.min(struct("_new", *value_cols)).alias("first")
    )
    return (
        first_rows_df.select(*keys, "first.*")
        .filter("_new")
        .select(*candidates_df.columns)
    )


def duplicate_impact(curated: DataFrame) -> DataFrame:
    """Compare daily statistics per sensor before and after deduplication."""
    deduplicated_df = curated.groupBy(*CURATED_DEDUP_KEYS).agg(
        count("*").alias("copies"), count_if("is_anomaly").alias("flagged")
    )
    return _group_by_sensor_and_date(deduplicated_df).agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("distinct_readings"),
        (F.sum(col("value") * col("copies")) / F.sum("copies")).alias("stored_avg"),
        avg("value").alias("distinct_avg"),
        F.sum("flagged").alias("stored_anomalies"),
        count_if(col("flagged") > 0).alias("distinct_anomalies"),
    )


def reconcile_zones(raw_df: DataFrame, curated: DataFrame) -> DataFrame:
    """Count each zone's rows and the readings in both zones or only one, per sensor and date."""
    in_raw = col("raw") > 0
    in_curated = col("curated") > 0
    return _group_by_sensor_and_date(
        _count_copies_per_table(raw=raw_df, curated=curated)
    ).agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("curated").alias("curated_rows"),
        count_if(in_raw & in_curated).alias("in_both"),
        count_if(~in_curated).alias("only_raw"),
        count_if(~in_raw).alias("only_curated"),
    )


def compute_hot_cold_daily_stats(hot_df: DataFrame, cold_df: DataFrame) -> DataFrame:
    """Compute daily statistics over the deduplicated union of hot (topic) and cold (zone) data."""
    return _group_by_sensor_and_date(
        _count_copies_per_table(hot=hot_df, cold=cold_df)
    ).agg(
        count("*").alias("readings"),
        count_if(col("cold") == 0).alias("hot_only"),
        *value_aggregates(),
    )


def _count_copies_per_table(**tables: DataFrame) -> DataFrame:
    """Count each distinct reading's occurrences in two tables, in columns named after them."""
    left_df, right_df = (
        df.select(*CURATED_DEDUP_KEYS, lit(index).alias("side"))
        for index, df in enumerate(tables.values())
    )
    count_cols: list[Column] = [
        count_if(col("side") == index).alias(name) for index, name in enumerate(tables)
    ]
    return left_df.unionByName(right_df).groupBy(*CURATED_DEDUP_KEYS).agg(*count_cols)


def _group_by_sensor_and_date(readings_df: DataFrame) -> GroupedData:
    return readings_df.groupBy(
        "sensor_type", utc_date("event_time").alias("event_date")
    )
