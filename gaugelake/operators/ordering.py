"""Ranks and running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

# Up to this rank, Spark applies the per-group limit within each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def get_top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], places: int
) -> DataFrame:
    """Return the first ``places`` rows of each group by ``order``, ranked from 1 in ``place``.

    Each task emits at most ``places`` rows per group, regardless of the group's size.
    """
    if places < 1:
        raise ValueError(f"places must be positive, not {places}")

    def filter_top_n(candidates_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates_df.withColumn("place", rank).filter(col("place") <= places)

    if places > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = filter_top_n(
            df.withColumn("_task", spark_partition_id()), group_col, "_task"
        )
    return filter_top_n(df.drop("_task", "place"), group_col)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    *,
    groups: Sequence[str] = (),
    order: Sequence[Column | str],
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``output_col``, the running ``agg_func`` of ``value_col`` per group, sorted by ``order``.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``. ``block`` must split the sort order into
    contiguous ranges. Each block is scanned independently, seeded with a row holding the aggregate
    of all preceding blocks, so only one row per block is sorted across an entire group. The current
    row is excluded if ``inclusive`` is false.
    """
    with_block_df = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows_df = (
        with_block_df.groupBy(*groups, "_block")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_window),
                "_carried": lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy(col("_carried").asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        with_block_df.unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(running_window))
        .filter(col("_carried").isNull())
        .drop("_block", "_carried")
    )
