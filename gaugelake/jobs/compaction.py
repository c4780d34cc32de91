"""Collect file statistics for a zone and compact its small files into larger ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from gaugelake.functions.clock import floor_div
from gaugelake.operators.lookups import join_lookup
from gaugelake.operators.ordering import with_running_aggregate
from gaugelake.sources.copies import new_copy
from gaugelake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_total,
)
from gaugelake.sources.stored_table import StoredTable, parquet_aggregate_pushdown

TARGET_FILE_BYTES = 256 << 20
# Each task sorts its entire output, so stop assigning it files once it reaches this row count.
ROWS_PER_TASK = 400_000

# Fixed schema of Spark's binaryFile source, which opens a file only if content is selected.
_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def build_partition_inventory(
    curated_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return row statistics, event time range and file statistics for each curated partition.

    ``curated_df`` must be read directly from storage so that ``_metadata`` is available.
    """
    file_stats_df = curated_df.groupBy(
        *partition_cols, "_metadata.file_name", "_metadata.file_size"
    ).agg(
        count("*").alias("row_count"),
        count_if("is_anomaly").alias("anomalies"),
        count_if(col("is_anomaly").isNull()).alias("unflagged"),
        F.sum("value").alias("value_sum"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return file_stats_df.groupBy(*partition_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "anomalies", "unflagged", "value_sum")
        ),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        count("*").alias("data_files"),
        F.sum("file_size").alias("data_bytes"),
    )


def compact(
    zone: StoredTable, target_path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a zone to ``target_path`` in files of about ``file_bytes``, leaving rows unchanged.

    The copy is committed by ``new_copy`` only if every partition's row count matches the source.
    Returns ``row_count``, ``files_before`` and ``files_after`` for each partition.

    JSON is written with gzip, which is not splittable, so ``file_bytes`` is its uncompressed size.
    """
    timestamp_cols = tuple(
        name for name, dtype in zone.columns.items() if dtype == "timestamp"
    )
    zone = replace(zone.with_stored_columns(), order_by=zone.order_by or timestamp_cols)
    if zone.format == "json":
        zone = replace(
            zone, write_options={"compression": "gzip", **zone.write_options}
        )
    with new_copy(zone, target_path) as (source_df, target):
        partition_stats_df = _count_files_by_partition(source_df, zone).select(
            "folder",
            *zone.partition_by,
            col("row_count").alias("rows_before"),
            col("files").alias("files_before"),
            ceil(col("bytes") / file_bytes).alias("files_wanted"),
        )
        before = materialize_with_total(partition_stats_df, "rows_before")
        keyed_df = source_df.withColumns(
            {"folder": zone.folder_name(), "place": _row_location_hash(zone)}
        )
        repartitioned_df = _deal_into_files(keyed_df, before)
        target.create(repartitioned_df, arranged=True)
        comparison_df = _compare_counts(before.rows, target)
        if mismatch := comparison_df.filter(
            ~col("row_count").eqNullSafe(col("rows_before"))
        ).first():
            raise RuntimeError(
                f"folder {mismatch.folder} had {mismatch.rows_before} rows and has "
                f"{mismatch.row_count} after compaction"
            )
    return comparison_df.select(
        "folder", *zone.partition_by, "row_count", "files_before", "files_after"
    )


def read_compacted_rows(compacted_zone: StoredTable, report_df: DataFrame) -> DataFrame:
    """Read a compacted zone and join the per-partition file counts from the ``compact`` report."""
    return _with_file_counts(compacted_zone.read(), compacted_zone, report_df)


def build_compacted_inventory(
    compacted_zone: StoredTable, report_df: DataFrame
) -> DataFrame:
    """Return a compacted curated zone's partition inventory with the report's file counts."""
    inventory_df = build_partition_inventory(
        compacted_zone.read(), compacted_zone.partition_by
    )
    return _with_file_counts(inventory_df, compacted_zone, report_df)


def _with_file_counts(
    df: DataFrame, zone: StoredTable, report_df: DataFrame
) -> DataFrame:
    file_counts_df = report_df.select("folder", "files_before", "files_after")
    keyed_df = df.withColumn("folder", zone.folder_name())
    return join_lookup(keyed_df, file_counts_df, ["folder"]).drop("folder")


def _count_files_by_partition(df: DataFrame, zone: StoredTable) -> DataFrame:
    file_stats_df = df.groupBy(
        *zone.partition_by, "_metadata.file_name", "_metadata.file_size"
    ).agg(
        count("*").alias("count"), F.sum(_min_json_row_bytes(zone)).alias("text_bytes")
    )
    partition_stats_df = file_stats_df.groupBy(*zone.partition_by).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.sum(greatest("file_size", "text_bytes")).alias("bytes"),
    )
    return partition_stats_df.withColumn("folder", zone.folder_name())


def _compare_counts(before: DataFrame, target: StoredTable) -> DataFrame:
    """Return per-partition counts from ``before`` and ``target``, null where a side is missing."""

    def compare(after_df: DataFrame) -> DataFrame:
        combined_df = before.unionByName(after_df, allowMissingColumns=True)
        comparison_df = combined_df.groupBy(*target.partition_by).agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "files_before", "row_count")
            ),
            F.sum("files").alias("files_after"),
        )
        return materialize(comparison_df.withColumn("folder", target.folder_name()))

    if target.format == "parquet" and target.partition_by and not target.is_empty():
        with parquet_aggregate_pushdown(target.spark):
            return compare(_count_written_output(target))
    return compare(_count_files_by_partition(target.read(), target))


def _count_written_output(target: StoredTable) -> DataFrame:
    """Return partial ``row_count`` and ``files`` counts to be summed per output partition.

    Spark writes no empty files to a partition directory, so every listed file contains rows.
    """
    partition_cols = {name: target.columns[name] for name in target.partition_by}
    listing = replace(
        target, format="binaryFile", columns={**_FILE_COLUMNS, **partition_cols}
    )
    files_df = listing.read().select(*partition_cols, lit(1).alias("files"))
    row_counts_df = (
        target.read().groupBy(*partition_cols).agg(count("*").alias("row_count"))
    )
    return row_counts_df.unionByName(files_df, allowMissingColumns=True)


def _min_json_row_bytes(zone: StoredTable) -> Column:
    """Return a lower bound on a JSON row's uncompressed size, or zero for other formats."""
    string_cols = (name for name, dtype in zone.columns.items() if dtype == "string")
    json_cols = (
        name
        for name in string_cols
        if zone.format == "json" and name not in zone.partition_by
    )
    return sum((coalesce(octet_length(name), lit(0)) for name in json_cols), lit(0))


def _row_location_hash(zone: StoredTable) -> Column:
    """Hash a row's location. The hash is stable on task retry and distinguishes most duplicates."""
    row_key_cols = ["_metadata.row_index"] if zone.format == "parquet" else zone.columns
    return xxhash64("_metadata.file_path", "_metadata.file_block_start", *row_key_cols)


def _deal_into_files(df: DataFrame, partition_stats: MaterializedResult) -> DataFrame:
    """Repartition rows by output file, spreading large table partitions across tasks.

    Table partitions are packed into tasks sequentially, so a larger zone increases the task count
    rather than the task size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(ROWS_PER_TASK, -(-(partition_stats.total or 1) // parallelism))
    num_files = col("files_wanted")
    capacity = when(num_files > 1, num_files * rows_per_task).otherwise(
        least("rows_before", lit(rows_per_task))
    )
    capacity_df = partition_stats.rows.select(
        "folder", num_files, capacity.alias("room")
    )
    block = pmod(F.hash("folder"), lit(parallelism))
    cumulative_df = with_running_aggregate(
        capacity_df, "end", F.sum, "room", order=["folder"], block=block
    )
    first_task = floor_div(col("end") - col("room"), rows_per_task).alias("first_task")
    assignments = materialize_with_total(
        cumulative_df.select("folder", num_files, first_task, "room"), "room"
    )
    num_tasks = -(-(assignments.total or 1) // rows_per_task)
    assigned_df = join_lookup(df, assignments.rows.drop("room"), ["folder"])
    task_id = (col("first_task") + pmod("place", num_files)).cast("int").alias("_task")
    output_cols = df.drop("folder", "place").columns
    return assigned_df.select(*output_cols, task_id).repartitionById(num_tasks, "_task")
