"""Start streaming queries with exactly-once writes and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.session import session_settings
from gaugelake.sources.journal import (
    CommitLog,
    MergeFn,
    format_batch_label,
    parse_batch_number,
)
from gaugelake.sources.storage import Location
from gaugelake.sources.stored_table import PARQUET_SETTINGS, StoredTable
from gaugelake.streaming.checkpoints import Checkpoint

DEFAULT_TRIGGER = "30 seconds"
AVAILABLE_NOW = "available-now"

_POLL_SECONDS = 0.1

_STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # When chained stateful operators are allowed, Spark filters late rows using the previous batch's
    # watermark. No query here chains them, and a window must be closed for the very next batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Merge sessions before the shuffle to avoid skew: one task would get all of a busy source's rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming job.

    ``trigger`` is the micro-batch interval, or ``AVAILABLE_NOW`` to process the backlog and stop.
    ``settings`` are SQL settings for this job only, such as the state store provider or the number
    of shuffle partitions, which are fixed at first start for the lifetime of the checkpoint.
    """

    checkpoint: str
    trigger: str = DEFAULT_TRIGGER
    settings: Mapping[str, str] = field(default_factory=dict)

    def part(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def progress(self, spark: SparkSession) -> Checkpoint:
        """Return the checkpoint, which records the progress of previous runs."""
        return Checkpoint(Location(spark, self.checkpoint))


def start_append(
    stream_df: DataFrame,
    table: StoredTable,
    config: StreamRun,
    shared: bool = False,
    stateless: bool = False,
) -> StreamingQuery:
    """Append a stream to ``table`` exactly once, across failures and restarts.

    By default this uses Spark's file sink, whose metadata log hides uncommitted batches. That log
    would also hide files from other writers, so a table that is ``shared`` with batch jobs, or
    already contains their rows, is written through a ``CommitLog`` instead.

    Raises ``ValueError`` if the table is missing batches that the checkpoint records as committed,
    since they would never be written again.

    A ``stateless`` stream is first repartitioned by the table's partition columns. A stateful one
    is emitted from a fixed number of state stores, which already bounds its output file count.
    """
    checkpoint = config.progress(table.spark)
    is_restart = checkpoint.query_id() is not None
    _require_committed_batches(table, checkpoint)
    if shared or (not table.has_sink_log() and (is_restart or table.location.exists())):
        return _start_journalled_append(stream_df, table, config)
    if not is_restart and table.sink_log.names():
        raise ValueError(
            f"{table.path} was filled from another checkpoint than {config.checkpoint}; "
            "its commit log would make the stream skip new batches as already written"
        )
    stream_df = stream_df.select(*table.columns)
    writer = (table.arrange(stream_df) if stateless else stream_df).writeStream.format(
        table.format
    )
    writer = writer.options(path=table.path, **table.write_options).partitionBy(
        *table.partition_by
    )
    query = _start_query(stream_df.sparkSession, writer, config)
    CommitLog(table).name_owner(query.id)
    return query


def start_upsert(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFn,
    table: StoredTable,
    config: StreamRun,
) -> StreamingQuery:
    """Aggregate each micro-batch of a stateless stream and merge it into ``table`` exactly once."""
    _require_committed_batches(table, config.progress(table.spark))
    commit_log = CommitLog(table)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        commit_log.upsert(label, aggregate_fn(batch_df), merge_fn)
        commit_log.forget_all_but(label)

    return start_foreach_batch(stream_df, upsert_batch, config)


def start_idempotent_write(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    table: StoredTable,
    config: StreamRun,
    mode: str = "append",
) -> StreamingQuery:
    """Write a stream to ``table`` with ``write_fn(batch_df, batch_id)``, which must be idempotent."""
    _require_committed_batches(table, config.progress(table.spark))
    commit_log = CommitLog(table)

    def write_and_commit(batch_df: DataFrame, label: str) -> None:
        write_fn(batch_df, parse_batch_number(label))
        commit_log.note(label)
        commit_log.forget_all_but(label)

    return start_foreach_batch(stream_df, write_and_commit, config, mode)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    config: StreamRun,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and a unique label that repeats only on retry."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, format_batch_label(query_id, batch_id))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, config)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _require_committed_batches(table: StoredTable, checkpoint: Checkpoint) -> None:
    if (last_id := checkpoint.last_batch()) is None:
        return
    # The query may have crashed after writing one more batch but before checkpointing it.
    accepted_labels = {
        format_batch_label(checkpoint.query_id(), batch_id)
        for batch_id in (last_id, last_id + 1)
    }
    table_labels = CommitLog(table).held_batches()
    in_unowned_sink_log = not table_labels and {f"{last_id}", f"{last_id}.compact"} & {
        *table.sink_log.names()
    }
    if accepted_labels.isdisjoint(table_labels) and not in_unowned_sink_log:
        raise ValueError(
            f"{table.path} lacks batch {last_id} of {checkpoint.location.path}; use the table that "
            "the stream last wrote to, or compact that one again"
        )


def _start_journalled_append(
    stream_df: DataFrame, table: StoredTable, config: StreamRun
) -> StreamingQuery:
    table.require_no_sink_log()
    commit_log = CommitLog(table)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if not commit_log.append(label, batch_df):
            # A stateful query saves its state only if the batch is evaluated, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
        commit_log.forget_all_but(label)

    return start_foreach_batch(stream_df, append_batch, config)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, config: StreamRun
) -> StreamingQuery:
    if config.trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=config.trigger)
    # A query copies the session's settings when it starts.
    settings = {
        **_STREAM_SETTINGS,
        **_local_mode_settings(spark, config),
        **config.settings,
    }
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", config.checkpoint).start()


def _local_mode_settings(spark: SparkSession, config: StreamRun) -> dict[str, str]:
    """Return settings that reduce per-batch overhead in local mode."""
    context = spark.sparkContext
    if not context.master.startswith("local"):
        return {}
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), context.defaultParallelism
    )
    settings = {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    if Location(spark, config.checkpoint).is_local():
        # A plain rename is atomic on a local filesystem; the default manager spawns processes for each.
        settings[_CHECKPOINT_MANAGER_KEY] = spark.conf.get(
            _CHECKPOINT_MANAGER_KEY, _FILESYSTEM_CHECKPOINT_MANAGER
        )
    return settings
