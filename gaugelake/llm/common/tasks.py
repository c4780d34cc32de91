"""Helpers for running NumPy code in Spark tasks and materializing the results."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import gaugelake
from gaugelake.llm.common.texts import CHUNK_BYTES, Texts
from gaugelake.session import session_settings
from gaugelake.sources.literals import arrow_schema
from gaugelake.sources.scratch import materialize, get_scratch_root

Columns = Sequence[pa.Array | np.ndarray | list]

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# By default, the executor and its Python worker each buffer several 64 MB batches per task.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELLS_PER_BLOCK = 1 << 14
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up their shuffle files.

    This truncates the lineage, so losing an executor later only reruns that executor's tasks.
    """
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    _prepare_workers(rows.sparkSession)
    pa_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, pa_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` with each group's ``key`` value and batches."""
    _prepare_workers(rows.sparkSession)
    pa_schema = arrow_schema(schema)

    def apply(
        keys: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(keys[0].as_py(), batches):
            yield _to_record_batch(columns, pa_schema)

    # AQE would coalesce partitions by byte size, which underestimates the compute cost here.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, key).groupBy(key).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups."""
    _prepare_workers(left.sparkSession)
    pa_schema = arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(func(left_group, right_group), pa_schema)]
        )

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, schema)


def apply_text_udf(
    text: Column,
    func: Callable[[Texts], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to text chunks in an Arrow UDF, returning one ``schema`` struct per text."""
    _prepare_workers(SparkSession.active())
    pa_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in Texts.of(column).chunks(chunk_bytes):
                yield _to_record_batch(func(texts), pa_schema).to_struct_array()

    return apply(text)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield ``(rows, texts)`` chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).chunks(chunk_bytes):
            yield batch[rows], texts


def aggregate_counters(
    rows: DataFrame,
    get_increments: Callable[
        [pa.RecordBatch, Texts], tuple[np.ndarray, np.ndarray | int]
    ],
    n_counters: int,
) -> np.ndarray:
    """Aggregate ``rows`` into an array of ``n_counters`` counters.

    ``get_increments`` returns the counter indices and increments for a chunk of rows. Each task
    computes partial sums, which a shuffle merges by block, so the driver collects only one array.
    """
    # Stripe counters across blocks to avoid skew, since hot counters tend to be adjacent.
    n_blocks = -(-n_counters // _CELLS_PER_BLOCK)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros((_CELLS_PER_BLOCK, n_blocks), np.int64)
        for chunk, texts in iter_text_chunks(batches):
            np.add.at(counters.ravel(), *get_increments(chunk, texts))
        for block, counts in enumerate(counters.T):
            indices = np.flatnonzero(counts)
            yield [block], [indices.astype(np.int16)], [counts[indices]]

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_CELLS_PER_BLOCK, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                *(batch[name].flatten().to_numpy() for name in ("places", "counts")),
            )
        yield pa.record_batch({"block": [key[0].as_py()], "counts": [totals.tobytes()]})

    partial_counts = map_batches(
        rows, count_partition, "block long, places array<short>, counts array<long>"
    )
    counters = np.zeros((_CELLS_PER_BLOCK, n_blocks), np.int64)
    for row in (
        partial_counts.groupBy("block")
        .applyInArrow(merge_counts, "block long, counts binary")
        .collect()
    ):
        counters[:, row.block] = np.frombuffer(row.counts, np.int64)
    return counters.ravel()[:n_counters]


def _to_record_batch(columns: Columns, pa_schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, pa_schema, strict=True)
    ]
    return pa.record_batch(typed_columns, schema=pa_schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size and ship this library to the executors.

    The setting must stay on the session because the caller evaluates the results lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    package_dir = Path(gaugelake.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_file = get_scratch_root(spark) / f"library-{uuid.uuid4().hex}.zip"
    zip_file.write_bytes(buffer.getvalue())
    zip_file.remove_on_exit()
    spark.sparkContext.addPyFile(zip_file.path)
    _contexts_with_library.add(spark.sparkContext)
