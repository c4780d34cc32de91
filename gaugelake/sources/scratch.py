"""Scratch space for intermediate results, on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugelake.session import session_settings
from gaugelake.sources.storage import Location

# Without this, a cached aggregate keeps every shuffle partition, however few rows it has.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and the sum of one of its columns."""

    rows: DataFrame
    total: int


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugelake-"))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    return (get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    The data survives executor loss and is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    Location(spark, path).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_total(rows: DataFrame, column: str) -> MaterializedResult:
    """Materialize ``rows`` and sum ``column`` during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, F.sum(column).alias("total")))
    return MaterializedResult(materialized, observation.get["total"] or 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
