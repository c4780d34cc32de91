"""File-based tables with an explicit schema and optional Hive-style partitioning."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif

from gaugelake.session import session_settings
from gaugelake.sources.storage import Location, filter_existing

# Unlike the legacy INT96 default, this encoding has statistics for timestamp predicate pushdown.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_WRITE_SETTINGS = {**PARQUET_SETTINGS, "spark.sql.adaptive.enabled": "true"}

# Write cost depends on the number of partition directories as well as on data size, so even small
# writes benefit from several tasks.
_WRITE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "1m",
}

# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Spark's partition directory naming: the null placeholder and the characters it percent-encodes.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Hidden staging directories used by writers.
_APPENDS, JOURNAL = "_appends", "_journal"

# Partition column values as strings, outermost first.
PartitionValues = Sequence[str | None]


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path``. ``columns`` maps names to SQL types, in schema order.

    Files are sorted by ``order_by`` on write, so filters on those columns can skip most data.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    write_options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": "snappy"}
    )
    order_by: tuple[str, ...] = ()

    @classmethod
    def for_rows(cls, df: DataFrame, path: str, *partition_by: str) -> StoredTable:
        """Define a Parquet table at ``path`` with the schema of ``df``."""
        return cls(df.sparkSession, path, dict(df.dtypes), partition_by)

    @property
    def location(self) -> Location:
        """The table's root directory."""
        return Location(self.spark, self.path)

    @property
    def sink_log(self) -> Location:
        """The metadata directory where a streaming file sink logs its committed files."""
        return self.location / "_spark_metadata"

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def at(self, path: str) -> StoredTable:
        """Return a table with the same layout at ``path``."""
        return replace(self, path=path)

    def with_columns(self, **extra_columns: str) -> StoredTable:
        """Return this table with extra columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **extra_columns})

    def with_stored_columns(self) -> StoredTable:
        """Return this table with any extra columns found by merging its Parquet file schemas."""
        # Unlike isEmpty, which starts a task for every split, take stops at the first row.
        if self.format != "parquet" or not self.read().select().take(1):
            return self
        undeclared_df = self.spark.read.parquet(self.path, mergeSchema=True).drop(
            *self.columns
        )
        return self.with_columns(**dict(undeclared_df.dtypes))

    def has_sink_log(self) -> bool:
        """Return whether a streaming file sink owns the table, limiting reads to logged files."""
        return self.sink_log.exists()

    def was_added_to(self) -> bool:
        """Return whether a stream or an append job has ever written to the table."""
        writer_dirs = (self.sink_log, self.location / _APPENDS, self.location / JOURNAL)
        return any(directory.exists() for directory in writer_dirs)

    def is_empty(self) -> bool:
        """Return whether the table has no data files or partition directories."""
        return not self.location.names()

    def read(self) -> DataFrame:
        """Read all rows, with typed partition columns. An unwritten table reads as empty."""
        return self._load([self.location])

    def read_folders(self, partitions: Iterable[PartitionValues]) -> DataFrame:
        """Read the given leaf partitions without listing the rest of the table."""
        if self.has_sink_log():
            keys = [
                "/".join(value or "" for value in partition) for partition in partitions
            ]
            return self.read().filter(self.folder_name().isin(keys))
        return self._load([self._locate(partition) for partition in partitions])

    def rows_per_folder(self, df: DataFrame) -> dict[PartitionValues, int]:
        """Count the rows of ``df`` per table partition."""
        values = (
            nullif(col(name).cast("string"), lit("")) for name in self.partition_by
        )
        counts = df.groupBy(*self.partition_by).count().select("count", *values)
        return {
            tuple(partition): row_count for row_count, *partition in counts.collect()
        }

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` belong to."""
        partitions = () if self.is_empty() else self.rows_per_folder(df)
        # A streaming micro-batch has its own session, whose settings can change without affecting
        # other streams.
        return replace(self, spark=df.sparkSession).read_folders(partitions)

    def values_below(self, partition: PartitionValues = ()) -> list[str]:
        """List the non-null partition values one level below ``partition``."""
        values = (name.partition("=")[2] for name in self._locate(partition).names())
        return [unquote(value) for value in values if value != _HIVE_DEFAULT_PARTITION]

    def folder_name(self) -> Column:
        """Return a non-null string key shared by all rows in the same table partition."""
        parts = (
            coalesce(col(name).cast("string"), lit("")) for name in self.partition_by
        )
        return concat_ws("/", *parts)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so each table partition goes to one task, unless AQE splits a large one.

        The output file count then scales with data size, not with the number of input tasks.
        """
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def create(self, df: DataFrame, arranged: bool = False) -> None:
        """Write the table, which must not exist yet.

        Set ``arranged`` if the rows for each output file are already in one Spark partition.
        """
        with _use_write_settings(df.sparkSession):
            self._writer(df, arranged).mode("errorifexists").save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files.

        Files are staged in a unique hidden directory and then moved into the table. A plain append
        shares ``_temporary`` with other writers and would commit files left by a crashed one.
        """
        self.require_no_sink_log()
        staging_table = self.at(f"{self.path}/{_APPENDS}/{uuid.uuid4().hex}")
        try:
            staging_table.create(df)
            staging_table.location.merge_into(self.location)
        finally:
            staging_table.location.remove()

    def replace_folders(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the table partitions present in ``df``."""
        self.require_no_sink_log()
        with _use_write_settings(df.sparkSession):
            writer = self._writer(df, arranged).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").save(self.path)

    def require_no_sink_log(self) -> None:
        """Raise if the table has a sink log, which would hide other writers' files from readers."""
        if self.has_sink_log():
            raise ValueError(
                f"{self.path} belongs to one stream, whose commit log hides other writers' files; "
                "ingest in shared mode, or compact the table to a new root first"
            )

    def _locate(self, partition: PartitionValues) -> Location:
        location = self.location
        for column, value in zip(self.partition_by, partition):
            escaped = _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
            )
            location /= f"{column}={escaped}"
        return location

    def _load(self, locations: Sequence[Location]) -> DataFrame:
        # Paths are treated as globs, and "}" is the only glob character not percent-encoded.
        paths = [
            location.path.replace("}", r"\}") for location in filter_existing(locations)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.format(self.format).schema(self.schema)
        return reader.load(paths, basePath=self.path).select(*self.columns)

    def _writer(self, df: DataFrame, arranged: bool) -> DataFrameWriter:
        df = df.select(*self.columns)
        if not arranged:
            df = self.arrange(df)
        if self.order_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.order_by)
        writer = df.write.format(self.format).options(**self.write_options)
        return writer.partitionBy(*self.partition_by)


def parquet_aggregate_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable aggregate pushdown for Parquet tables opened and counted inside a ``with`` block.

    Counts over whole partitions then come from file footers. Tables read this way have no
    ``_metadata`` column.
    """
    return session_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS)


def _use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    resolved_defaults = {
        key: spark.conf.get(key, value) for key, value in _WRITE_DEFAULTS.items()
    }
    return session_settings(spark, {**resolved_defaults, **_WRITE_SETTINGS})
