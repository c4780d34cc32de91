"""Helpers for document and label tables, and derived columns shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from gaugelake.operators.lookups import join_lookup
from gaugelake.sources.scratch import materialize

# Composite key that identifies a document and orders the corpus, even with null or duplicate ids.
DOCUMENT_KEY = ["rank", "variant"]
_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns: the id (nulls last) and a hash of the text.

    Rows with the same id and text count as one document. Different texts with the same id do not.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    return [rank.alias("rank"), xxhash64(text_bytes()).alias("variant")]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner-join the 0/1 values of ``label_col`` to ``docs`` as ``label``; conflicts resolve to 1."""
    valid_labels = labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    return join_lookup(docs, materialize(doc_labels), ["doc_id"])
