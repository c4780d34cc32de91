"""Exact deduplication using only built-in Spark functions.

Hashes are counted first. A bounded-size bitmap filter then lets most texts with a unique hash skip
the shuffle. The rest are shuffled once and compared with the texts that share their hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from gaugelake.llm.common.documents import text_bytes
from gaugelake.llm.common.tasks import store

_PARTS_PER_TASK = 4
# Maximum bitmap size in 64-bit words. If duplicate hashes far outnumber its bits, the bitmap
# saturates and every text is compared, which is slower but gives the same result.
_BITMAP_WORDS = 1 << 22
_PART = ["digest", "salt", "content"]


def md5_digest(content: Column) -> Column:
    """Return a 128-bit hash. Collision resistance is not needed, as the bytes are also compared."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    digest: Callable[[Column], Column] = md5_digest,
) -> DataFrame:
    """Group documents with byte-identical text and choose one to keep per group.

    Returns ``doc_id``, ``text``, ``keep_id``, ``group_size`` and ``kept`` for every row. Rows are
    matched on the ``digest`` of their text and then on the bytes, so hash collisions never merge
    groups. The smallest id in a group is kept, or the largest if ``keep_largest`` is set.

    Null text equals empty text. A null id is kept only if its group has no other id. Duplicate rows
    each count towards ``group_size``, and exactly one row per group is ``kept``. Long texts are
    compared in full, other columns are ignored, and empty input returns no rows.
    """
    marked = _mark_duplicates(docs.select("doc_id", "text"), keep_largest, digest)
    return marked.select("others.doc_id", "text", "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    deduplicated = _mark_duplicates(docs, keep_largest, md5_digest).filter("kept")
    other_cols = col("others")
    return deduplicated.select(
        [
            name if name == "text" else other_cols[name].alias(name)
            for name in docs.columns
        ]
    )


def _mark_duplicates(
    docs: DataFrame, keep_largest: bool, digest: Callable[[Column], Column]
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, packing non-``text`` columns into ``others``."""
    hashed = docs.select(
        struct("*").dropFields("text").alias("others"),
        col("text").isNotNull().alias("has_text"),
        text_bytes().alias("content"),
        digest(text_bytes()).alias("digest"),
    )
    shared = store(hashed.groupBy("digest").count().filter(col("count") > 1))
    flagged = _flag_candidates(hashed, shared)
    singleton_cols = {
        "keep_id": col("others.doc_id"),
        "group_size": lit(1),
        "kept": lit(True),
    }
    verified = _verify_candidates(
        flagged.filter("suspect"), _find_skewed_groups(shared), keep_largest
    )
    marked = verified.unionByName(
        flagged.filter(~col("suspect")).withColumns(singleton_cols)
    )
    text = when(col("has_text"), col("content").cast("string")).alias("text")
    return marked.select("others", text, *singleton_cols)


def _flag_candidates(df: DataFrame, shared: DataFrame) -> DataFrame:
    """Flag every row whose digest is in ``shared`` as ``suspect``. False positives are possible."""
    word_index = pmod(xxhash64("digest"), lit(_BITMAP_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, pmod(hash(digest), 64))")
    bitmap = shared.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed = df.select("*", word_index).join(broadcast(bitmap), "word", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.select(*df.columns, is_candidate.alias("suspect"))


def _verify_candidates(
    candidates: DataFrame, skewed_groups: DataFrame, keep_largest: bool
) -> DataFrame:
    """Compare candidates byte for byte and add ``keep_id``, ``group_size`` and ``kept``.

    Skewed groups are salted, and their group-level aggregates are joined back to each salt bucket.
    """
    doc_id = col("others.doc_id")
    sort_id = (bitwise_not(doc_id) if keep_largest else doc_id).alias("stable_id")
    sort_key = struct(doc_id.isNull(), sort_id, "salt", doc_id.alias("doc_id"))
    salt = pmod(F.hash(doc_id), coalesce("parts", lit(1)))
    salted = candidates.join(broadcast(skewed_groups), "digest", "left").withColumn(
        "salt", salt
    )
    group_stats = (
        salted.filter(col("parts").isNotNull())
        .groupBy("digest", "content", "parts")
        .agg(count("*").alias("total"), F.min(sort_key).alias("best"))
        .withColumn("salt", explode(sequence(lit(0), col("parts") - 1)))
        .drop("parts")
    )
    window = Window.partitionBy(*_PART).orderBy(sort_key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    canonical = coalesce("best", F.min(sort_key).over(unbounded_window))
    return salted.join(group_stats.hint("merge"), _PART, "left").select(
        *candidates.columns,
        canonical["doc_id"].alias("keep_id"),
        coalesce("total", count("*").over(unbounded_window)).alias("group_size"),
        ((row_number().over(window) == 1) & (canonical["salt"] == col("salt"))).alias(
            "kept"
        ),
    )


def _find_skewed_groups(shared: DataFrame) -> DataFrame:
    """Return the skewed digests and the number of salt buckets (``parts``) each needs.

    The result is safe to broadcast, as its row count cannot exceed the total number of buckets.
    """
    total_buckets = _PARTS_PER_TASK * int(
        shared.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_rows = shared.agg(F.sum("count")).first()[0] or 0
    n_buckets = floor(
        col("count") * total_buckets / max(total_rows, total_buckets)
    ).cast("int")
    return shared.select("digest", n_buckets.alias("parts")).filter(col("parts") > 1)
