"""Remove passages that occurred earlier in the corpus, using sharded run-length indexes.

An index of the whole corpus would not fit on one machine, and sharding by document would miss
duplicates across shards. The index is therefore sharded by content:

1. Split texts into overlapping phrases, each keyed by an anchor that identical windows share.
2. Rule out windows whose anchor is unique in the corpus, as they cannot be duplicates. The rest
   are candidates.
3. Deduplicate the candidates' phrases and partition them into shards by anchor. If an anchor is
   too frequent for one shard, split its phrases further and key them on more of their bytes.
4. Build a ``RunLengthIndex`` per shard, stream its matching statistics, and flag the windows that
   have a long match earlier in the corpus. Unflagged windows are first occurrences.
5. Treat all other candidates as duplicates and remove the bytes they cover.

Hashes only decide which bytes are compared. A collision adds work but does not affect the result.

The input is scanned three times, and a retried task must see its rows in the same order, so pass a
materialized or checkpointed DataFrame.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugelake.llm.common.documents import (
    DOCUMENT_KEY,
    document_key,
    text_bytes,
    row_struct,
)
from gaugelake.llm.common.tasks import map_batches, store
from gaugelake.llm.dedup import passage_tasks as tasks
from gaugelake.llm.dedup.phrases import MIN_WIDTH
from gaugelake.operators.lookups import join_lookup

MIN_LENGTH = 100
SHARD_BYTES = 256 << 10
_MAX_WIDTH = 16 << 10
# Maximum windows per phrase after the first and second rounds of splitting.
_SPLIT_STRIDES = (8, 1)


def find_duplicate_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find every byte covered by a ``min_length``-byte substring that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches may
    overlap but never cross documents. Returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as half-open byte ranges, and the ``kept`` bytes.

    Null text is treated as empty and has no spans. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document, and each gets its result.
    Long texts are processed in full, other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", *document_key(), text_bytes().alias("text"))
    return _with_spans(
        keyed_docs, _find_duplicate_spans(docs, min_length, shard_bytes)
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).cast("binary").alias("kept"),
    )


def drop_duplicate_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``find_duplicate_passages`` from each document's ``text``.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Documents that
    become empty are dropped. Documents without spans are unchanged, as are all other columns.
    """
    keyed_docs = docs.select(row_struct(), *document_key())
    content = col("row.text").cast("binary")
    aligned_spans = transform("spans", partial(_expand_to_char_boundaries, content))
    is_unchanged = size("spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        _remove_spans(content, aligned_spans)
    )
    return (
        _with_spans(keyed_docs, _find_duplicate_spans(docs, min_length, SHARD_BYTES))
        .withColumn("row", col("row").withField("text", text))
        .filter(is_unchanged | (col("row.text") != ""))
        .select("row.*")
    )


def _find_duplicate_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    if not MIN_WIDTH <= width <= _MAX_WIDTH:
        raise ValueError(
            f"the length of a match must be from {MIN_WIDTH} to {_MAX_WIDTH} bytes"
        )
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    candidates = store(_find_candidate_windows(texts, width))
    candidate_docs = texts.join(candidates, DOCUMENT_KEY)
    phrases = map_batches(
        candidate_docs, partial(tasks.cut_phrases, width), tasks.PHRASES_SCHEMA
    )
    partitioned = (
        _split_oversized_groups(phrases, width, shard_bytes)
        .drop("lead")
        .repartition("anchor")
    )
    find_first = partial(tasks.first_occurrences, width, shard_bytes)
    first_windows = map_batches(
        partitioned.sortWithinPartitions("anchor"), find_first, tasks.WINDOWS_SCHEMA
    )
    first_windows = first_windows.groupBy(*DOCUMENT_KEY).agg(
        collect_list("windows").alias("firsts")
    )
    joined = candidates.join(first_windows, DOCUMENT_KEY, "left")
    return store(
        map_batches(joined, partial(tasks.covered_spans, width), tasks.SPANS_SCHEMA)
    )


def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Collect the window ranges with a non-unique anchor, for each document that has any."""
    anchors = map_batches(
        texts, partial(tasks.list_anchors, width), tasks.ANCHORS_SCHEMA
    )
    return (
        anchors.withColumn("uses", count("*").over(Window.partitionBy("anchor")))
        .filter(col("certain") | (col("uses") > 1))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("windows").alias("candidates"))
    )


def _split_oversized_groups(
    phrases: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate phrases and split them until each anchor's group fits in one shard."""
    finalized = []
    phrases = _keep_first_occurrences(phrases)
    for stride in _SPLIT_STRIDES:
        group_sizes = phrases.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("size")
        )
        skewed_anchors = store(
            group_sizes.filter(col("size") > shard_bytes).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        finalized.append(join_lookup(phrases, skewed_anchors, ["anchor"], "left_anti"))
        skewed_phrases = join_lookup(phrases, skewed_anchors, ["anchor"], "left_semi")
        phrases = _keep_first_occurrences(_split_phrases(skewed_phrases, width, stride))
    return reduce(DataFrame.unionByName, finalized, phrases)


def _keep_first_occurrences(phrases: DataFrame) -> DataFrame:
    """Keep each phrase's earliest copy, since only it can contain a window's first occurrence."""
    earliest = F.min(struct(*DOCUMENT_KEY, "start", "lead")).alias("first")
    return store(
        phrases.groupBy("anchor", "text")
        .agg(earliest)
        .select("anchor", "text", "first.*")
    )


def _split_phrases(phrases: DataFrame, width: int, stride: int) -> DataFrame:
    """Split phrases wherever a window's distance to the anchor crosses a multiple of ``stride``.

    All possible windows between two split points share ``width - stride + 1`` bytes, which are
    hashed into the new anchor. Identical windows are the same distance from their anchors, so they
    still land in the same shard.
    """
    lead = col("lead")
    bucket_start = col("nearest")
    last_lead = lead - F.length("text") + width
    split_points = sequence(last_lead - last_lead % stride, lead, lit(stride))
    new_lead = least(lead, bucket_start + stride - 1)
    length = new_lead - greatest(last_lead, bucket_start) + width
    common_bytes = substring("text", lead - bucket_start + 1, width - stride + 1)
    return phrases.withColumn("nearest", explode(split_points)).select(
        xxhash64("anchor", bucket_start, common_bytes).alias("anchor"),
        *DOCUMENT_KEY,
        (col("start") + lead - new_lead).alias("start"),
        new_lead.alias("lead"),
        substring("text", lead - new_lead + 1, length).alias("text"),
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    joined = df.join(spans, DOCUMENT_KEY, "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, which may be invalid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _expand_to_char_boundaries(content: Column, span: Column) -> Column:
    """Expand a span to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * distance for distance in range(4)]
        continuation_flags = [
            substring(content, pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in positions
        ]
        return coalesce(
            *(when(~flag, pos) for flag, pos in zip(continuation_flags, positions)),
            offset,
        )

    return struct(
        find_boundary(span["start"], -1).alias("start"),
        find_boundary(span["end"], 1).alias("end"),
    )
