"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import (
    DOCUMENT_KEY,
    document_key,
    text_bytes,
    row_struct,
)
from gaugelake.llm.common.tasks import store, apply_text_udf
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.dedup.components import connected_components
from gaugelake.llm.dedup.hamming_tiles import find_hamming_pairs
from gaugelake.operators.lookups import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14
# Votes accumulate in the byte lanes of 64-bit words, which overflow above this count.
_VOTES_PER_BYTE = 255


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. Fingerprints are deduplicated
    before comparison.

    Null or blank texts have fingerprint zero and are matched normally. ``component_id`` is null
    only if every ID in the component is null. Duplicate rows get identical results, long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    min_ids = store(groups.filter(col("size") > 1).drop("size"))
    component_id = coalesce("first", "doc_id").alias("component_id")
    return join_lookup(members, min_ids, ["root"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, choosing the smallest ID."""
    members = _assign_components(docs, shingle_words, max_distance)
    min_keys = members.groupBy("root").agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
    keyed_docs = docs.select(row_struct(), *document_key())
    canonical_docs = keyed_docs.join(
        min_keys.select("first.*"), DOCUMENT_KEY, "left_semi"
    )
    row_num = row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    return (
        canonical_docs.withColumn("repetition", row_num)
        .filter("repetition = 1")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the strict bitwise majority of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased words joined by a space, and every occurrence is counted. A text
    with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(texts: Texts) -> list[np.ndarray]:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words))]

    return apply_text_udf(text, compute_simhash, "bits long")["bits"]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = store(docs.select("doc_id", *document_key(), fingerprint_col))
    roots = connected_components(find_hamming_pairs(fingerprints, max_distance))
    roots = roots.withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(fingerprints, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the offsets that delimit each text's hashes."""
    words = texts.ascii_lower().words()
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited = Texts.of(pc.binary_join_element_wise(words.to_arrow(), empty, space))
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, width)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    word_idx = arrays.concat_ranges(words.bounds[:-1], counts)
    starts = delimited.bounds[word_idx]
    ends = delimited.bounds[word_idx + np.repeat(widths, counts)] - 1
    buffer = delimited.data.tobytes()
    hashes = np.empty(len(word_idx), "<u8")
    for offset in range(0, len(word_idx), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
    return hashes, arrays.lengths_to_offsets(counts)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    segment_bounds = np.union1d(bounds, np.arange(0, len(hashes), _VOTES_PER_BYTE))
    votes = np.empty((len(segment_bounds) - 1, 8, 8), np.uint8)
    for bit in range(8):
        lanes = hashes >> np.uint64(bit) & np.uint64(0x0101010101010101)
        votes[:, :, bit] = (
            arrays.segment_sums(lanes, segment_bounds).view(np.uint8).reshape(-1, 8)
        )
    totals = arrays.segment_sums(
        votes.reshape(-1, 64), np.searchsorted(segment_bounds, bounds), np.int64
    )
    majority = 2 * totals > np.diff(bounds)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
