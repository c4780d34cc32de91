"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import sanitize_text
from gaugelake.llm.common.tasks import Columns, map_batches, store, iter_text_chunks
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.tokens.best_fit import BestFitPacker
from gaugelake.llm.tokens.vocabulary import Vocabulary
from gaugelake.llm.tokens.word_trie import ID_TYPE, Encoder

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 8192
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "sequence_id long, offset long"
_WAVES_PER_LANE = 4
_LANE_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the ``ids`` as little-endian 32-bit
    integers. Only a document's first piece can be shorter than ``capacity``, and long texts are
    never truncated. Null or empty text produces only the EOS token. Rows with null ids and
    duplicate rows are all processed, other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(batches):
            ids, offsets = broadcast_encoder.value.encode(texts)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = np.insert(ids, offsets[1:], eos_token_id).view(np.uint8)
            pieces = Texts(
                id_bytes, arrays.lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).to_arrow()
            yield rows["doc_id"].take(
                doc_indices
            ), piece_indices, ends - lengths, lengths, pieces

    return map_batches(
        docs.select("doc_id", sanitize_text().alias("text")),
        tokenize_batches,
        _PIECES_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into buckets of bounded size (the ``lane`` column), each streamed
    through its own ``BestFitPacker``. They are processed in groups of about ``open_bins`` pieces,
    longest first, so short pieces can fill the gaps left by long ones while those bins are still
    open. Ties are broken by row hash, so the result is independent of partitioning and retries.

    Other columns are preserved, and existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are placed separately. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")
    pieces = store(pieces.drop("sequence_id", "offset"))
    length = col("length")
    n_pieces, n_valid = pieces.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_groups = max(-(-n_pieces // open_bins), 1)
    n_buckets = -(-n_groups // _WAVES_PER_LANE)
    row_hash = xxhash64("piece")
    group_id = pmod(row_hash, lit(n_groups))
    sorted_df = (
        pieces.select(struct("*").alias("piece"))
        .withColumn("lane", group_id % n_buckets)
        .repartition("lane")
        .sortWithinPartitions("lane", group_id, desc("piece.length"), row_hash)
    )
    schema = f"{pieces.schema.toDDL()}, {_PLACEMENTS_SCHEMA}"
    return map_batches(sorted_df, partial(_assign_bins, capacity, open_bins), schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_bins(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_bucket_id = None
    for batch in batches:
        bucket_ids = batch["lane"].to_numpy()
        lengths = batch["piece"].field("length").to_numpy()
        placements = []
        for bucket_id, length in zip(bucket_ids.tolist(), lengths.tolist()):
            if bucket_id != current_bucket_id:
                current_bucket_id = bucket_id
                packer = BestFitPacker(capacity, open_bins)
            placements.append(packer.place(length))
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        yield *batch["piece"].flatten(), bucket_ids << _LANE_BITS | bin_ids, offsets
