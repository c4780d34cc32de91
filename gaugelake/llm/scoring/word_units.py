"""Tokenization for the class model, and the bounded set of units used to initialize clustering.

Each of the most frequent words is its own unit. Every other word maps to the unit for its suffix
hash and starts in that unit's class; ``word_exchange`` then reassigns words individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from xxhash import xxh3_64_intdigest

from gaugelake.llm.common import arrays
from gaugelake.llm.common.tasks import iter_text_chunks
from gaugelake.llm.common.texts import Texts

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""
SUFFIX_BUCKETS = 1024
_SUFFIX_BYTES = 3
_SHARD_TOKENS = 1 << 21
_SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts ending in ``END_TOKEN``; ``numbers`` indexes into ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        words = texts.ascii_lower().words()
        distinct, token_ids = arrays.numbered(words.to_arrow())
        return cls(
            pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)]),
            np.insert(token_ids, words.bounds[1:], len(distinct)),
            words.bounds + np.arange(len(words.bounds)),
        )


@dataclass(frozen=True)
class Shard:
    """Chunks of non-text columns paired with their tokens, sharing the vocabulary ``words``."""

    name: int
    words: pa.Array
    chunks: list[tuple[pa.RecordBatch, Tokens]]


@dataclass(frozen=True)
class CommonWords:
    """``END_TOKEN`` and the most frequent words, with counts. The first ``own_units`` are units."""

    words: pa.Array
    counts: np.ndarray
    own_units: int

    @property
    def n_units(self) -> int:
        """Total number of word units and suffix buckets."""
        return self.own_units + SUFFIX_BUCKETS

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``words`` (-1 if absent) and its unit."""
        indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        has_unit = (indices >= 0) & (indices < self.own_units)
        return indices, np.where(
            has_unit, indices, self.own_units + hash_suffixes(tokens)
        )


def hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash the last bytes of each token to a bucket in ``[0, SUFFIX_BUCKETS)``."""
    texts = Texts.of(tokens)
    suffixes = np.zeros(len(texts), np.uint64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        long_enough = np.flatnonzero(np.diff(texts.bounds) >= offset)
        suffixes[long_enough] = (
            suffixes[long_enough] << np.uint64(8)
            | texts.data[texts.bounds[long_enough + 1] - offset]
        )
    return (arrays.scrambled(suffixes) >> np.uint64(40)).view(np.int64) % SUFFIX_BUCKETS


def hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, arrays.to_python_list(words)), np.uint64, len(words)
    )


def argsort_by_block(words: pa.Array, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by block, and the sorted block ids."""
    blocks = (hashes(words) % np.uint64(n_blocks)).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(blocks, kind="stable")
    return order, blocks[order]


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Tokenize a task's rows and yield shards of about two million tokens."""
    shard_ids = count(TaskContext.get().partitionId() << 32)
    buffer: list[tuple[pa.RecordBatch, Tokens]] = []
    for batch, texts in iter_text_chunks(batches):
        # Copy the columns, since a view would keep the whole batch in memory.
        metadata = batch.drop_columns("text").take(np.arange(len(batch)))
        buffer.append((metadata, Tokens.of(texts)))
        n_tokens = sum(len(tokens.numbers) for _, tokens in buffer)
        n_bytes = sum(tokens.distinct.nbytes for _, tokens in buffer)
        if n_tokens >= _SHARD_TOKENS or n_bytes >= _SHARD_BYTES:
            shard, buffer = _merge_chunks(next(shard_ids), buffer), []
            yield shard
    if buffer:
        yield _merge_chunks(next(shard_ids), buffer)


def _merge_chunks(shard_id: int, chunks: list[tuple[pa.RecordBatch, Tokens]]) -> Shard:
    words, word_ids = arrays.numbered(
        pa.concat_arrays([tokens.distinct for _, tokens in chunks])
    )
    offsets = arrays.lengths_to_offsets([len(tokens.distinct) for _, tokens in chunks])
    reindexed = [
        (metadata, Tokens(words, word_ids[offset:].take(tokens.numbers), tokens.bounds))
        for offset, (metadata, tokens) in zip(offsets, chunks)
    ]
    return Shard(shard_id, words, reindexed)
