"""The word bigram graph of a corpus, partitioned to make repeated passes cheap.

Texts are tokenized once, in shards. Words are hash-partitioned into blocks, and a word's id is
``block * block_size`` plus its index within the block. Each block then aggregates the edges of its
words: the distinct neighbours on either side, with their counts. Later passes do not shuffle the
edges; a block receives only one label per neighbour.

A hub (a very frequent word) would have too many edges for one block. To avoid this skew, its edges
to non-hub words are stored in the blocks of those words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from gaugelake.llm.common import arrays
from gaugelake.llm.common.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    store,
)
from gaugelake.llm.scoring import packed, word_units
from gaugelake.llm.scoring.packed import pack, unpack

_Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 16 << 20
# Edge sides: the neighbour follows the word, precedes it, or is the same word (a self-loop).
AFTER, BEFORE, LOOP = range(SIDES := 3)
_HUB_COUNT = 1 << 15
# Keep each edge row small enough for its words' context vectors to fit in the CPU cache.
_ROW_LINKS, _LINKS_PER_WORD = 1 << 17, 64
_SHARDS = "shard long, block long, words binary, counts binary, tokens binary"
_NUMBERED = (
    "shard long, block long, marks binary, "
    "words binary, counts binary, hashes binary, n_types long, n_tokens long"
)
_TALLIES = "block long, tally binary"
_LINKS = (
    "block long, reader long, places binary, "
    "ids binary, selves binary, degrees binary, neighbours binary, times binary"
)


@dataclass(frozen=True)
class WordGraph:
    """Vocabulary and edge tables, both partitioned by ``block``.

    ``lexicon`` has one row per block with its ``words``, ``counts`` and ``hashes``. It also has one
    row per ``reader`` block that needs their labels, with the delta-encoded indices of the required
    words in ``places``. Every block reads all of its own labels.

    Each row of ``links`` holds a batch of word ``ids``, their ``degrees`` on each side, and the
    edge counts in ``times``. ``selves`` and ``neighbours`` are the source and destination indices
    into the labels that the block reads.
    """

    lexicon: DataFrame
    links: DataFrame
    n_blocks: int
    block_size: int
    n_tokens: int
    n_types: int

    def word_counts(self) -> DataFrame:
        """Return one row per ``word`` with its ``count``."""

        def unpack_word_counts(batches: _Batches) -> Iterator[Columns]:
            for row in iter_rows(batches):
                yield packed.unpack_words(row["words"]), unpack(row["counts"])

        blocks = self.lexicon.filter("reader is null").select("words", "counts")
        return map_batches(blocks, unpack_word_counts, "word binary, count long")


@contextmanager
def word_graph(texts: DataFrame) -> Iterator[WordGraph]:
    """Build the graph from a binary ``text`` column, persisted until the ``with`` block exits."""
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_tasks = min(
        _get_shuffle_partitions(texts),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks = max(n_tasks, -(-n_bytes // _BLOCK_BYTES))
    shards = store(map_batches(texts, partial(_tokenize_shards, n_blocks), _SHARDS))
    assign_ids = partial(_assign_word_ids, _HUB_COUNT)
    indexed = store(map_groups(shards.drop("tokens"), "block", assign_ids, _NUMBERED))
    totals = indexed.agg(F.max("n_types"), F.sum("n_tokens"), F.sum("n_types")).first()
    block_size, n_tokens, n_types = (total or 0 for total in totals)

    tagged_ids = indexed.filter("shard is not null").select("shard", "block", "marks")
    count_edges, merge_edges = (
        partial(step, n_blocks, block_size) for step in (_count_edges, _merge_edges)
    )
    edge_counts = map_cogroups(
        shards.drop("words", "counts"), tagged_ids, "shard", count_edges, _TALLIES
    )
    merged = store(map_groups(edge_counts, "block", merge_edges, _LINKS))
    words = indexed.filter("shard is null").select("block", "words", "counts", "hashes")
    readers = merged.filter("reader is not null").select("block", "reader", "places")
    lexicon = _persist_by_block(words.unionByName(readers, allowMissingColumns=True))
    links = _persist_by_block(merged.filter("reader is null").drop("reader", "places"))
    try:
        yield WordGraph(lexicon, links, n_blocks, block_size, n_tokens, n_types)
    finally:
        lexicon.unpersist()
        links.unpersist()


def iter_rows(batches: _Batches) -> Iterator[dict]:
    """Iterate over rows as dicts. Intended for packed tables, which have few rows."""
    return (row for batch in batches for row in batch.to_pylist())


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _persist_by_block(df: DataFrame) -> DataFrame:
    partitioned = df.repartition(_get_shuffle_partitions(df), "block")
    return partitioned.sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)


def _tokenize_shards(n_blocks: int, batches: _Batches) -> Iterator[Columns]:
    """Yield each shard's words by block, with its tokens (word indices) split across those rows."""
    for shard in word_units.iter_shards(batches):
        order, blocks = word_units.argsort_by_block(shard.words, n_blocks)
        words, inverse_order = shard.words.take(order), _invert_permutation(order)
        tokens = np.concatenate(
            [inverse_order.take(part.numbers) for _, part in shard.chunks]
        )
        counts, (block_ids, spans) = np.bincount(tokens), zip(*packed.runs(blocks))
        yield (
            [shard.name] * len(block_ids),
            block_ids,
            [packed.pack_words(words[span]) for span in spans],
            [pack(counts[span]) for span in spans],
            [pack(part) for part in np.array_split(tokens, len(block_ids))],
        )


def _assign_word_ids(
    hub_count: int, block: int, batches: _Batches
) -> Iterator[Columns]:
    """Yield a block's vocabulary and each shard's tagged word ids (``2 * index + is_hub``)."""
    rows = list(iter_rows(batches))
    parts = [packed.unpack_words(row["words"]) for row in rows]
    words, indices = arrays.numbered(pa.concat_arrays(parts))
    counts = np.bincount(
        indices, np.concatenate([unpack(row["counts"]) for row in rows])
    )
    tagged_ids = 2 * indices + (counts >= hub_count)[indices]
    by_shard = np.split(
        tagged_ids, arrays.lengths_to_offsets([len(part) for part in parts])[1:-1]
    )
    shard_rows = [
        {"shard": row["shard"], "block": block, "marks": pack(shard_tagged_ids)}
        for row, shard_tagged_ids in zip(rows, by_shard)
    ]
    block_row = {
        "block": block,
        "words": packed.pack_words(words),
        "counts": pack(counts.astype(np.int64)),
        "hashes": word_units.hashes(words).tobytes(),
        "n_types": len(words),
        "n_tokens": int(counts.sum()),
    }
    yield packed.records(_NUMBERED, [*shard_rows, block_row])


def _count_edges(
    n_blocks: int, block_size: int, shard: pa.Table, answers: pa.Table
) -> Columns:
    """Count a shard's edges per block, using the tagged word ids in ``answers``.

    Each key encodes the source's tagged id, the side, and the neighbour's block and tagged id.
    Edges from hubs to non-hubs are omitted because they mirror the edges from non-hubs to hubs.
    """
    answers = answers.sort_by("block")
    blocks = answers["block"].to_numpy()
    parts = list(map(unpack, answers["marks"].to_pylist()))
    sizes = [len(part) for part in parts]
    tagged_ids = np.concatenate(parts) + np.repeat(blocks * 2 * block_size, sizes)
    order = np.argsort(tagged_ids)
    tagged_ids = tagged_ids[order]
    inverse_order = _invert_permutation(order)
    token_chunks = shard.sort_by("block")["tokens"].to_pylist()
    second = np.concatenate(
        [inverse_order.take(unpack(chunk)) for chunk in token_chunks]
    )
    second_is_hub = (tagged_ids & 1).astype(bool).take(second)
    first = np.roll(second, 1)
    first_is_hub = np.roll(second_is_hub, 1)
    is_loop = first == second
    keep_outgoing = first_is_hub <= second_is_hub
    keep_incoming = (second_is_hub <= first_is_hub) & ~is_loop
    outgoing = first * SIDES + np.where(is_loop, np.int32(LOOP), np.int32(AFTER))
    incoming = second * SIDES + BEFORE
    keys = np.concatenate(
        [outgoing.compress(keep_outgoing), incoming.compress(keep_incoming)],
        dtype=np.int64,
    )
    keys <<= 32
    keys |= np.concatenate(
        [second.compress(keep_outgoing), first.compress(keep_incoming)]
    )
    keys.sort()

    packed_counts = []
    split_points = np.searchsorted(
        keys, arrays.lengths_to_offsets(sizes)[1:-1] * SIDES << 32
    )
    for block, block_keys in zip(blocks, np.split(keys, split_points)):
        starts = np.flatnonzero(arrays.run_start_mask(block_keys))
        distinct = block_keys.take(starts)
        counts = np.diff(starts, append=len(block_keys))
        sources = (distinct >> 32) // SIDES
        source_side_keys = (distinct >> 32) + (
            tagged_ids.take(sources) - block * 2 * block_size - sources
        ) * SIDES
        edge_keys = source_side_keys * (2 * block_size * n_blocks) + tagged_ids.take(
            distinct & 0xFFFFFFFF
        )
        packed_counts.append(packed.pack_sparse_counts(edge_keys, counts))
    return blocks, packed_counts


def _merge_edges(
    n_blocks: int, block_size: int, block: int, batches: _Batches
) -> Iterator[Columns]:
    """Merge a block's edges across shards and list the label indices it needs from each block."""
    keys, counts = packed.merge_sparse_counts(
        row["tally"] for row in iter_rows(batches)
    )
    source_side_keys = (keys // (2 * block_size * n_blocks)).astype(np.int32)
    keys -= source_side_keys * np.int64(2 * block_size * n_blocks)
    source_tagged_ids = source_side_keys // SIDES
    sides = (source_side_keys - source_tagged_ids * SIDES).astype(np.int8)
    to_hubs = np.flatnonzero(source_tagged_ids & 1 < keys.astype(np.int8) & 1)

    block_word_ids = block * block_size + np.arange(block_size)
    keys >>= 1
    ids, indices = arrays.numbered(np.concatenate([block_word_ids, keys]))
    order = np.argsort(ids.to_numpy())
    ids, indices = ids.to_numpy()[order], _invert_permutation(order)[indices]
    label_requests = [
        {
            "block": owner,
            "reader": block,
            "places": pack(np.diff(ids[span] % block_size, prepend=0)),
        }
        for owner, span in packed.runs(ids // block_size)
    ]
    yield packed.records(_LINKS, label_requests)

    sources = indices[0] + (source_tagged_ids >> 1)
    neighbours = indices[block_size:]
    yield from _build_edge_rows(block, ids, sources, sides, neighbours, counts)
    reversed_sides = AFTER + BEFORE - sides
    by_hub = to_hubs[
        np.argsort(neighbours[to_hubs] * SIDES + reversed_sides[to_hubs], kind="stable")
    ]
    reversed_edges = (
        neighbours[by_hub],
        reversed_sides[by_hub],
        sources[by_hub],
        counts[by_hub],
    )
    yield from _build_edge_rows(block, ids, *reversed_edges)


def _build_edge_rows(
    block: int,
    ids: np.ndarray,
    selves: np.ndarray,
    sides: np.ndarray,
    neighbours: np.ndarray,
    times: np.ndarray,
) -> Iterator[Columns]:
    """Pack edges into ``_LINKS`` rows. The input must be sorted by source word and side."""
    starts = np.flatnonzero(arrays.run_start_mask(selves))
    bounds, rows = np.append(starts, len(selves)), []
    for chunk in arrays.iter_chunk_slices(
        bounds + _LINKS_PER_WORD * np.arange(len(bounds)), _ROW_LINKS
    ):
        sources = selves[starts[chunk]]
        span = slice(bounds[chunk.start], bounds[chunk.stop])
        source_side_keys = (
            arrays.owners(bounds[chunk.start : chunk.stop + 1]) * SIDES + sides[span]
        )
        fields = {
            "ids": ids[sources],
            "selves": sources,
            "degrees": np.bincount(source_side_keys, minlength=len(sources) * SIDES),
            "neighbours": neighbours[span],
            "times": times[span],
        }
        rows.append(
            {"block": block} | {name: pack(values) for name, values in fields.items()}
        )
    if rows:
        yield packed.records(_LINKS, rows)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse
