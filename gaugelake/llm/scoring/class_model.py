"""Training and scoring for a class-based bigram language model (Brown et al., 1992).

``P(word | previous word) = P(class | previous class) * P(word | class)``, both with additive
smoothing. Each class reserves one pseudocount for out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import text_bytes
from gaugelake.llm.common.tasks import Columns, map_batches, map_cogroups, store
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.scoring import packed, word_units
from gaugelake.llm.scoring.exchange import exchange_classes
from gaugelake.llm.scoring.word_exchange import cluster_words, count_label_bigrams
from gaugelake.llm.scoring.word_graph import word_graph
from gaugelake.llm.scoring.word_units import END_TOKEN, CommonWords, Shard

_LONGEST_COMMON_WORD = 64
_LOOKUP_BYTES = 4 << 20
_RARE = -1
_SUMS = "n_tokens long, n_known long, counts_log double, classes_log double"
# Each row holds either a text's partial sums and rare-word occurrences (``uses``), or a shard's
# lookup request for the rare ``words`` in one vocabulary block.
_LOCAL_SUMS = f"{_SUMS}, uses binary, shard long, block long, words binary"
_FOUND = "shard long, block long, counts binary, classes binary"


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` holds every word's count and class, and stays distributed.

    ``common_classes`` holds the classes of the ``common`` words. ``ending_classes`` assigns classes
    by suffix, for out-of-vocabulary words only. A word's ``block`` is its hash modulo ``n_blocks``.

    ``class_weights[a, b]`` is log10(P(b | a) / smoothed count of class ``b``). Adding log10 of a
    word's smoothed count gives its log probability.
    """

    vocabulary: DataFrame
    common: CommonWords
    common_classes: np.ndarray
    ending_classes: np.ndarray
    class_weights: np.ndarray
    smoothing: float
    n_tokens: int
    n_types: int
    n_blocks: int


def train(
    docs: DataFrame,
    n_classes: int = 64,
    clustered_words: int = 1024,
    broadcast_words: int = 1 << 18,
    smoothing: float = 0.1,
    max_sweeps: int = 8,
) -> ClassModel:
    """Count all words and bigrams in ``docs`` and learn word classes by exchange clustering.

    Classes are initialized by a fast clustering of the ``clustered_words`` most frequent words and
    the suffixes of the rest. Every word is then reassigned based on its own contexts, for up to
    ``max_sweeps`` sweeps. Up to ``broadcast_words`` common words, of at most 64 bytes each, are
    broadcast; this limit affects scoring performance but not the scores.

    Duplicate rows are counted each time they occur. Empty input produces an empty vocabulary.
    """
    if n_classes < 2 or smoothing <= 0:
        raise ValueError("the model needs two classes or more, and positive smoothing")
    with word_graph(docs.select(text_bytes().alias("text"))) as graph:
        units = _select_clustering_units(graph.word_counts(), clustered_words)
        bigrams = count_label_bigrams(
            graph, lambda words: units.look_up(words)[1], units.n_units
        )
        seed_classes = exchange_classes(bigrams, n_classes, max_sweeps)
        vocabulary, transitions = cluster_words(
            graph,
            lambda words: seed_classes[units.look_up(words)[1]],
            n_classes,
            max_sweeps,
        )

    types_by_suffix = _count_types_by_suffix(vocabulary, n_classes)
    type_counts = types_by_suffix.sum(axis=0)
    votes = types_by_suffix[:, 1:]
    suffix_classes = np.where(
        votes.any(axis=1), 1 + votes.argmax(axis=1), seed_classes[units.own_units :]
    )
    oov_slots = np.r_[type_counts[0] == 0, np.ones(n_classes - 1)]
    class_totals = transitions.sum(axis=0) + smoothing * (type_counts + oov_slots)
    transitions += smoothing
    weights = np.log10(
        transitions / transitions.sum(axis=1, keepdims=True) / class_totals
    )
    tables = (
        *_collect_common_words(vocabulary, broadcast_words),
        suffix_classes,
        weights,
    )
    return ClassModel(
        vocabulary, *tables, smoothing, graph.n_tokens, graph.n_types, graph.n_blocks
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each text's log10 probability (``score``) and per-token ``perplexity``.

    Also returns ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, and the
    baseline ``unigram_score``. Common words are scored locally in each task, while the counts and
    classes of rare words are looked up in the vocabulary. Lookups are deduplicated per shard, so
    frequent words do not skew the load on their block.

    A null or empty text is scored as the end token alone, and long texts are not truncated. Null
    IDs and duplicate rows each get a result, other columns are ignored, and empty input returns
    no rows.
    """
    tables = model.common, model.common_classes, model.class_weights, model.smoothing
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    n_blocks = model.n_blocks

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # A reused worker's Arrow pool still holds memory freed during training.
        pa.default_memory_pool().release_unused()
        for shard in word_units.iter_shards(batches):
            yield from _compute_local_sums(shard, n_blocks, *broadcast_tables.value)

    # Unlike a column UDF, this does not buffer a copy of the texts in the executor.
    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    texts = docs.select("doc_id", text_bytes().alias("text"))
    local_sums = store(
        map_batches(texts, compute_partial_sums, f"{id_field}, {_LOCAL_SUMS}")
    )
    lookups = _lookup_words(
        local_sums.filter("block is not null").select("shard", "block", "words"), model
    )
    partial_sums = local_sums.filter("block is null").drop("block", "words")
    finalize_sums = partial(_add_rare_words, model.class_weights, model.smoothing)
    n_tokens = col("n_tokens")
    unigram_total = model.n_tokens + model.smoothing * (model.n_types + 1)
    log_prob = col("counts_log") + col("classes_log")
    return map_cogroups(
        partial_sums, lookups, "shard", finalize_sums, f"{id_field}, {_SUMS}"
    ).select(
        "doc_id",
        n_tokens,
        "n_known",
        (col("counts_log") - n_tokens * math.log10(unigram_total)).alias(
            "unigram_score"
        ),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / n_tokens).alias("perplexity"),
    )


def _lookup_words(requests: DataFrame, model: ClassModel) -> DataFrame:
    """Look up the counts and classes of the words requested by each shard.

    When request volume is high, vocabulary blocks are replicated and requests are salted by shard,
    so each replica serves a subset of the shards.
    """
    n_bytes = requests.agg(F.sum(octet_length("words"))).first()[0] or 1
    n_replicas = -(-n_bytes // (_LOOKUP_BYTES * model.n_blocks))
    suffix_classes = model.ending_classes
    base_key = col("block") * n_replicas
    requests = requests.withColumn(
        "copy", base_key + pmod(xxhash64("shard"), lit(n_replicas))
    )
    replica_keys = explode(sequence(base_key, base_key + n_replicas - 1)).alias("copy")

    def lookup_block(block_requests: pa.Table, block_vocab: pa.Table) -> Columns:
        if not (rows := block_requests.to_pylist()):
            return packed.records(_FOUND, [])
        word_arrays = [packed.unpack_words(row["words"]) for row in rows]
        words = pa.concat_arrays(word_arrays)
        vocab_idx = pc.index_in(
            words, block_vocab["word"].combine_chunks().cast(words.type)
        )
        counts = block_vocab["count"].take(vocab_idx).fill_null(0).to_numpy()
        classes = block_vocab["class"].take(vocab_idx).fill_null(0).to_numpy()
        classes = np.where(
            counts > 0, classes, suffix_classes[word_units.hash_suffixes(words)]
        )
        bounds = arrays.lengths_to_offsets([len(arr) for arr in word_arrays])
        for row, span in zip(rows, map(slice, bounds, bounds[1:])):
            row |= {
                "counts": packed.pack(counts[span]),
                "classes": packed.pack(classes[span]),
            }
        return packed.records(_FOUND, rows)

    vocabulary = model.vocabulary.select("word", "count", "class", replica_keys)
    return store(map_cogroups(requests, vocabulary, "copy", lookup_block, _FOUND))


def _select_clustering_units(counts: DataFrame, n_words: int) -> CommonWords:
    """Select ``END_TOKEN`` and the ``n_words`` most frequent words."""
    short_words = counts.filter(length("word") <= _LONGEST_COMMON_WORD)
    top = short_words.orderBy(
        col("word") != END_TOKEN, col("count").desc(), "word"
    ).take(n_words + 1)
    words, frequencies = zip(*top or [(END_TOKEN, 0)])
    return CommonWords(
        pa.array(words, pa.large_binary()), np.array(frequencies), len(words)
    )


def _collect_common_words(
    vocabulary: DataFrame, limit: int
) -> tuple[CommonWords, np.ndarray]:
    """Collect ``END_TOKEN`` and up to ``limit`` of the most frequent words, with their classes."""
    count = col("count")
    short_words = vocabulary.filter(length("word") <= _LONGEST_COMMON_WORD)
    # A direct top-k would send ``limit`` rows from every partition to a single task. A histogram
    # of word counts is much smaller and is enough to find the frequency cutoff.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(count.desc()).limit(limit + 1).toArrow()
    rare_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    top = short_words.filter(
        (count > int(rare_counts.max(initial=0))) | (length("word") == len(END_TOKEN))
    )
    top = top.select("word", "count", "class").toArrow()
    if not len(top):
        top = pa.table({"word": [END_TOKEN], "count": [0], "class": [0]})
    words = top["word"].combine_chunks().cast(pa.large_binary())
    return (
        CommonWords(words, top["count"].to_numpy(), len(top)),
        top["class"].to_numpy(),
    )


def _count_types_by_suffix(vocabulary: DataFrame, n_classes: int) -> np.ndarray:
    """Count distinct words by suffix bucket and class."""
    grouped = vocabulary.groupBy("ending", "class").count().toArrow()
    type_counts = np.zeros((word_units.SUFFIX_BUCKETS, n_classes))
    type_counts[grouped["ending"].to_numpy(), grouped["class"].to_numpy()] = grouped[
        "count"
    ].to_numpy()
    return type_counts


def _compute_local_sums(
    shard: Shard,
    n_blocks: int,
    common: CommonWords,
    common_classes: np.ndarray,
    weights: np.ndarray,
    smoothing: float,
) -> Iterator[Columns]:
    """Yield document IDs and the ``_LOCAL_SUMS`` columns, using only the broadcast tables.

    ``uses`` stores each rare-word occurrence as three integers: the word's index among the shard's
    rare words, the previous class and the next class. A rare neighbour has class ``_RARE``.
    """
    common_idx = pc.index_in(shard.words, common.words).fill_null(_RARE).to_numpy()
    rare_idx = np.flatnonzero(common_idx == _RARE)
    order, blocks = word_units.argsort_by_block(shard.words.take(rare_idx), n_blocks)
    rare_words = shard.words.take(rare_idx[order])
    lookup_idx = np.zeros(len(common_idx), np.int32)
    lookup_idx[rare_idx[order]] = np.arange(len(rare_idx))
    requests = [
        {
            "shard": shard.name,
            "block": block,
            "words": packed.pack_words(rare_words[span]),
        }
        for block, span in packed.runs(blocks)
    ]
    if requests:
        yield pa.nulls(len(requests)), *packed.records(_LOCAL_SUMS, requests)

    # Append a sentinel entry to each table, selected when the index or class is ``_RARE`` (-1).
    classes = np.append(common_classes, _RARE)[common_idx]
    weights = np.pad(weights, (0, 1))
    is_known = np.append(common.counts > 0, False)[common_idx]
    log_counts = np.append(np.log10(common.counts + smoothing), 0.0)[common_idx]
    for rows, tokens in shard.chunks:
        word_ids = tokens.numbers.astype(np.int64)
        class_ids = classes.take(word_ids)
        # Every text ends in a common token, so a rare token has a neighbour on both sides.
        rare_pos = np.flatnonzero(class_ids == _RARE)
        occurrences = np.c_[
            lookup_idx[word_ids[rare_pos]],
            class_ids[rare_pos - 1],
            class_ids[rare_pos + 1],
        ].astype(np.int32)
        byte_offsets = (
            np.searchsorted(rare_pos, tokens.bounds) * 3 * occurrences.itemsize
        )
        sums = packed.columns(
            _LOCAL_SUMS,
            n_tokens=np.diff(tokens.bounds),
            n_known=arrays.segment_sums(
                is_known.take(word_ids), tokens.bounds, np.int64
            ),
            counts_log=arrays.segment_sums(log_counts.take(word_ids), tokens.bounds),
            classes_log=arrays.segment_sums(
                weights[np.roll(class_ids, 1), class_ids], tokens.bounds
            ),
            uses=Texts(occurrences.ravel().view(np.uint8), byte_offsets).to_arrow(),
            shard=np.full(len(rows), shard.name),
        )
        yield rows["doc_id"], *sums


def _add_rare_words(
    weights: np.ndarray, smoothing: float, begun: pa.Table, found: pa.Table
) -> Columns:
    """Return a shard's IDs and ``_SUMS`` after adding rare words and their class transitions.

    ``begun`` holds the partial sums and ``found`` holds the vocabulary lookup results.
    """
    found = found.sort_by("block")
    counts, classes = (
        np.concatenate(
            [np.zeros(0, np.int64), *map(packed.unpack, found[name].to_pylist())]
        )
        for name in ("counts", "classes")
    )
    occurrences = Texts.of(begun["uses"].combine_chunks())
    indices, prev_class, next_class = occurrences.data.view(np.int32).reshape(-1, 3).T
    counts = counts[indices]
    word_class = classes[indices]
    bounds = occurrences.bounds // (3 * indices.itemsize)
    transition_scores = weights[
        np.where(prev_class == _RARE, np.roll(word_class, 1), prev_class), word_class
    ]
    transition_scores += np.where(
        next_class == _RARE, 0.0, weights[word_class, next_class]
    )
    return (
        begun["doc_id"].combine_chunks(),
        begun["n_tokens"].to_numpy(),
        begun["n_known"].to_numpy() + arrays.segment_sums(counts > 0, bounds, np.int64),
        begun["counts_log"].to_numpy()
        + arrays.segment_sums(np.log10(counts + smoothing), bounds),
        begun["classes_log"].to_numpy()
        + arrays.segment_sums(transition_scores, bounds),
    )
