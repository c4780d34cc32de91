"""Exchange clustering of a full vocabulary, with bigrams and classes stored as Spark tables.

In each sweep, every block of a ``WordGraph`` reassigns its words and sends their classes to its
reader blocks, which count each word's neighbouring classes for the next sweep. A block emits at
most two counts per class for a word, however frequent it is. Only the class transition matrix is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, posexplode

from gaugelake.llm.common.tasks import Columns, map_cogroups, map_groups, store
from gaugelake.llm.scoring import packed
from gaugelake.llm.scoring.exchange import find_best_classes, log_likelihood
from gaugelake.llm.scoring.packed import pack, unpack
from gaugelake.llm.scoring.word_graph import BEFORE, LOOP, SIDES, WordGraph, iter_rows
from gaugelake.llm.scoring.word_units import hash_suffixes

_Batches = Iterator[pa.RecordBatch]
_Labeller = Callable[[pa.Array], np.ndarray]

# Update only some words per sweep: neighbours that always moved together would oscillate.
_UPDATE_FRACTION = 0.7
# A word above both this count and this share of all tokens shifts its class's distribution. Such
# words are updated less often, so that many of them do not move into one class at once.
_HEAVY_COUNT, _HEAVY_SHARE = 16, 1e-5
# Golden-ratio steps spread each word's updates evenly across sweeps.
_SCHEDULE_STEP = (5**0.5 - 1) / 2
_CONTEXTS_PER_BATCH = 1 << 16
_CELLS_PER_PART = 1 << 16
_LABELS_SCHEMA = "block long, owner long, labels binary, unsettled long"
_CONTEXTS_SCHEMA = (
    "block long, tally binary, classes binary, unsettled long, transitions array<long>"
)
_PARTS_SCHEMA = "part long, tally binary"
_VOCABULARY_SCHEMA = "word binary, ending int, count long, class int, block long"


def count_label_bigrams(
    graph: WordGraph, labeller: _Labeller, n_labels: int
) -> np.ndarray:
    """Return the matrix of label bigram counts, using ``labeller`` to map words to labels."""
    count_pairs = partial(_count_label_pairs, n_labels)
    partial_counts = map_cogroups(
        graph.links,
        _assign_labels(graph, labeller),
        "block",
        count_pairs,
        _PARTS_SCHEMA,
    )
    bigram_counts = np.zeros(n_labels**2, _counter_dtype(graph.n_tokens))
    for row in store(
        map_groups(partial_counts, "part", _merge_partial_counts, _PARTS_SCHEMA)
    ).collect():
        cells, counts = packed.unpack_tally(row.tally)
        bigram_counts[row.part * _CELLS_PER_PART + cells] = counts
    return bigram_counts.reshape(n_labels, n_labels)


def cluster_words(
    graph: WordGraph, initial_labeller: _Labeller, n_classes: int, max_sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster words into classes and return the vocabulary and the class transition matrix.

    The vocabulary has the columns ``word``, ``ending``, ``count``, ``class`` and ``block``.

    ``initial_labeller`` assigns the starting classes. Each sweep finds every word's best class from
    its neighbours and moves the words scheduled for an update. Iteration stops early once no word
    has a better class. Simultaneous moves can conflict, so a sweep that does not improve the
    likelihood is rolled back and retried with half the update fraction.

    The classes do not depend on the number of blocks, on which words are hubs, or on how the texts
    are partitioned.
    """
    processor = _BlockProcessor(n_classes, graph.block_size)
    readers = graph.lexicon.drop("words", "counts")
    contexts, transitions, _ = _count_contexts(
        graph, _assign_labels(graph, initial_labeller), processor
    )
    iterations, sweeps, halvings = count(), 0, 0
    while sweeps < max_sweeps:
        move = partial(processor.move_words, transitions, next(iterations), halvings)
        new_classes = map_cogroups(readers, contexts, "block", move, _LABELS_SCHEMA)
        new_contexts, new_transitions, n_unconverged = _count_contexts(
            graph, new_classes, processor
        )
        if log_likelihood(new_transitions) > log_likelihood(transitions):
            contexts = new_contexts
            transitions = new_transitions
            sweeps = sweeps + 1
            halvings = max(halvings - 1, 0)
        elif 2**halvings < n_unconverged:
            halvings += 1
        elif n_unconverged:
            sweeps += 1
        else:
            break
    words = graph.lexicon.filter("reader is null").select("block", "words", "counts")
    classes = contexts.filter("classes is not null").select("block", "classes")
    return (
        store(
            map_cogroups(
                words, classes, "block", _build_vocabulary_rows, _VOCABULARY_SCHEMA
            )
        ),
        transitions,
    )


def _assign_labels(graph: WordGraph, labeller: _Labeller) -> DataFrame:
    block_size = graph.block_size

    def label_block(block: int, batches: _Batches) -> Iterator[Columns]:
        rows = list(iter_rows(batches))
        words = packed.unpack_words(_get_single_value(rows, "words"))
        yield _build_label_messages(block, block_size, rows, labeller(words), 0)

    return map_groups(
        graph.lexicon.drop("counts", "hashes"), "block", label_block, _LABELS_SCHEMA
    )


def _count_contexts(
    graph: WordGraph, classes: DataFrame, processor: _BlockProcessor
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the context counts, transition matrix and unconverged word count for ``classes``."""
    contexts = store(
        map_cogroups(
            graph.links, classes, "block", processor.count_contexts, _CONTEXTS_SCHEMA
        )
    )
    cells = contexts.select(posexplode(array_append("transitions", col("unsettled"))))
    sums = np.zeros(processor.n_classes**2 + 1)
    for cell, total in cells.groupBy("pos").sum("col").coalesce(1).collect():
        sums[cell] = total
    transitions = sums[:-1].reshape(processor.n_classes, -1)
    return contexts.drop("unsettled", "transitions"), transitions, int(sums[-1])


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block clustering steps that run inside Spark tasks."""

    n_classes: int
    block_size: int

    @property
    def width(self) -> int:
        """Length of a word's context vector, as expected by ``find_best_classes``."""
        return 2 * self.n_classes + 1

    def count_contexts(self, links: pa.Table, told: pa.Table) -> Columns:
        """Return a block's partial context counts, then its classes and transition counts.

        ``told`` holds the label messages sent to this block.
        """
        classes, rows = _read_labels(told), []
        by_class = np.zeros(self.n_classes * self.width, np.int64)
        for row in links.to_pylist():
            ids = unpack(row["ids"])
            degrees = unpack(row["degrees"])
            counts = unpack(row["times"])
            source_classes = classes.take(unpack(row["selves"])).astype(np.int64)
            offsets = (
                np.arange(len(ids))[:, None] * self.width
                + np.arange(SIDES) * self.n_classes
            )
            # Self-loops use a single cell, regardless of class.
            offsets[:, LOOP] -= source_classes
            cells = np.repeat(offsets, degrees) + classes.take(
                unpack(row["neighbours"])
            )
            contexts = np.zeros(len(ids) * self.width, np.int64)
            np.add.at(contexts, cells, counts)

            nonzero = np.flatnonzero(contexts > 0)
            word_indices = nonzero // self.width
            counts = contexts.take(nonzero)
            cells = nonzero - word_indices * self.width
            np.add.at(
                by_class, source_classes.take(word_indices) * self.width + cells, counts
            )
            keys = (ids % self.block_size * self.width).take(word_indices) + cells
            for owner, span in packed.runs(ids // self.block_size):
                key_span = slice(
                    *np.searchsorted(word_indices, [span.start, span.stop])
                )
                rows.append(
                    {
                        "block": owner,
                        "tally": packed.pack_sparse_counts(
                            keys[key_span], counts[key_span]
                        ),
                    }
                )
        by_class = by_class.reshape(self.n_classes, -1)
        transitions = by_class[:, : self.n_classes] + np.diag(by_class[:, -1])
        (block_row,) = (row for row in told.to_pylist() if row["owner"] == row["block"])
        block_row |= {
            "classes": block_row["labels"],
            "transitions": transitions.ravel(),
        }
        return packed.records(_CONTEXTS_SCHEMA, [*rows, block_row])

    def move_words(
        self,
        transitions: np.ndarray,
        iteration: int,
        halvings: int,
        lexicon: pa.Table,
        context_counts: pa.Table,
    ) -> Columns:
        """Move a block's scheduled words to their best classes and return the label messages."""
        readers = lexicon.to_pylist()
        rows = context_counts.to_pylist()
        hashes = np.frombuffer(_get_single_value(readers, "hashes"), np.uint64)
        classes = unpack(_get_single_value(rows, "classes"))[: len(hashes)]
        n_unconverged = 0
        update_fraction = _UPDATE_FRACTION / 2**halvings
        heavy_threshold = max(
            _HEAVY_COUNT, _HEAVY_SHARE * transitions.sum() / 4**halvings
        )
        for span, contexts in self._contexts(
            rows, len(hashes), _counter_dtype(transitions.sum())
        ):
            current = classes[span]
            damping = np.minimum(
                1, heavy_threshold / contexts[:, self.n_classes :].sum(axis=1)
            )
            scheduled = (
                hashes[span] / 2.0**64 + iteration * _SCHEDULE_STEP
            ) % 1 < update_fraction * np.sqrt(damping)
            best = np.where(
                scheduled,
                find_best_classes(transitions, contexts, current * scheduled),
                current,
            )
            # Score unscheduled words only to check whether more than 2**halvings are unconverged.
            if n_unconverged + np.count_nonzero(best != current) <= 2**halvings:
                best = np.where(
                    scheduled,
                    best,
                    find_best_classes(transitions, contexts, current * ~scheduled),
                )
            n_unconverged += np.count_nonzero(best != current)
            classes[span] = np.where(scheduled, best, current)
        return _build_label_messages(
            rows[0]["block"], self.block_size, readers, classes, n_unconverged
        )

    def _contexts(
        self, rows: list[dict], n_words: int, dtype: type
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bounded-size slices of a block's words with their merged context vectors."""
        partial_counts = [
            packed.unpack_tally(row["tally"]) for row in rows if row["tally"]
        ]
        for start in range(0, n_words, _CONTEXTS_PER_BATCH):
            stop = min(start + _CONTEXTS_PER_BATCH, n_words)
            contexts = np.zeros((stop - start) * self.width, dtype)
            for keys, counts in partial_counts:
                span = slice(
                    *np.searchsorted(keys, [start * self.width, stop * self.width])
                )
                np.add.at(
                    contexts,
                    keys[span] - start * self.width,
                    counts[span].astype(dtype),
                )
            yield slice(start, stop), contexts.reshape(-1, self.width)


def _count_label_pairs(n_labels: int, links: pa.Table, told: pa.Table) -> Columns:
    """Count a block's label bigrams and split the flattened matrix into packed parts."""
    labels = _read_labels(told)
    bigram_counts = np.zeros(n_labels**2, np.int64)
    for row in links.to_pylist():
        degrees = unpack(row["degrees"]).reshape(-1, SIDES)
        offsets = labels.take(unpack(row["selves"])).astype(np.int64) * n_labels
        cells = np.repeat(offsets, degrees.sum(axis=1)) + labels.take(
            unpack(row["neighbours"])
        )
        is_forward = np.repeat(
            np.arange(degrees.size) % SIDES != BEFORE, degrees.ravel()
        )
        np.add.at(bigram_counts, cells[is_forward], unpack(row["times"])[is_forward])
    parts = np.split(
        bigram_counts, range(_CELLS_PER_PART, len(bigram_counts), _CELLS_PER_PART)
    )
    return np.arange(len(parts)), [_pack_nonzero_counts(part) for part in parts]


def _merge_partial_counts(part: int, batches: _Batches) -> Iterator[Columns]:
    counts = np.zeros(_CELLS_PER_PART, np.int64)
    for row in iter_rows(batches):
        np.add.at(counts, *packed.unpack_tally(row["tally"]))
    yield [part], [_pack_nonzero_counts(counts)]


def _build_vocabulary_rows(lexicon: pa.Table, classes: pa.Table) -> Columns:
    """Unpack a block into one ``_VOCABULARY_SCHEMA`` row per word."""
    (row,) = lexicon.to_pylist()
    words = packed.unpack_words(row["words"])
    word_classes = unpack(classes["classes"][0].as_py())[: len(words)]
    return (
        words,
        hash_suffixes(words),
        unpack(row["counts"]),
        word_classes,
        np.full(len(words), row["block"]),
    )


def _build_label_messages(
    block: int,
    block_size: int,
    lexicon: list[dict],
    labels: np.ndarray,
    n_unconverged: int,
) -> Columns:
    """Build one ``_LABELS_SCHEMA`` row per reader of a block, with the labels that reader needs."""
    labels = np.pad(labels, (0, block_size - len(labels)))
    readers = [row for row in lexicon if row["reader"] is not None]
    return (
        [row["reader"] for row in readers],
        [block] * len(readers),
        [pack(labels.take(np.cumsum(unpack(row["places"])))) for row in readers],
        [n_unconverged] * len(readers),
    )


def _read_labels(told: pa.Table) -> np.ndarray:
    labels = np.concatenate(
        [unpack(part) for part in told.sort_by("owner")["labels"].to_pylist()]
    )
    return labels.astype(np.min_scalar_type(labels.max()))


def _pack_nonzero_counts(counts: np.ndarray) -> bytes:
    nonzero = np.flatnonzero(counts > 0)
    return packed.pack_sparse_counts(nonzero, counts[nonzero])


def _get_single_value(rows: list[dict], column: str) -> bytes:
    (value,) = (row[column] for row in rows if row[column] is not None)
    return value


def _counter_dtype(total: float) -> type:
    return np.int32 if total < 2**31 else np.int64
