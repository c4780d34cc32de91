"""Sequential and batched exchange clustering (Kneser and Ney, 1993) on bigram counts."""

from __future__ import annotations

import numpy as np

from gaugelake.llm.common import arrays

_WORDS_PER_BATCH = 1024
# Log-likelihood gains below this threshold may be floating-point error.
_MIN_GAIN = 1e-4


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign each unit a class by greedily maximizing the likelihood of a class bigram model.

    Unit 0 is the text boundary and the only member of class 0. Each sweep moves every other unit to
    the class with the largest likelihood gain, until convergence or ``max_sweeps``.
    """
    totals = bigrams.sum(axis=0)
    frequency_order = 1 + np.argsort(-totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[frequency_order] = 1 + np.arange(len(frequency_order)) % (n_classes - 1)
    transitions = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for unit in frequency_order[totals[frequency_order] > 0]:
            source = classes[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(classes, bigrams[unit], n_classes)
            incoming = np.bincount(classes, bigrams[:, unit], n_classes)
            outgoing[source] -= self_loops
            incoming[source] -= self_loops
            _add_to_class(transitions, source, -outgoing, -incoming, -self_loops)
            gains = _insertion_gains(transitions, outgoing, incoming, self_loops)
            best_class = 1 + np.argmax(gains[1:])
            classes[unit] = best_class if gains[best_class] > gains[source] else source
            _add_to_class(transitions, classes[unit], outgoing, incoming, self_loops)
        if (classes == prev_classes).all():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into a matrix of class transition counts."""
    transitions = np.zeros((n_classes, n_classes))
    for class_id, counts in zip(classes, bigrams):
        transitions[class_id] += np.bincount(classes, counts, n_classes)
    return transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the log likelihood from class bigram counts."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def find_best_classes(
    transitions: np.ndarray, contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each word, holding other words fixed.

    Each row of ``contexts`` holds a word's outgoing counts by class, then its incoming counts by
    class (both excluding self-loops), then its self-loop count. No word leaves or enters class 0.
    """
    best_classes = classes.copy()
    density_order = np.argsort(
        -np.count_nonzero(contexts[:, :-1], axis=1), kind="stable"
    )
    movable = density_order[classes[density_order] > 0]
    for offset in range(0, len(movable), _WORDS_PER_BATCH):
        words = movable[offset : offset + _WORDS_PER_BATCH]
        counts = contexts[words].astype(np.int64)
        source = classes[words].astype(np.int64)
        gains = _move_gains(transitions, counts, source)[:, 1:]
        has_gain = gains.max(axis=1) > _MIN_GAIN
        best_classes[words[has_gain]] = 1 + gains[has_gain].argmax(axis=1)
    return best_classes


def _move_gains(
    transitions: np.ndarray, contexts: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gain of moving each word from its ``source`` class to each class.

    ``contexts`` must be sorted by number of nonzero class counts, in descending order.
    """
    n_classes = len(transitions)
    row_idx = np.arange(len(source))
    outgoing = contexts[:, :n_classes]
    incoming = contexts[:, n_classes:-1]
    self_loops = contexts[:, -1]
    is_nonzero = contexts[:, :-1] > 0
    has_out = is_nonzero[:, :n_classes]
    has_in = is_nonzero[:, n_classes:]
    row_nnz = np.count_nonzero(is_nonzero, axis=1)
    words = np.repeat(row_idx, row_nnz)
    bounds = arrays.lengths_to_offsets(row_nnz)
    flat_idx = np.flatnonzero(is_nonzero)
    col_idx = flat_idx - words * 2 * n_classes
    counts = contexts.take(flat_idx + words)
    stacked = np.vstack([transitions.T, transitions])
    class_totals = transitions.sum(axis=1)
    diagonal = transitions.diagonal()

    # Many words share the same few small counts, so compute each distinct delta only once.
    word_totals = outgoing.sum(axis=1) + self_loops
    distinct, inverse = np.unique(word_totals, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, distinct[:, None]))[inverse]
    distinct, inverse = arrays.numbered(counts * len(stacked) + col_idx)
    added, stacked_idx = np.divmod(distinct.to_numpy(), len(stacked))
    deltas = (
        _x_log_x(stacked[stacked_idx] + added[:, None]) - _x_log_x(stacked)[stacked_idx]
    )
    for offset in range(row_nnz[0]):
        n_active = np.count_nonzero(row_nnz > offset)
        gains[:n_active] += deltas.take(inverse[bounds[:n_active] + offset], axis=0)

    # Correct for overlapping updates where the source and target classes' rows and columns cross.
    word, target = _nonzero_indices(has_out & has_in | (self_loops > 0)[:, None])
    target_out = outgoing[word, target]
    target_in = incoming[word, target]
    target_diag = diagonal[target]
    separate_deltas = _x_log_x_delta(target_diag, target_out) + _x_log_x_delta(
        target_diag, target_in
    )
    gains[word, target] += (
        _x_log_x_delta(target_diag, target_out + target_in + self_loops[word])
        - separate_deltas
    )
    source_out = outgoing[row_idx, source]
    source_in = incoming[row_idx, source]
    directions = (transitions, outgoing, has_out, source_in), (
        transitions.T,
        incoming,
        has_in,
        source_out,
    )
    for matrix, decrements, has_decrement, increments in directions:
        word, target = _nonzero_indices(has_decrement & (increments > 0)[:, None])
        cell = matrix[source[word], target]
        added = increments[word]
        gains[word, target] += _x_log_x_delta(
            cell - decrements[word, target], added
        ) - _x_log_x_delta(cell, added)

    removed = np.where(col_idx % n_classes == source[words], 0, counts)
    removal_delta = arrays.segment_sums(
        _x_log_x_delta(stacked[col_idx, source[words]], -removed), bounds
    )
    removal_delta += _x_log_x_delta(
        diagonal[source], -source_out - source_in - self_loops
    )
    gains += (removal_delta - 2 * _x_log_x_delta(class_totals[source], -word_totals))[
        :, None
    ]
    gains[row_idx, source] = 0
    return gains


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of a sparse mask, faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _add_to_class(
    transitions: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: int,
) -> None:
    transitions[target] += outgoing
    transitions[:, target] += incoming
    transitions[target, target] += self_loops


def _insertion_gains(
    transitions: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_loops: int
) -> np.ndarray:
    """Compute the log-likelihood gain of adding a unit with these context counts to each class."""
    baseline = _x_log_x(transitions)
    row_gains = _x_log_x(transitions + outgoing) - baseline
    col_gains = _x_log_x(transitions + incoming[:, None]) - baseline
    diag_gains = (
        _x_log_x(transitions.diagonal() + outgoing + incoming + self_loops)
        - baseline.diagonal()
    )
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
        + diag_gains
    )
    class_totals = transitions.sum(axis=1) + incoming
    return gains - 2 * (
        _x_log_x(class_totals + outgoing.sum() + self_loops) - _x_log_x(class_totals)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
