"""Split texts with content-defined chunking so that identical windows share a partition key.

A window is any ``width`` consecutive bytes of a text. Its anchor is its minimizer: the k-gram with
the smallest hash. Identical windows have identical anchors, and adjacent windows usually share
one. A phrase is the run of windows that share the same occurrence of an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts

MIN_WIDTH = 8
# Windows hashed per block, sized so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _BLOCK_SIZE - 1)


class Phrases(NamedTuple):
    """Parallel phrase arrays. Windows start in ``[starts, ends)``; ``leads`` is the anchor offset."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


def parse_phrases(texts: Texts, width: int) -> Phrases:
    """Split ``texts`` into phrases, with positions given as byte offsets into ``texts.data``."""
    lengths = np.diff(texts.bounds)
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    n_windows = max(len(texts.data) - width + 1, 0)
    blocks = [np.empty((3, 0), np.int64)]
    prev_position = -1
    for offset in range(0, n_windows, _BLOCK_SIZE):
        hashes, positions = _find_minimizers(
            texts.data[offset : offset + _BLOCK_SIZE + width - 1], width
        )
        selected = np.where(
            is_window_start[offset : offset + len(positions)], positions + offset, -1
        )
        changes = np.flatnonzero(np.diff(selected, prepend=prev_position))
        blocks.append(
            np.stack([hashes[positions[changes]], changes + offset, selected[changes]])
        )
        prev_position = selected[-1]
    anchors, starts, positions = np.concatenate(blocks, axis=1)
    ends = np.append(starts, n_windows)[1:]
    anchors, starts, ends, positions = (
        arr[positions >= 0] for arr in (anchors, starts, ends, positions)
    )
    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    return Phrases(anchors, text_indices, starts, ends, positions - starts)


def _find_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes and the position of each window's leftmost minimum hash."""
    gram_length = MIN_WIDTH
    hashes = arrays.scrambled(
        np.ndarray(len(data) - gram_length + 1, "<u8", data, strides=1).copy()
    )
    # Longer anchors are less likely to match by chance, but produce more phrases.
    while 2 * gram_length <= width // 3:
        hashes = arrays.scrambled(hashes[:-gram_length]) + hashes[gram_length:]
        gram_length *= 2
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    grams_per_window = width - gram_length + 1
    while step := min(span, grams_per_window - span):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return hashes.view(np.int64), (min_keys & _POSITION_MASK).view(np.int64)
