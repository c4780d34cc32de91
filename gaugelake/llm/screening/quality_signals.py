"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column

from gaugelake.llm.common import arrays
from gaugelake.llm.common.tasks import Columns, apply_text_udf
from gaugelake.llm.common.texts import Spans, Texts

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "capital letters",
    "n_exclamations": "exclamation and question marks",
    "n_stutters": "words that equal the word before",
}
_SYMBOL, _CAPITAL, _EXCLAMATION = 1, 2, 3
_WINDOW_WORDS = 8


def compute_signals(text: Column) -> Column:
    """Compute all ``SIGNALS`` as a struct column. The text must be valid UTF-8."""
    return apply_text_udf(
        text, _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_batch_signals(texts: Texts) -> Columns:
    words = texts.words()
    char_classes = texts.byte_kinds(_classify_character)
    is_char_start = texts.character_starts()
    # Word ids are scoped to each text, so repeats are never detected across text boundaries.
    word_ids = _encode_spans_per_text(words)
    n_lines, n_dup_lines = _line_counts(texts, words)
    return (
        np.diff(words.bounds),
        texts.count(texts.visible() & is_char_start),
        texts.count(char_classes == _SYMBOL),
        n_dup_lines,
        arrays.segment_sums(_repeated_window_mask(word_ids), words.bounds, np.int64),
        n_lines,
        texts.count((char_classes == _CAPITAL) & is_char_start),
        texts.count(char_classes == _EXCLAMATION),
        arrays.segment_sums(~arrays.run_start_mask(word_ids), words.bounds, np.int64),
    )


def _classify_character(character: str) -> int:
    if character in "#*$%&|<>":
        return _SYMBOL
    if character in "!?":
        return _EXCLAMATION
    return _CAPITAL if character.isupper() else 0


def _encode_spans_per_text(spans: Spans) -> np.ndarray:
    return arrays.owners(spans.bounds) << 32 | arrays.numbered(spans.to_arrow())[1]


def _line_counts(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    lines = Spans(texts, lines.starts[has_words], lines.ends[has_words])
    n_distinct = np.bincount(
        np.unique(_encode_spans_per_text(lines)) >> 32, minlength=len(texts)
    )
    return np.diff(lines.bounds), np.diff(lines.bounds) - n_distinct


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window (n-gram) that occurs more than once.

    The exact comparison only runs on texts in which two windows have the same hash.
    """
    hashes = word_ids.view(np.uint64)
    window_size = 1
    text_indices = word_ids >> 32
    while window_size < _WINDOW_WORDS:
        hashes = arrays.scrambled(hashes[:-window_size]) + hashes[window_size:]
        window_size *= 2
    keys = np.sort(
        text_indices[: len(hashes)] << 32
        | (arrays.scrambled(hashes) >> 32).view(np.int64)
    )
    is_candidate = np.isin(text_indices, keys[~arrays.run_start_mask(keys)] >> 32)
    mask = np.zeros(len(word_ids), bool)
    mask[is_candidate] = _exact_repeated_window_mask(word_ids[is_candidate])
    return mask


def _exact_repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Compute the exact mask, assigning window ids by prefix doubling to avoid hash collisions."""
    window_ids = arrays.numbered(word_ids)[1]
    window_size = 1
    while window_size < _WINDOW_WORDS:
        window_ids = arrays.numbered(
            window_ids[:-window_size].astype(np.int64) << 32 | window_ids[window_size:]
        )[1]
        window_size *= 2
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    mask = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
