r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

Equivalent to the following regex, but vectorized over a whole chunk using per-byte masks::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts

_WHITESPACE = 0
_CHAR_CLASS_SAMPLES = {1: "a", 2: "1", 3: "!"}
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"


def find_word_boundaries(texts: Texts, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the word boundary offsets in ``texts.data``. Each special token is a separate word."""
    data = texts.data
    special_starts, special_ends = _find_special_tokens(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.bounds] = is_hard_boundary[special_starts] = (
        is_hard_boundary[special_ends]
    ) = True

    char_classes = texts.byte_kinds(_classify_char)
    is_whitespace = char_classes == _WHITESPACE
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != 0x20)
    # Split off the last whitespace character before a word. A space becomes that word's prefix.
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    is_boundary[:-2] |= precedes_word & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(precedes_word & (data[:-1] >= 0x80))
    is_boundary[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
        True
    )

    _split_contractions(data, is_hard_boundary, is_boundary)
    is_boundary[
        arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


@cache
def _classify_char(character: str) -> int:
    """Classify as letter, number, other or whitespace, using the ``tokenizers`` Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, sample in _CHAR_CLASS_SAMPLES.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, _WHITESPACE)


def _find_special_tokens(texts: Texts, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the start and end offsets of all special token matches."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(texts.bounds.tolist()) if special_tokens else ()
    match_spans = [
        match.span()
        for span in text_spans
        for match in pattern.finditer(texts.data.data, *span)
    ]
    return np.array(match_spans, np.int64).reshape(-1, 2).T


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
