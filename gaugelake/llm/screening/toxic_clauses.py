"""Find the clauses of a text that match the toxicity grammar."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Spans, Texts
from gaugelake.llm.screening.toxicity_grammar import LEXICON, Tag, grammar

# A learned term is either a full word followed by WHOLE_WORD or a prefix followed by STEM.
WHOLE_WORD, STEM = ".", "*"
STEM_LENGTHS = range(3, 9)
_LETTER, _STOP = 1, 2
_TRIGGER_TAGS = Tag.INSULT, Tag.SUSPECT, Tag.VIOLENCE
# A learned term may have a benign use and appear in a long text by chance. Its clause gets the
# "isolated" feature once at this many words per matched clause, and once more for each doubling.
_USUAL_SPACING = 64


def tokenize_clauses(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the lowercase alphabetic tokens and the byte offsets of the clause delimiters."""
    lowercased = texts.lower()
    char_classes = lowercased.byte_kinds(_classify_character)
    return lowercased.runs(char_classes == _LETTER), np.flatnonzero(
        char_classes == _STOP
    )


class ClauseMatcher:
    """Tags words using the lexicon and learned ``terms``. The first matching term takes precedence."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = list(terms)
        self._lexicon = pa.array(list(LEXICON), pa.large_binary())
        self._lexicon_tags = np.array([*LEXICON.values(), Tag.OTHER], np.uint8)
        ranks_by_length: dict[int | None, dict[str, int]] = {}
        for rank, term in enumerate(terms):
            length = len(term) - 1 if term.endswith(STEM) else None
            ranks_by_length.setdefault(length, {})[term[:-1]] = rank
        self._by_length = [
            (
                length,
                pa.array([*ranks], pa.large_string()),
                np.array([*ranks.values(), len(terms)]),
            )
            for length, ranks in ranks_by_length.items()
        ]

    def match(self, texts: Texts) -> Iterator[tuple[int, range, list[str]]]:
        """Yield each matched clause's text index, word range within that text, and features."""
        words, delimiter_offsets = tokenize_clauses(texts)
        vocabulary, word_ids = arrays.numbered(words.to_arrow())
        tags, ranks = self._tag(vocabulary)
        trigger_positions = np.flatnonzero(np.isin(tags, _TRIGGER_TAGS)[word_ids])
        clause_bounds = np.union1d(
            words.bounds, np.searchsorted(words.starts, delimiter_offsets)
        )
        clause_indices = np.unique(
            np.searchsorted(clause_bounds, trigger_positions, "right") - 1
        )
        starts = clause_bounds[clause_indices]
        ends = clause_bounds[clause_indices + 1]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        words_per_match = np.diff(words.bounds) // np.maximum(
            np.bincount(text_indices, minlength=len(texts)), 1
        )
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            clause_word_ids = word_ids[start:end]
            text_start = int(words.bounds[text_index])
            term_ranks = ranks[
                clause_word_ids[tags[clause_word_ids] == Tag.SUSPECT]
            ].tolist()
            features = grammar().weigh(tags[clause_word_ids].tolist()) + [
                self._terms[rank] for rank in term_ranks
            ]
            if term_ranks:
                features += ["isolated"] * int(
                    words_per_match[text_index] // _USUAL_SPACING
                ).bit_length()
            if features:
                yield text_index, range(start - text_start, end - text_start), [
                    "clause",
                    *sorted(features),
                ]

    def _tag(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's tag and the rank of its first matching term."""
        tags = self._lexicon_tags[
            pc.index_in(words, self._lexicon).fill_null(-1).to_numpy()
        ]
        word_strings = words.view(pa.large_string())
        unmatched_rank = len(self._terms)
        ranks = np.full(len(words), unmatched_rank)
        for length, terms, term_ranks in self._by_length:
            lookup_keys = (
                word_strings
                if length is None
                else pc.utf8_slice_codeunits(word_strings, 0, length)
            )
            term_indices = pc.index_in(lookup_keys, terms).fill_null(-1).to_numpy()
            ranks = np.minimum(ranks, term_ranks[term_indices])
        return (
            np.where(
                (tags == Tag.OTHER) & (ranks < unmatched_rank),
                np.uint8(Tag.SUSPECT),
                tags,
            ),
            ranks,
        )


def _classify_character(character: str) -> int:
    return (
        _LETTER if character.isalpha() else _STOP if character in ".!?;\n。！？" else 0
    )
