"""BPE encoding in a single depth-first traversal of a trie of distinct words.

Removing the last token of an encoding gives the encoding of the remaining prefix. Each prefix
therefore only needs to store its last token: the unique token that ends there and can follow the
last token of the preceding prefix. The traversal passes this state from parent to child, so a
shared prefix is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.tokens.splitting import find_word_boundaries
from gaugelake.llm.tokens.vocabulary import Vocabulary

ID_TYPE = np.dtype("<i4")
# Encoder caches are cleared when they outgrow these limits, which affects only performance.
_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY, _BYTES_PER_LETTER = 110, 3
_REMEMBERED_PAIRS = 1 << 19
_START_OF_WORD = -1


class WordTrie:
    """A path-compressed trie, stored in depth-first order.

    Each word adds one branch. ``forks`` holds its common prefix length with the previous word.
    """

    def __init__(self, words: Iterable[bytes]) -> None:
        self.words = sorted(words)
        word_bytes = Texts.of(pa.array(self.words, pa.large_binary()))
        self.forks = np.zeros(len(self.words), np.int64)
        active = np.arange(1, len(self.words))
        while len(active):
            positions = word_bytes.bounds[active] + self.forks[active]
            prev_positions = word_bytes.bounds[active - 1] + self.forks[active]
            in_bounds = prev_positions < word_bytes.bounds[active]
            active = active[in_bounds][
                word_bytes.data[positions[in_bounds]]
                == word_bytes.data[prev_positions[in_bounds]]
            ]
            self.forks[active] += 1

    def branches(self) -> Iterator[tuple[bytes, int]]:
        """Return (word, common prefix length) pairs. No earlier word shares the deeper nodes."""
        return zip(self.words, self.forks.tolist())


class Encoder:
    """Encodes chunks of texts. When broadcast, each worker's copy caches the words it encodes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        token_ids = np.arange(len(vocabulary.tokens), dtype=ID_TYPE)
        self._packed = [token_id.tobytes() for token_id in token_ids]
        self._sizes = list(map(len, vocabulary.tokens))
        self._may_follow = _TokenPairValidator(vocabulary)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. ``texts`` must be valid UTF-8."""
        if self._remembered > _REMEMBERED_BYTES:
            self._forget()
        word_offsets = find_word_boundaries(texts, self.vocabulary.special)
        distinct_words, word_indices = arrays.numbered(
            Texts(texts.data, word_offsets).to_arrow()
        )
        words = arrays.to_python_list(distinct_words)
        word_cache = self._known
        encodings = list(map(word_cache.get, words))
        cache_misses = {words[i]: i for i, ids in enumerate(encodings) if ids is None}
        for word, ids in self._walk(WordTrie(cache_misses)):
            word_cache[word] = encodings[cache_misses[word]] = ids
        self._remembered += _BYTES_PER_ENTRY * len(
            cache_misses
        ) + _BYTES_PER_LETTER * sum(map(len, cache_misses))
        encoded = Texts.of(pa.array(encodings, pa.large_binary()).take(word_indices))
        offsets = (
            encoded.bounds[np.searchsorted(word_offsets, texts.bounds)]
            // ID_TYPE.itemsize
        )
        return encoded.data.view(ID_TYPE), offsets

    def _walk(self, trie: WordTrie) -> Iterator[tuple[bytes, bytes]]:
        """Yield each word with its packed ids. ``last_tokens`` holds the current path's states.

        Exactly one token is valid at each node, so candidates can be tried in any order. The token
        cached for the same previous token and byte is tried first.
        """
        is_valid_pair = self._may_follow
        transition_cache = self._guesses
        packed_ids = self._packed
        token_lengths = self._sizes
        vocab_size = len(packed_ids)
        last_tokens = [_START_OF_WORD] * (max(map(len, trie.words), default=0) + 1)
        for word, prefix_length in trie.branches():
            token = last_tokens[prefix_length]
            for depth, byte in enumerate(word[prefix_length:], prefix_length + 1):
                cache_key = token << 8 | byte
                token = transition_cache.get(cache_key)
                if token is None or (
                    1 < token_lengths[token] < depth
                    and not is_valid_pair[
                        last_tokens[depth - token_lengths[token]] * vocab_size + token
                    ]
                ):
                    token = self._search(word, depth, last_tokens)
                    # A longer token would depend on bytes that the cache key does not cover.
                    if (
                        depth == 1
                        or token_lengths[token]
                        <= token_lengths[last_tokens[depth - 1]] + 1
                    ):
                        transition_cache[cache_key] = token
                last_tokens[depth] = token
            reversed_ids = []
            while depth:
                reversed_ids.append(packed_ids[last_tokens[depth]])
                depth -= token_lengths[last_tokens[depth]]
            yield word, b"".join(reversed_ids[::-1])

    def _search(self, word: bytes, depth: int, last_tokens: list[int]) -> int:
        """Find the token that ends at ``depth`` and forms a valid pair with the preceding token."""
        get_token_id = self.vocabulary.ids.get
        vocab_size = len(self._packed)
        for start in range(depth - 1, -1, -1):
            token = get_token_id(word[start:depth])
            if token is not None and (
                not start or self._may_follow[last_tokens[start] * vocab_size + token]
            ):
                return token
        raise ValueError(f"the vocabulary cannot spell {word[:depth]!r}")

    def _forget(self) -> None:
        special_tokens = self.vocabulary.special
        self._known = {
            token: self._packed[token_id] for token, token_id in special_tokens.items()
        }
        self._guesses: dict[int, int] = {}
        self._remembered = 0


class _TokenPairValidator(dict):
    """Caches whether one token can follow another, keyed by ``left * len(tokens) + right``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _REMEMBERED_PAIRS:
            self.clear()
        left, right = divmod(pair_key, len(self._vocabulary.tokens))
        self[pair_key] = is_valid = self._vocabulary.stay_apart(left, right)
        return is_valid
