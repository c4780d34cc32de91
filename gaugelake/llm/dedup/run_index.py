"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run ends.

Implements the r-index of Gagie, Navarro and Prezza (2020) for the texts of one shard. Once built,
it uses a few machine words per run and needs neither the texts nor their suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS
# A symbol is a byte value plus one. Zero is the end-of-text sentinel and never matches.
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 4


class RunLengthIndex:
    """An r-index over texts. Positions refer to their concatenation, with a sentinel after each."""

    def __init__(self, texts: Texts) -> None:
        self.bounds = texts.bounds + np.arange(len(texts) + 1)
        if self.bounds[-1] > MAX_SYMBOLS:
            raise ValueError(f"one index holds at most {MAX_SYMBOLS} letters")
        symbols = np.insert(texts.data.astype("<u2") + 1, texts.bounds[1:], 0)
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        is_run_start = arrays.run_start_mask(bwt)
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(symbols))
        self._run_heads = _RankBitVector(is_run_start)
        self.run_count = len(run_starts)

        # LF mapping orders the runs by symbol. Each run then directly follows the last row of the
        # previous run in that order, so that row's sample is its closest match.
        lf_order = np.argsort(bwt[run_starts], kind="stable")
        start_samples = suffix_array[run_starts[lf_order]] - 1
        end_samples = np.roll(
            suffix_array[(run_starts + run_lengths - 1)[lf_order]] - 1, 1
        )
        # Sentinels sort by position instead, so the last one directly precedes all other symbols.
        end_samples[symbols[end_samples] == 0] = len(symbols) - 1
        self._shift, self._source, self._overlap = np.empty(
            (3, self.run_count), np.int32
        )
        self._shift[lf_order] = (
            arrays.lengths_to_offsets(run_lengths[lf_order])[:-1] - run_starts[lf_order]
        )
        self._source[lf_order] = end_samples
        self._overlap[lf_order] = _common_prefix_lengths(
            symbols, start_samples, end_samples
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute matching statistics by scanning all texts right to left in lockstep.

        Yields positions along with the source and length of each one's longest match among
        lexicographically smaller suffixes. Within a run, the match extends by one symbol. At the
        start of a run, it resets to the stored sample.
        """
        text_lengths = np.diff(self.bounds) - 1
        rows = np.argsort(text_lengths)
        steps = np.arange(text_lengths.max(initial=0))
        finished_counts = np.searchsorted(text_lengths[rows], steps, "right")
        positions = self.bounds[rows + 1] - 1
        sources = self.bounds[rows] - 1
        lengths = np.zeros(len(rows), np.int32)
        for n_finished in np.diff(finished_counts, prepend=0):
            rows = rows[n_finished:]
            positions = positions[n_finished:] - 1
            runs, is_run_start = self._run_heads.locate(rows)
            sources = np.where(
                is_run_start, self._source[runs], sources[n_finished:] - 1
            )
            lengths = np.where(
                is_run_start, self._overlap[runs], lengths[n_finished:] + 1
            )
            rows = rows + self._shift[runs]
            yield positions, sources, lengths

    def repeats(self, min_length: int) -> np.ndarray:
        """Return a mask of positions whose next ``min_length`` bytes also occur earlier."""
        parents = np.arange(self.bounds[-1])
        for positions, sources, lengths in self.matching_statistics():
            is_long_match = lengths >= min_length
            parents[positions[is_long_match]] = sources[is_long_match]
        # Long matches link all occurrences of a substring into a chain, in suffix order.
        earliest = np.arange(len(parents))
        linked = np.flatnonzero(parents != earliest)
        while (parents[linked] != (grandparents := parents[parents[linked]])).any():
            parents[linked] = grandparents
        np.minimum.at(earliest, parents[linked], linked)
        return earliest[parents] < np.arange(len(parents))


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
        self._before = arrays.lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's inclusive rank minus one, and whether its bit is set."""
        word_idx = positions >> 6
        prefix_bits = self._words[word_idx] << (63 - (positions & 63)).astype(np.uint64)
        return (
            self._before[word_idx] + np.bitwise_count(prefix_bits) - 1,
            prefix_bits.view("i8") < 0,
        )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. Sentinels sort by position."""
    size, depth = len(symbols), _SYMBOLS_PER_WORD
    padded = np.pad(symbols, (0, depth))
    prefixes = symbols.astype(np.int64)
    symbol = symbols
    for step in range(1, depth):
        symbol = padded[step : step + size] * (symbol > 0)
        prefixes = prefixes << _SYMBOL_BITS | symbol
    rows = np.arange(size)
    keys = np.sort(prefixes << _POSITION_BITS | rows)
    prefixes = keys >> _POSITION_BITS
    is_group_start = arrays.run_start_mask(prefixes) | (
        prefixes & (1 << _SYMBOL_BITS) - 1 == 0
    )
    suffix_array, ranks = np.empty((2, size), np.int64)
    while len(rows):
        suffix_array[rows] = positions = keys & MAX_SYMBOLS - 1
        ranks[positions] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        rank_pairs = groups[tied] << _POSITION_BITS | ranks[positions + depth]
        keys = np.sort(rank_pairs << _POSITION_BITS | positions)
        is_group_start = arrays.run_start_mask(keys >> _POSITION_BITS)
        depth *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair. Position -1 is a sentinel."""
    padded = np.pad(symbols, (1, _SYMBOLS_PER_WORD))
    with_alt_sentinels = np.where(padded == 0, np.uint16(1 << _SYMBOL_BITS), padded)
    left_words, right_words = (
        np.ndarray(len(symbols) + 1, "<u8", buffer, strides=buffer.strides).copy()
        for buffer in (padded, with_alt_sentinels)
    )
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    left = left + 1
    right = right + 1
    while len(active):
        diff_bits = left_words[left] ^ right_words[right]
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 4
        matched = np.flatnonzero(diff_bits == 0)
        active = active[matched]
        left = left[matched] + _SYMBOLS_PER_WORD
        right = right[matched] + _SYMBOLS_PER_WORD
    return lengths
