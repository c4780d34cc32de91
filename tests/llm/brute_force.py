"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def fingerprint(text: str | None, width: int = 3) -> int:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[n : n + width]).encode(), 42)
        for n in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def close_pairs(fingerprints: set[int], radius: int) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    return {
        frozenset((a, b)) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    }


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def remove_duplicate_spans(
    texts: list[bytes], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            window = text[start : start + width]
            if window in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_license_phrases(
    text: str | None, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    tokenized_phrases = [(phrase.split(), label) for phrase, label in phrases.items()]
    matches = [
        (start, label)
        for start in range(len(tokens))
        for phrase, label in tokenized_phrases
        if tokens[start : start + len(phrase)] == phrase
    ]
    return len(tokens), matches


def unigram_scores(
    train_texts: list, texts: list
) -> tuple[int, list[tuple[int, int, float]]]:
    """Return the training token count and each text's (n_tokens, n_known, log10 probability)."""
    counts = Counter(
        token for text in train_texts for token in (*words(lower(text)), None)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = []
    for text in texts:
        frequencies = [counts[token] for token in (*words(lower(text)), None)]
        score = sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies)
        results.append(
            (len(frequencies), sum(count > 0 for count in frequencies), score)
        )
    return counts.total(), results


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Check (sequence, offset, length) for gaps, overlap or overflow; return the sequence count."""
    sequences = [
        list(chunks) for _, chunks in groupby(sorted(placements), lambda row: row[0])
    ]
    for chunks in sequences:
        next_offset = 0
        for _, offset, length in chunks:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity
    return len(sequences)
