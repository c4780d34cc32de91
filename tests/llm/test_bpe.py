"""Tests for BPE, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from gaugelake.llm import queries
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.tokens import bpe, word_trie
from gaugelake.llm.tokens.vocabulary import Vocabulary
from gaugelake.llm.tokens.word_trie import Encoder, WordTrie
from gaugelake.sources.literals import literal_table
from tests.llm.brute_force import library_tokenizer, token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t 　\x1c'aSé1!-=0",
    "s",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "高",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encoded(encoder, texts):
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert encoded(encoder, texts) == list(map(token_ids, texts))


def test_repeated_characters_merge_left_to_right(encoder):
    texts = [character * length for character in "a0-=. \n" for length in range(1, 140)]
    assert encoded(encoder, texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(word_trie, "_REMEMBERED_BYTES", 0)
    monkeypatch.setattr(word_trie, "_REMEMBERED_PAIRS", 5)
    small_cache_encoder = Encoder(vocabulary)
    text = f"{prose(1, 300)}<|endoftext|>"
    assert [encoded(small_cache_encoder, [text]) for _ in range(2)] == [
        [token_ids(text)]
    ] * 2


def test_trie_visits_a_shared_prefix_once():
    trie = WordTrie([b"tea", b"a", b"team", b"to", b"ten"])
    visited = [
        word[: n + 1]
        for word, depth in trie.branches()
        for n in range(depth, len(word))
    ]
    assert visited == [b"a", b"t", b"te", b"tea", b"team", b"ten", b"to"]


def test_digests_match_reference_tokenizer(spark, odd):
    def compute_digests(text):
        ids = token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        parts = ",".join(map(str, ids)), decoded
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    result_df = queries.bpe_round_trip(spark, odd.folder)
    expected = list(map(compute_digests, odd.column("text")))
    assert (
        collect_sorted_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_encode_decode_round_trip(spark, vocabulary):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    assert collect_sorted_by_id(decoded_df, "text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_handles_invalid_token_ids_and_malformed_utf8(spark, vocabulary):
    partial_char_ids = token_ids("高")[:1]
    id_lists = [None, [64, None, -1, 999_999, 65], partial_char_ids]
    ids_df = literal_table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    assert collect_sorted_by_id(bpe.decode(ids_df, vocabulary), "text") == [
        "",
        "ab",
        "�",
    ]

    # Inject a synthetic invalid UTF-8 byte (0xFF).
    malformed_df = documents(spark, [""]).withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    assert collect_sorted_by_id(bpe.encode(malformed_df, vocabulary), "ids") == [
        token_ids("a�")
    ]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(path))
