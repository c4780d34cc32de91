"""Test the run-length index and duplicate passage removal against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.dedup import passage_tasks, passages, phrases
from gaugelake.llm.dedup.run_index import RunLengthIndex
from tests.comparing import sorted_rows
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import collect_sorted_by_id, documents, create_text_df, prose

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)
DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def make_text_buffer(texts):
    return Texts.of(pa.array(texts, pa.binary()))


def extract_spans_and_kept_bytes(result_df):
    rows = collect_sorted_by_id(result_df, "spans", "kept")
    return [
        ([tuple(span.values()) for span in spans], kept_bytes)
        for spans, kept_bytes in rows
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=6))
def test_matching_statistics_equal_longest_common_prefix_with_preceding_suffix(texts):
    index = RunLengthIndex(make_text_buffer(texts))
    suffixes = {
        text_start + offset: text[offset:]
        for text_start, text in zip(index.bounds.tolist(), texts)
        for offset in range(len(text))
    }
    suffix_array = sorted(suffixes, key=suffixes.get)
    predecessors = dict(zip(suffix_array[1:], suffix_array))
    matches = [match for batch in index.matching_statistics() for match in zip(*batch)]
    assert sorted(position for position, *_ in matches) == sorted(suffixes)
    for position, source, length in matches:
        preceding_suffix = suffixes.get(predecessors.get(position), b"")
        assert length == len(commonprefix([suffixes[position], preceding_suffix]))
        assert length == 0 or source == predecessors[position]


def test_duplicate_texts_add_at_most_two_runs():
    text = prose(1, 100).encode()
    base_runs, duplicated_runs = (
        RunLengthIndex(make_text_buffer([text] * copies)).run_count
        for copies in (1, 200)
    )
    assert duplicated_runs <= base_runs + 2


@DETERMINISTIC_SETTINGS
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4), st.integers(8, 60))
def test_phrases_cover_each_window_once_and_equal_windows_share_an_anchor(parts, width):
    texts = [first + second * 3 for first in parts for second in parts]
    buffer = make_text_buffer(texts)
    anchor_by_window, starts = {}, []
    for anchor, _, start, end, anchor_offset in zip(
        *phrases.parse_phrases(buffer, width)
    ):
        for pos in range(start, end):
            window_anchor = anchor, anchor_offset - (pos - start)
            assert (
                anchor_by_window.setdefault(
                    buffer.data[pos : pos + width].tobytes(), window_anchor
                )
                == window_anchor
            )
            starts.append(pos)
    text_bounds = zip(buffer.bounds, buffer.bounds[1:])
    assert starts == [
        pos for start, end in text_bounds for pos in range(start, end - width + 1)
    ]


def test_passage_removal_matches_brute_force(spark, odd):
    texts = [(text or "").encode() for text in odd.column("text")]
    expected = [
        (
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, remove_duplicate_spans(texts, 100))
    ]
    result_df = queries.repeated_passage_removal(spark, odd.folder)
    assert (
        collect_sorted_by_id(
            result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("width", [12, 100])
def test_skewed_anchors_are_split_across_shards_without_losing_matches(spark, width):
    rng = random.Random(width)
    shared_text = prose(3, 40)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + shared_text[: rng.choice([60, 95, 150])] + generate_noise()
        for _ in range(300)
    ]
    result_df = passages.find_duplicate_passages(
        documents(spark, texts), width, shard_bytes=300
    )
    assert extract_spans_and_kept_bytes(result_df) == remove_duplicate_spans(
        [text.encode() for text in texts], width
    )


def test_heavily_duplicated_text_does_not_cause_anchor_skew(spark):
    duplicate_text = prose(8, 60)
    texts = [prose(n + 100, 25) if n % 3 else duplicate_text for n in range(3000)]
    keys = {name: range(len(texts)) for name in ("rank", "variant")}
    anchor_batches = passage_tasks.list_anchors(
        100, iter([pa.record_batch({**keys, "text": texts})])
    )
    assert (
        max(
            Counter(
                anchor for anchors, *_ in anchor_batches for anchor in anchors
            ).values()
        )
        == 1
    )

    kept_bytes = collect_sorted_by_id(
        passages.find_duplicate_passages(documents(spark, texts)), "kept"
    )
    assert kept_bytes == [
        text.encode() if n % 3 or n == 0 else b"" for n, text in enumerate(texts)
    ]


def test_match_requires_minimum_length_within_one_document(spark):
    text = prose(4, 60).replace("é", "e")
    texts = [
        text[:150],
        text[150:],
        f"#{text[10:109]}#",
        f"+{text[10:110]}+",
        text[100:200],
    ]
    actual = extract_spans_and_kept_bytes(
        passages.find_duplicate_passages(documents(spark, texts))
    )
    assert [spans for spans, _ in actual] == [[], [], [], [(1, 101)], []]


def test_null_ids_rank_last_and_duplicate_rows_count_as_one_document(spark):
    text, other_text = prose(5, 30), prose(6, 30)
    rows = [
        (None, text),
        (9, text),
        (9, text),
        (4, f"{other_text}!"),
        (4, f"{other_text}?"),
    ]
    actual = sorted_rows(
        passages.find_duplicate_passages(create_text_df(spark, rows)), "doc_id", "kept"
    )
    assert sorted(len(kept_bytes) for doc_id, kept_bytes in actual if doc_id == 4) == [
        1,
        len(other_text.encode()) + 1,
    ]
    assert [row for row in actual if row[0] != 4] == [
        (None, b""),
        *[(9, text.encode())] * 2,
    ]


def test_passage_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(
    spark,
):
    passage = prose(7, 30)
    # The multibyte characters around the passage differ, but share the byte adjacent to it.
    texts = [f"one é{passage}é end", f"two ©{passage}è stop", passage, "", None]
    deduplicated_df = passages.drop_duplicate_passages(documents(spark, texts))
    assert sorted_rows(deduplicated_df) == [
        (0, texts[0]),
        (1, "two  stop"),
        (3, ""),
        (4, None),
    ]
