"""Tests for best-fit packing: bin selection, document integrity and packing efficiency."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from gaugelake.llm import queries
from gaugelake.llm.tokens import packing
from gaugelake.llm.tokens.best_fit import BestFitPacker
from gaugelake.sources.literals import literal_table
from tests.comparing import sorted_rows
from tests.llm.brute_force import assert_contiguous_packing, token_ids
from tests.llm.corpora import documents

PLACEMENT_COLUMNS = ("sequence_id", "offset", "length")


def test_packer_selects_best_fit_and_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, max_open=2)
    assert [packer.place(size) for size in (6, 7, 2)] == [(0, 0), (1, 0), (1, 7)]
    # Size 10 needs no open bin. Size 5 does, closing bin 1 even though the last item would fit.
    assert [packer.place(size) for size in (10, 5, 1)] == [(2, 0), (3, 0), (0, 6)]


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_lookup_matches_linear_scan_of_open_bins(max_open):
    packer, residuals = BestFitPacker(100, max_open), []
    for size in random.Random(max_open).choices(range(1, 100), k=2000):
        residual = min(
            (residual for residual in residuals if residual >= size), default=100
        )
        if residual < 100 or len(residuals) == max_open:
            residuals.remove(residual if residual < 100 else min(residuals))
        residuals += [residual - size] * (residual > size)
        assert packer.place(size)[1] == 100 - residual
        assert packer.open_bins == len(residuals) <= max_open


def test_chunk_token_ids_match_reference_tokenizer(spark, odd):
    expected = []
    for document in odd.documents:
        ids = np.array([*token_ids(document["text"]), 0], "<u4")
        boundaries = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(ids[start:end].tobytes())
            expected.append(
                (document["doc_id"], chunk_index, start, end - start, checksum)
            )
    packed_df = queries.packed_sequences(spark, odd.folder)
    assert (
        sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_contiguous_packing(sorted_rows(packed_df, *PLACEMENT_COLUMNS), 2048)


def test_sequence_count_is_near_lower_bound_on_realistic_corpus(spark, realistic):
    placements = sorted_rows(
        queries.packed_sequences(spark, realistic.folder), *PLACEMENT_COLUMNS
    )
    lower_bound = math.ceil(sum(length for *_, length in placements) / 2048)
    assert assert_contiguous_packing(placements, 2048) <= 1.005 * lower_bound


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 61), k=4000)
    chunks_df = literal_table(spark, enumerate(lengths), "lane long, length long")
    packed_dfs = [
        packing.pack(chunks_df.repartition(n), 100, open_bins=200) for n in (1, 5)
    ]
    assert sorted_rows(packed_dfs[0]) == sorted_rows(packed_dfs[1])
    assert (
        assert_contiguous_packing(sorted_rows(packed_dfs[0], *PLACEMENT_COLUMNS), 100)
        <= 1.02 * sum(lengths) / 100
    )
    assert (
        len({seq_id >> 32 for (seq_id,) in sorted_rows(packed_dfs[0], "sequence_id")})
        == 5
    )


def test_assembles_sequences_from_chunks(spark, vocabulary):
    docs = documents(spark, ["a b c d e", "a b c", None])
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs, vocabulary, 7, capacity=4), capacity=4
    )
    sequences = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in packing.assemble_sequences(packed_df).collect()
    ]
    a, b, c, d, e = token_ids("a b c d e")
    expected = [
        ([a, b, 7], [0, 2], [0, 2]),
        ([a, b, c, 7], [1], [0]),
        ([c, d, e, 7], [0], [0]),
    ]
    assert sorted(sequences) == sorted(expected)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack(literal_table(spark, [(length,)], "length long"), capacity=10)
