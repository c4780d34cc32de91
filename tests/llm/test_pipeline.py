"""Test the corpus pipeline stages in isolation and end to end."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gaugelake.llm import queries
from gaugelake.sources.literals import literal_table
from tests.comparing import sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    prose,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)
FIRST = prose(1, 30)
SECOND = prose(2, 30)
LONG = prose(3, 40_000)
ROWS = [
    (1, FIRST),
    (1, FIRST),
    (None, SECOND),
    (2, None),
    (3, ""),
    (4, LONG),
    (5, f"{LONG} end"),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [ROWS[n] for n in (2, 0, 1, 5, 6)],
    "exact_dedup": [ROWS[n] for n in (2, 0, 4, 5, 6)],
    "simhash_near_dedup": [ROWS[n] for n in (2, 0, 3, 5)],
    "suffix_array_dedup": [*(ROWS[n] for n in (2, 0, 1, 3, 4, 5)), (5, " end")],
}


@pytest.fixture
def odd_rows(spark):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in ROWS
    ]
    extra_columns = (lit("x").alias(name) for name in CLASHING_COLUMNS)
    return literal_table(spark, rows, DOCUMENT_SCHEMA).select("*", *extra_columns)


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_cases_and_preserves_all_columns(
    spark, odd_rows, sample_tables, name
):
    result_df = STAGES[name](spark, odd_rows, sample_tables)
    assert result_df.dtypes == odd_rows.dtypes
    rows = sorted_rows(result_df)
    assert [row[:2] for row in rows] == EXPECTED_ROWS_BY_STAGE[name]
    assert {row[5:] for row in rows} == {("x",) * len(CLASHING_COLUMNS)}


def test_packing_stage_packs_all_tokens_of_edge_case_rows(
    spark, odd_rows, sample_tables
):
    packed_df = STAGES["best_fit_packing"](spark, odd_rows, sample_tables)
    placements = sorted_rows(packed_df, "sequence_id", "offset", "length")
    brute_force.assert_contiguous_packing(placements, 2048)
    token_count = sum(len(brute_force.token_ids(text)) + 1 for _, text in ROWS)
    assert sum(length for *_, length in placements) == token_count


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample_tables, name):
    assert (
        STAGES[name](
            spark, literal_table(spark, [], DOCUMENT_SCHEMA), sample_tables
        ).collect()
        == []
    )


def test_quality_stage_learns_to_reject_uppercase_non_latin_text(spark, tmp_path):
    lowercase_text = " ".join("ж" * n for n in range(1, 26))
    rows = [
        {"doc_id": n, "text": lowercase_text if n % 5 else lowercase_text.upper()}
        for n in range(200)
    ]
    labels = [{"doc_id": n, "quality": int(n % 5 > 0)} for n in range(200)]
    corpus_dir = write_corpus(tmp_path, rows, labels).folder
    filtered_df = STAGES["quality_rules"](
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(200) if n % 5]


def test_passage_removal_updates_character_count(spark, sample_tables):
    rows = [
        (n, f"{FIRST}{suffix}", "en", "a", 999) for n, suffix in enumerate(["", " été"])
    ]
    deduplicated_df = STAGES["suffix_array_dedup"](
        spark, literal_table(spark, rows, DOCUMENT_SCHEMA), sample_tables
    )
    assert collect_sorted_by_id(deduplicated_df, "n_chars") == [len(FIRST), 4]


def test_full_pipeline_matches_brute_force(spark, odd):
    quality_flags = collect_sorted_by_id(
        queries.quality_verdicts(spark, odd.folder), "kept"
    )
    last_id_by_text = {
        row["text"]: row["doc_id"]
        for row, is_kept in zip(odd.documents, quality_flags)
        if is_kept
    }
    distinct_docs = sorted((doc_id, text) for text, doc_id in last_id_by_text.items())
    first_by_fingerprint = {
        brute_force.fingerprint(text): (doc_id, text)
        for doc_id, text in reversed(distinct_docs)
    }
    clusters = brute_force.components(
        first_by_fingerprint, brute_force.close_pairs(set(first_by_fingerprint), 2)
    )
    doc_ids, texts = zip(
        *sorted(min(map(first_by_fingerprint.get, cluster)) for cluster in clusters)
    )
    dedup_results = brute_force.remove_duplicate_spans(
        [text.encode() for text in texts], 100
    )
    expected = [
        (doc_id, len(brute_force.token_ids(kept_bytes.decode(errors="ignore"))) + 1)
        for doc_id, (_, kept_bytes) in zip(doc_ids, dedup_results)
        if kept_bytes
    ]
    packed_df = corpus_pipeline.run(spark, odd.folder)
    assert sorted_rows(packed_df.groupBy("doc_id").sum("length")) == expected
