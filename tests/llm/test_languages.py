"""Tests for language identification: held-out accuracy, mixed and undetermined languages."""

from __future__ import annotations

import numpy as np
import pytest

from gaugelake.llm import queries
from gaugelake.llm.common.documents import read_table
from gaugelake.llm.scoring import languages
from gaugelake.llm.scoring.mixtures import fit_proportions
from gaugelake.sources.literals import literal_table
from tests.llm.corpora import Corpus, collect_sorted_by_id, documents


@pytest.fixture(scope="module")
def model(spark, realistic):
    return languages.train(read_table(spark, realistic.folder, "documents"))


@pytest.fixture(scope="module")
def text_in(sample_tables):
    """Return a text factory taking word counts per language, backed by a non-training export."""
    rows = Corpus.read(sample_tables).documents

    def build_text(**word_counts):
        words = []
        for lang, n_words in word_counts.items():
            source = " ".join(row["text"] for row in rows if row["lang"] == lang)
            words += source.split()[40 : 40 + n_words]
        return " ".join(words)

    return build_text


def test_identifies_language_of_held_out_documents(spark, realistic):
    result_df = queries.document_languages(spark, realistic.folder)
    predictions = collect_sorted_by_id(result_df, "held_out", "lang_pred", "score")
    labels = realistic.column("lang")
    is_correct = [
        pred == lang
        for (held_out, pred, _), lang in zip(predictions, labels)
        if held_out
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) >= 0.99
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_estimates_language_proportions_in_mixed_text(spark, model, text_in):
    mixes = [{"de": 100}, {"fr": 140, "en": 60}, {"es": 100, "de": 60, "fr": 40}]
    result_df = languages.identify(
        documents(spark, [text_in(**mix) for mix in mixes]), model
    )
    for mix, parts in zip(mixes, collect_sorted_by_id(result_df, "languages")):
        expected = {lang: n_words / sum(mix.values()) for lang, n_words in mix.items()}
        assert {part["lang"]: part["share"] for part in parts} == pytest.approx(
            expected, abs=0.08
        )


def test_high_penalty_returns_only_dominant_language(spark, model, text_in):
    result_df = languages.identify(
        documents(spark, [text_in(en=40, fr=160)]), model, penalty=1e4
    )
    assert collect_sorted_by_id(result_df, "languages") == [
        [{"lang": "fr", "share": 1.0}]
    ]


def test_only_text_without_letters_is_undetermined(spark, model):
    result_df = languages.identify(
        documents(spark, [None, "", "12 ... 🙂", "高原", "x"]), model
    )
    assert collect_sorted_by_id(result_df, "lang", "score")[:3] == [("und", 0.0)] * 3
    assert set(collect_sorted_by_id(result_df, "lang")[3:]) <= set(model.languages)


def test_breaks_ties_alphabetically_and_ignores_training_rows_with_nulls(spark):
    rows = [("same", "xx"), ("same", "aa"), ("same", None), (None, "zz")]
    model = languages.train(literal_table(spark, rows, "text string, lang string"))
    assert model.languages == ["aa", "xx"]
    result_df = languages.identify(documents(spark, ["same"]), model)
    assert collect_sorted_by_id(result_df, "lang", "score") == [("aa", 0.5)]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((60, 2)) ** 6
    shares, _ = fit_proportions(
        likelihoods, np.ones(60), np.array([0, 60]), np.ones((1, 2), bool)
    )
    best = max(
        np.linspace(0, 1, 1001), key=lambda p: np.log(likelihoods @ [p, 1 - p]).sum()
    )
    assert shares[0] == pytest.approx([best, 1 - best], abs=0.005)
