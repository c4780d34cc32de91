"""Test the toxicity grammar and model training. The abusive sentences are synthetic test data."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from gaugelake.llm import queries
from gaugelake.llm.screening import toxicity
from gaugelake.llm.screening.toxicity import ToxicityModel
from gaugelake.llm.screening.transducers import Arc, Transducer
from gaugelake.sources.literals import literal_table
from tests.llm.corpora import collect_sorted_by_id, documents, prose, write_corpus


def flagged(spark, texts, model):
    scores = collect_sorted_by_id(
        toxicity.score(documents(spark, texts), model), "score"
    )
    return [score >= 0.5 for score in scores]


def wide_vocabulary(spark):
    """Return 1,000 synthetic slurs, documents and labels; each slur is the full text of four toxic documents."""
    rng = random.Random(1)
    neutral_words = prose(1, 200).split()
    slurs = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1000)]
    texts = slurs * 4 + [" ".join(rng.sample(neutral_words, 30)) for _ in range(2000)]
    labels = [(n, int(n < 4 * len(slurs))) for n in range(len(texts))]
    return (
        slurs,
        documents(spark, texts),
        literal_table(spark, labels, "doc_id long, toxic int"),
    )


def test_composed_transducer_weights_match_sequential_application():
    def accumulate_mod_three(total, symbol):
        return Arc((total + symbol) % 3, (total + symbol) % 3, ("two",) * (symbol == 2))

    def detect_repeat(previous, symbol):
        return Arc(symbol, symbol, ("again",) * (symbol == previous))

    first = Transducer.from_rule(accumulate_mod_three, 0, 3)
    second = Transducer.from_rule(detect_repeat, None, 3)
    symbols = random.Random(1).choices(range(3), k=200)
    sequential_weights = first.weigh(symbols) + second.weigh(np.cumsum(symbols) % 3)
    assert sorted(first.compose(second).weigh(symbols)) == sorted(sequential_weights)


def test_score_depends_on_clause_context(spark):
    expected_by_text = {
        "You are an idiot.": True,
        "You are not an idiot.": False,
        "It was not fair. You IDIOT!": True,
        "The witness said you are an idiot.": False,
        "The witness said nothing. You are an idiot.": True,
        "I will hurt you.": True,
        "I will never hurt you.": False,
        "Those shoes hurt you.": False,
        "Take the trash out.": False,
        "Du bist ein Trottel.": True,
    }
    assert flagged(spark, expected_by_text, ToxicityModel()) == list(
        expected_by_text.values()
    )


def test_detects_toxic_clause_and_offsets_at_end_of_long_text(spark):
    docs_df = documents(spark, ["fine " * 500_000 + ". you idiot", None, ""])
    (score, clauses), *blank_rows = collect_sorted_by_id(
        toxicity.score(docs_df, ToxicityModel()), "score", "clauses"
    )
    assert score > 0.5 and [(c["start"], c["end"]) for c in clauses] == [
        (500_000, 500_002)
    ]
    assert [(round(score, 6), clauses) for score, clauses in blank_rows] == [
        (0.01, [])
    ] * 2


def test_stem_learned_from_small_sample_matches_unseen_forms(spark):
    rng = random.Random(1)
    neutral_words = prose(1, 200).split()
    toxic_flags = [n % 5 == 0 for n in range(300)]
    slurs = [f"zorbl{vowel}{suffix}." for vowel in "aeiou" for suffix in "nrst"]
    texts = [
        " ".join(rng.sample(neutral_words, 30) + rng.sample(slurs, 2 * is_toxic))
        for is_toxic in toxic_flags
    ]
    labels_df = literal_table(
        spark, enumerate(map(int, toxic_flags)), "doc_id long, toxic int"
    )
    model = toxicity.train(documents(spark, texts), labels_df, sample_size=51)
    assert flagged(
        spark, ["a Zorblyx. b zorblung", " ".join(neutral_words)], model
    ) == [True, False]


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    slurs, docs_df, labels_df = wide_vocabulary(spark)
    model = toxicity.train(docs_df, labels_df)
    assert sum(flagged(spark, slurs, model)) == len(slurs)
    assert len(model.terms) > 6000 and flagged(spark, [prose(1, 200)], model) == [False]


def test_terms_exceeding_broadcast_limit_raise_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="significant terms"):
        toxicity.train(*wide_vocabulary(spark)[1:])


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, realistic, tmp_path
):
    columns = "held_out", "predicted", "score"
    predictions = collect_sorted_by_id(
        queries.toxicity_scores(spark, realistic.folder), *columns
    )
    labeled_predictions = zip(realistic.label("toxic"), predictions)
    outcomes = [
        (label, predicted)
        for label, (held_out, predicted, _) in labeled_predictions
        if held_out
    ]
    assert outcomes.count((1, 1)) >= max(5, 4 * outcomes.count((1, 0)))
    assert outcomes.count((0, 0)) >= 20 * outcomes.count((0, 1))

    holdout_ids = {
        doc_id for doc_id, row in zip(realistic.column("doc_id"), predictions) if row[0]
    }
    labels = [
        {**row, "toxic": row["toxic"] ^ (doc_id in holdout_ids)}
        for doc_id, row in realistic.labels.items()
    ]
    relabeled_corpus = write_corpus(tmp_path, realistic.documents, labels)
    assert (
        collect_sorted_by_id(
            queries.toxicity_scores(spark, relabeled_corpus.folder), *columns
        )
        == predictions
    )
