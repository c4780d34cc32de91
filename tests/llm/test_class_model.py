"""Tests for the class bigram model: exact counts, smoothed probabilities and held-out perplexity."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm import queries
from gaugelake.llm.common.documents import text_bytes
from gaugelake.llm.scoring import class_model, packed, word_graph
from gaugelake.llm.scoring.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
)
from gaugelake.llm.scoring.word_exchange import count_label_bigrams
from gaugelake.llm.scoring.word_units import hash_suffixes
from gaugelake.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, documents


def log_likelihood(bigrams, classes, n_classes):
    table = count_class_bigrams(bigrams, classes, n_classes)
    pair_counts, class_counts = (
        counts[counts > 0] for counts in (table, table.sum(axis=1))
    )
    return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(class_counts)


def count_bigrams(sequence):
    bigrams = np.zeros((max(sequence) + 1,) * 2, np.int64)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    return bigrams


def collect_word_classes(model):
    return {bytes(row["word"]): row["class"] for row in model.vocabulary.collect()}


def test_exchange_recovers_ground_truth_classes():
    rng = np.random.default_rng(1)
    clusters = [[1, 2, 3], [4, 5, 6, 7], [8, 9], [0]]
    sequence = [rng.choice(cluster) for _ in range(300) for cluster in clusters]
    classes = exchange_classes(count_bigrams(sequence), 4, 20)
    assert [len(set(classes[cluster])) for cluster in clusters] == [1] * 4 and len(
        set(classes)
    ) == 4


def test_exchange_converges_to_local_optimum():
    bigrams = count_bigrams(np.random.default_rng(2).zipf(1.5, 3000) % 15)
    classes = exchange_classes(bigrams, 5, 100)
    final_score = log_likelihood(bigrams, classes, 5)
    for unit in range(1, 15):
        for target in range(1, 5):
            reassigned = np.where(np.arange(15) == unit, target, classes)
            assert log_likelihood(bigrams, reassigned, 5) <= final_score + 1e-6


def test_vectorized_class_assignment_matches_brute_force():
    rng = np.random.default_rng(3)
    bigrams = count_bigrams(rng.zipf(1.3, 600) % 40)
    classes = np.r_[0, rng.integers(1, 5, len(bigrams) - 1)]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(5, dtype=int)[classes]
    contexts = np.c_[
        off_diagonal @ one_hot, off_diagonal.T @ one_hot, bigrams.diagonal()
    ]
    best_classes = find_best_classes(
        count_class_bigrams(bigrams, classes, 5), contexts, classes
    )
    assert best_classes[0] == 0
    for word in range(1, len(bigrams)):
        mask = np.arange(len(bigrams)) == word
        scores = {
            n: log_likelihood(bigrams, np.where(mask, n, classes), 5)
            for n in range(1, 5)
        }
        assert scores[best_classes[word]] == pytest.approx(
            max(scores.values()), abs=1e-4
        )


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{n}ing" for n in range(1500)] for prefix in "nv")
    texts = [f"the {noun} fell" for noun in nouns] + [
        f"was {verb} fast" for verb in verbs
    ]
    classes = collect_word_classes(class_model.train(documents(spark, texts)))
    noun_classes, verb_classes = (
        {classes[word.encode()] for word in words} for words in (nouns, verbs)
    )
    assert not noun_classes & verb_classes


def test_scores_are_independent_of_partitioning_and_broadcast_size(spark, odd):
    docs = documents(spark, odd.column("text")[1:40])
    base_model = class_model.train(docs.coalesce(1), 8, clustered_words=20)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        model = class_model.train(
            docs.repartition(5), 8, clustered_words=20, broadcast_words=0
        )
    assert collect_word_classes(base_model) == collect_word_classes(model)
    expected = collect_sorted_by_id(class_model.score(docs, base_model), "score")
    assert collect_sorted_by_id(
        class_model.score(docs, model), "score"
    ) == pytest.approx(expected)


def test_counts_and_unigram_scores_match_brute_force(spark, odd):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in odd.column("doc_id")
    ]
    texts = odd.column("text")
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    train_tokens, expected = brute_force.unigram_scores(train_texts, texts)
    columns = "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    result = collect_sorted_by_id(
        queries.class_model_scores(spark, odd.folder), *columns
    )
    assert result == [
        (is_held_out, train_tokens, n_tokens, n_known, pytest.approx(score, rel=1e-10))
        for is_held_out, (n_tokens, n_known, score) in zip(held_out, expected)
    ]


def test_scores_match_smoothed_class_probabilities_with_partial_broadcast(spark, odd):
    train_texts = odd.column("text")[1:40]
    test_texts = odd.column("text")[40:50] + [None]
    model = class_model.train(
        documents(spark, train_texts), 8, clustered_words=20, broadcast_words=30
    )
    word_classes = collect_word_classes(model)

    def tag_tokens(text):
        tokens = [
            word.encode() for word in (*brute_force.words(brute_force.lower(text)), "")
        ]
        suffix_classes = model.ending_classes[
            hash_suffixes(pa.array(tokens, pa.large_binary()))
        ]
        classes = [
            word_classes.get(token, default)
            for token, default in zip(tokens, suffix_classes)
        ]
        return list(zip([0, *classes], classes, tokens))

    steps = [step for text in train_texts for step in tag_tokens(text)]
    bigrams = Counter(step[:2] for step in steps)
    word_counts = Counter(step[1:] for step in steps)
    totals = Counter(curr for _, curr, _ in steps)
    n_types = Counter(curr for curr, _ in word_counts)

    def log_probability(prev, curr, token):
        transition = (bigrams[prev, curr] + 0.1) / (totals[prev] + 0.1 * 8)
        emission = (word_counts[curr, token] + 0.1) / (
            totals[curr] + 0.1 * (n_types[curr] + (curr > 0))
        )
        return math.log10(transition * emission)

    expected = [
        sum(log_probability(*step) for step in tag_tokens(text)) for text in test_texts
    ]
    scores = collect_sorted_by_id(
        class_model.score(documents(spark, test_texts), model), "score"
    )
    assert scores == pytest.approx(expected)


def test_skewed_long_and_unseen_words_are_counted_once_per_document(spark):
    texts = [("x" * 100, "unseen", f"word{n}")[n % 3] for n in range(90)]
    train_texts = [text for text in texts if text != "unseen"]
    model = class_model.train(documents(spark, train_texts), 4, clustered_words=8)
    scored_df = class_model.score(documents(spark, texts).repartition(6), model)
    _, expected = brute_force.unigram_scores(train_texts, texts)
    result = collect_sorted_by_id(scored_df, "n_tokens", "n_known", "unigram_score")
    assert result == [pytest.approx(row) for row in expected]


def test_scoring_avoids_scalar_python_udfs_and_preserves_string_ids(
    spark, monkeypatch, capsys
):
    docs = documents(spark, ["the cat sat", "the dog sat", None])
    model = class_model.train(docs, 4, clustered_words=2)
    expected = collect_sorted_by_id(class_model.score(docs, model), "score")
    store = class_model.store
    monkeypatch.setattr(class_model, "store", lambda df: df.explain() or store(df))
    scored_df = class_model.score(
        docs.withColumn("doc_id", docs.doc_id.cast("string")), model
    )
    assert collect_sorted_by_id(scored_df, "doc_id", "score") == list(
        zip("012", map(pytest.approx, expected))
    )
    plans = capsys.readouterr().out
    assert "MapInArrow" in plans and "EvalPython" not in plans


def test_class_model_has_lower_held_out_perplexity_than_unigram_model(spark, realistic):
    held_out_df = queries.class_model_scores(spark, realistic.folder).filter("held_out")
    n_tokens, unigram_score, class_score = np.sum(
        collect_sorted_by_id(held_out_df, "n_tokens", "base_score", "score"), axis=0
    )
    assert 10 ** (-class_score / n_tokens) < 0.7 * 10 ** (-unigram_score / n_tokens)


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**63 - 1, 0, 2**32]])
def test_pack_unpack_round_trip(values):
    assert packed.unpack(packed.pack(np.array(values, np.int64))).tolist() == values


def test_word_graph_merges_bigrams_across_shards_and_splits_hubs_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(word_graph, "_HUB_COUNT", 100)
    lines = [[1, 1, 2 + n % 40, 2 + n % 7, 1] for n in range(400)]
    docs = documents(spark, [" ".join(map(str, line)) for line in lines]).repartition(5)
    expected = count_bigrams([token for line in lines for token in (*line, 0)])

    def parse_labels(words):
        return np.array([int(word or 0) for word in words.to_pylist()])

    with word_graph.word_graph(docs.select(text_bytes().alias("text"))) as graph:
        assert (
            count_label_bigrams(graph, parse_labels, 42).tolist() == expected.tolist()
        )
        edge_rows = graph.links.collect()
    n_endpoints = 2 * np.count_nonzero(expected) - np.count_nonzero(expected.diagonal())
    assert sum(len(packed.unpack(row.times)) for row in edge_rows) == n_endpoints
    word_blocks = {
        (word, row.block) for row in edge_rows for word in packed.unpack(row.ids)
    }
    assert max(Counter(word for word, _ in word_blocks).values()) == graph.n_blocks > 1


def test_hub_splitting_and_block_replication_preserve_classes_and_scores(
    spark, monkeypatch
):
    lines = np.random.default_rng(4).zipf(1.3, (60, 50)) % 400
    docs = documents(spark, [" ".join(map(str, line)) for line in lines]).repartition(3)
    settings = {
        "n_classes": 6,
        "clustered_words": 10,
        "broadcast_words": 5,
        "max_sweeps": 3,
    }
    base_model = class_model.train(docs, **settings)
    expected = collect_sorted_by_id(class_model.score(docs, base_model), "score")
    monkeypatch.setattr(word_graph, "_HUB_COUNT", 8)
    monkeypatch.setattr(class_model, "_LOOKUP_BYTES", 100)
    split_model = class_model.train(docs, **settings)
    assert collect_word_classes(split_model) == collect_word_classes(base_model)
    assert collect_sorted_by_id(
        class_model.score(docs, split_model), "score"
    ) == pytest.approx(expected)
