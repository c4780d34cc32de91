"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

``toxicity_grammar`` works without training. Training on labels extends its lexicon with
corpus-specific abusive words and stems, and tunes its weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import join_labels, sanitize_text
from gaugelake.llm.common.tasks import (
    Columns,
    map_batches,
    store,
    iter_text_chunks,
    apply_text_udf,
)
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.screening import noisy_or, toxic_clauses
from gaugelake.llm.screening.toxic_clauses import (
    STEM,
    STEM_LENGTHS,
    WHOLE_WORD,
    ClauseMatcher,
)
from gaugelake.llm.screening.toxicity_grammar import LEXICON, PRIOR_WEIGHTS
from gaugelake.operators.lookups import MAX_BROADCAST_BYTES, estimate_size_bytes

_LONGEST_TERM = 64
_TERM_PRICE = 0.5
# Minimum odds of a term occurring in a toxic document, relative to the average word.
_LEAST_ODDS_RATIO = 8
_RESULT = "score double, clauses array<struct<start: int, end: int, log_odds: double>>"
_USES = "doc_id long, label int, clause long, times long, feature string, uses long"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``terms``, and the weight of each term and grammar feature."""

    terms: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)


def train(
    docs: DataFrame, labels: DataFrame, sample_size: int = 300_000
) -> ToxicityModel:
    """Train a model on documents whose ``labels.toxic`` is 1 or 0, ignoring null labels.

    Terms are selected using counts over all labelled documents, and every significant term is
    kept. Raises ``ValueError`` if the terms exceed the broadcast size limit. Weights are fitted on
    whole documents, sampled by id hash, with at most ``sample_size`` clause features in total. A
    term with weight 0 still triggers a clause match, as it did during fitting. Without labels, the
    model keeps its prior weights.
    """
    labelled_df = join_labels(docs.select("doc_id", "text"), labels, "toxic")
    labelled_df = store(labelled_df.withColumn("text", sanitize_text()))
    terms = _select_significant_terms(labelled_df)
    feature_names = [*PRIOR_WEIGHTS, *terms]
    prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names])
    examples = _build_examples(
        _sample_clause_features(labelled_df, terms, sample_size), feature_names
    )
    weights = noisy_or.fit(
        examples,
        prior,
        np.arange(len(feature_names)) >= len(PRIOR_WEIGHTS),
        _TERM_PRICE,
    )
    return ToxicityModel(terms, dict(zip(feature_names, weights.tolist())))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``clauses``.

    A clause is a half-open word range with its log odds. Scoring uses only ``text``, without
    truncation. Null, empty and unmatched texts score 0.01. Rows with null ids and duplicate rows
    are all scored, other columns are ignored, and empty input returns no rows.
    """
    matcher = ClauseMatcher(model.terms)
    get_weight = model.weights.get

    def score_texts(texts: Texts) -> Columns:
        doc_indices = []
        clauses = [[] for _ in range(len(texts))]
        for doc_index, word_span, features in matcher.match(texts):
            doc_indices.append(doc_index)
            clauses[doc_index].append(
                (word_span.start, word_span.stop, sum(map(get_weight, features)))
            )
        log_odds = np.array(
            [clause[-1] for doc_clauses in clauses for clause in doc_clauses]
        )
        return (
            noisy_or.document_scores(log_odds, np.array(doc_indices, int), len(texts)),
            clauses,
        )

    result_col = apply_text_udf(sanitize_text(), score_texts, _RESULT).alias("found")
    return docs.select("doc_id", result_col).select("doc_id", "found.*")


def _select_significant_terms(labelled_df: DataFrame) -> list[str]:
    """Return words and stems significantly associated with toxicity, most significant first."""
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    chunk_counts = map_batches(
        labelled_df, _count_document_frequencies, "word string, toxic long, clean long"
    )
    non_lexicon_counts = chunk_counts.filter(
        ~col("word").isin([word.decode() for word in LEXICON])
    )
    word_counts = store(non_lexicon_counts.groupBy("word").agg(*sum_exprs))
    n_words, total_toxic, total_clean = word_counts.agg(
        F.count("*"), *sum_exprs
    ).first()
    if not total_toxic or not total_clean:
        return []
    term_counts = (
        word_counts.withColumn("term", explode(_extract_terms(col("word"))))
        .groupBy("term")
        .agg(*sum_exprs)
    )
    toxic, clean = col("toxic"), col("clean")
    scale = (total_toxic + total_clean) / (toxic + clean)
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1)) * scale / total)
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    meets_odds_ratio = toxic / total_toxic >= _LEAST_ODDS_RATIO * clean / total_clean
    significant_df = term_counts.filter(
        meets_odds_ratio & (log_likelihood_ratio > np.log(n_words).item())
    )
    significant_df = store(
        significant_df.select("term", log_likelihood_ratio.alias("log_ratio"))
    )
    if (size := estimate_size_bytes(significant_df)) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"the significant terms take {size} bytes, over {MAX_BROADCAST_BYTES}"
        )
    ranked = significant_df.toArrow().sort_by(
        [("log_ratio", "descending"), ("term", "descending")]
    )
    return ranked["term"].to_pylist()


def _extract_terms(word: Column) -> Column:
    stems = (
        when(F.length(word) >= length, concat(substring(word, 1, length), lit(STEM)))
        for length in STEM_LENGTHS
    )
    whole_word = when(F.length(word) <= _LONGEST_TERM, concat(word, lit(WHOLE_WORD)))
    return array_compact(array(whole_word, *stems))


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the toxic and clean documents that contain each word, per chunk."""
    for rows, texts in iter_text_chunks(batches, 4 << 20):
        words, _ = toxic_clauses.tokenize_clauses(texts)
        distinct_words, word_indices = arrays.numbered(words.to_arrow())
        doc_word_keys = np.sort(arrays.owners(words.bounds) << 32 | word_indices)
        doc_word_keys = doc_word_keys[arrays.run_start_mask(doc_word_keys)]
        word_label_keys = (
            2 * (doc_word_keys & 0xFFFFFFFF)
            + rows["label"].to_numpy()[doc_word_keys >> 32]
        )
        counts = np.bincount(word_label_keys, minlength=2 * len(distinct_words))
        yield distinct_words, counts[1::2], counts[::2]


def _sample_clause_features(
    labelled_df: DataFrame, terms: Sequence[str], limit: int
) -> pa.Table:
    """Sample documents and return their distinct clauses' features, sorted by document and clause."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matcher = ClauseMatcher(terms)
        for rows, texts in iter_text_chunks(batches):
            ids_and_labels = list(
                zip(rows["doc_id"].to_pylist(), rows["label"].to_pylist())
            )
            clause_counts = Counter(
                (doc_index, *features)
                for doc_index, _, features in matcher.match(texts)
            )
            feature_rows = [
                (
                    *ids_and_labels[doc_index],
                    xxh32_intdigest(" ".join(features).encode()),
                    count,
                    *feature_and_count,
                )
                for (doc_index, *features), count in clause_counts.items()
                for feature_and_count in Counter(features).items()
            ]
            if feature_rows:
                yield list(zip(*feature_rows))

    features_df = map_batches(labelled_df, count_features, _USES).distinct()
    sample = (
        features_df.orderBy(xxhash64("doc_id"), *features_df.columns)
        .limit(limit + 1)
        .toArrow()
    )
    if len(sample) > limit:
        sample = sample.filter(pc.field("doc_id") != sample["doc_id"][-1])
    return sample


def _build_examples(uses: pa.Table, feature_names: list[str]) -> noisy_or.Examples:
    is_doc_start = arrays.run_start_mask(uses["doc_id"].to_numpy())
    is_clause_start = is_doc_start | arrays.run_start_mask(uses["clause"].to_numpy())
    return noisy_or.Examples(
        features=pc.index_in(uses["feature"], pa.array(feature_names)).to_numpy(),
        uses=uses["uses"].to_numpy(),
        clauses=np.cumsum(is_clause_start) - 1,
        documents=np.cumsum(is_doc_start)[is_clause_start] - 1,
        times=uses["times"].to_numpy()[is_clause_start],
        labels=uses["label"].to_numpy()[is_doc_start],
    )
