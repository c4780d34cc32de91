"""Language identification for documents that may mix several languages.

Each language is a smoothed distribution over the hashed byte n-grams of words. A text is split into
segments of a few words, and ``mixtures`` fits them with as few languages as possible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import sanitize_text
from gaugelake.llm.common.tasks import Columns, aggregate_counters, apply_text_udf
from gaugelake.llm.common.texts import CHUNK_BYTES, Texts
from gaugelake.llm.scoring.mixtures import infer_mixtures

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
_LONGEST_NGRAM = 5
_WORDS_PER_SEGMENT = 4
# Upper bound on the number of model parameters. More languages means fewer buckets per language.
_MODEL_CELLS = 1 << 23
_MAX_BUCKETS = 1 << 18
_RESULT_SCHEMA = (
    "lang string, score double, languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their log probabilities, with one row per n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def train(docs: DataFrame, background_share: float = 0.01) -> LanguageModel:
    """Train an n-gram model on all rows with a ``lang`` and a letter, including duplicates.

    Each language is interpolated with a background distribution averaged over all languages,
    weighted by ``background_share``, so low-resource languages are not favoured for unseen n-grams.
    """
    labelled = docs.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_rows:
        return LanguageModel([], np.zeros((1, 0), np.float32))
    languages = [row.lang for row in lang_rows]
    n_buckets = min(_MAX_BUCKETS, _MODEL_CELLS // len(languages))

    def count_ngrams(
        chunk: pa.RecordBatch, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        words, word_ids, bounds = _words(texts)
        lang_ids = (
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        pairs = np.repeat(lang_ids, np.diff(bounds)) << 32 | word_ids
        pairs, counts = np.unique(pairs, return_counts=True)
        buckets, ngram_bounds = _ngram_buckets(
            words.take(pairs & 0xFFFFFFFF), n_buckets
        )
        sizes = np.diff(ngram_bounds)
        return buckets * len(languages) + np.repeat(pairs >> 32, sizes), np.repeat(
            counts, sizes
        )

    counts = aggregate_counters(
        labelled, count_ngrams, n_buckets * len(languages)
    ).reshape(n_buckets, -1)
    observed = counts / np.maximum(counts.sum(axis=0), 1)
    background = (observed.mean(axis=1, keepdims=True) + 1 / n_buckets) / 2
    smoothed = (1 - background_share) * observed + background_share * background
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> DataFrame:
    """Return each row's ``doc_id``, primary ``lang``, ``score`` and all ``languages`` with shares.

    The score is the primary language's share times the probability that it is present. Each extra
    language must raise the log likelihood by more than ``penalty``. Detection uses only ``text``,
    without truncation.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model has no
    languages. Ties go to the language that sorts first. Null ids and duplicate rows each get a
    result, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = 2 * CHUNK_BYTES // max(len(model.languages), 4)
    prediction = apply_text_udf(
        sanitize_text(),
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _identify_batch(texts: Texts, model: LanguageModel, penalty: float) -> Columns:
    lang_codes = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(lang_codes)))
    confidence = np.zeros(len(texts))
    words, word_ids, bounds = _words(texts)
    if model.languages and len(words):
        buckets, ngram_bounds = _ngram_buckets(words, len(model.log_probabilities))
        # Each byte appears in n-grams of every length, so rescale to avoid overcounting it.
        word_scores = arrays.segment_sums(
            model.log_probabilities.take(buckets, axis=0), ngram_bounds
        )
        word_scores /= _LONGEST_NGRAM
        n_segments = -(-np.diff(bounds) // _WORDS_PER_SEGMENT)
        offsets = (
            arrays.concat_ranges(np.zeros_like(n_segments), n_segments)
            * _WORDS_PER_SEGMENT
        )
        segment_bounds = np.append(
            np.repeat(bounds[:-1], n_segments) + offsets, len(word_ids)
        )
        segment_scores = arrays.segment_sums(
            word_scores.take(word_ids, axis=0), segment_bounds
        ).astype(np.float64)
        weights = np.diff(segment_bounds) / _WORDS_PER_SEGMENT
        has_words = n_segments > 0
        shares[has_words, 1:], confidence[has_words] = infer_mixtures(
            segment_scores,
            weights,
            arrays.lengths_to_offsets(n_segments[has_words]),
            penalty,
        )
    ranking = np.argsort(-shares, axis=1, kind="stable")
    ranked_shares = np.take_along_axis(shares, ranking, axis=1)
    present = ranked_shares > 0
    fields = lang_codes.take(ranking[present]), ranked_shares[present]
    mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
    language_lists = arrays.to_list_array(
        mixture, arrays.lengths_to_offsets(present.sum(axis=1))
    )
    return (
        lang_codes.take(ranking[:, 0]),
        ranked_shares[:, 0] * confidence,
        language_lists,
    )


def _words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize into lowercase letter runs; return the vocabulary, word ids and per-text bounds."""
    lowered = texts.lower()
    runs = lowered.runs(lowered.byte_kinds(str.isalpha).view(bool))
    return *arrays.numbered(runs.to_arrow()), runs.bounds


def _ngram_buckets(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each space-padded word; return the buckets and per-word bounds."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = Texts.of(pc.binary_join_element_wise(empty, words, empty, space))
    size = len(padded.data)
    data = np.pad(padded.data, (0, _LONGEST_NGRAM))
    buckets = np.empty((size, _LONGEST_NGRAM), np.int32)
    ngrams = np.ones(size, np.uint64)
    for offset in range(_LONGEST_NGRAM):
        ngrams = ngrams << np.uint64(8) | data[offset : offset + size]
        buckets[:, offset] = (
            arrays.scrambled(ngrams) >> np.uint64(32)
        ) * n_buckets >> np.uint64(32)
    bytes_left = np.repeat(padded.bounds[1:], np.diff(padded.bounds)) - np.arange(size)
    bounds = arrays.lengths_to_offsets(np.minimum(bytes_left, _LONGEST_NGRAM))[
        padded.bounds
    ]
    return buckets[bytes_left[:, None] > np.arange(_LONGEST_NGRAM)], bounds
