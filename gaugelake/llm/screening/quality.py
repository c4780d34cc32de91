"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules always apply. Each additional rule rejects a text if a signal ratio, such as
the symbol ratio, exceeds a cutoff. A quarter of the labelled documents is used to propose cutoffs.
The rest form a holdout set, on which the proposed cutoffs and relaxed versions of them are tested
per stratum, with all rules applied together. The tests run on the executors, so they scale to any
number of strata, such as one per site.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    col,
    concat_ws,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from gaugelake.llm.common.documents import (
    in_fold,
    join_labels,
    sanitize_text,
    row_struct,
)
from gaugelake.llm.common.tasks import Columns, map_batches, store
from gaugelake.llm.screening import risk_control
from gaugelake.llm.screening.quality_signals import SIGNALS, compute_signals
from gaugelake.operators.lookups import join_lookup
from gaugelake.sources.literals import literal_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The (numerator, denominator) signals of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stutters": ("n_stutters", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
# Multipliers for the proposed cutoffs, from the most lenient setting to the strictest.
SLACK_FACTORS = (8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.0)
_CUTOFF_STEPS = 200
# Cost of rejecting a good document relative to keeping a bad one, used to compare settings.
_FALSE_REJECTION_COST = 5
_MIN_GAIN = 3
CERTIFICATES_SCHEMA = (
    "stratum string, pooled boolean, cutoffs map<string, double>, "
    "good_documents long, false_rejections long, bound double"
)
# Per-stratum counts: good documents, then false ("lost") and true ("caught") rejections per setting.
_COUNT_COLUMNS = [
    "good",
    *(
        f"{outcome}_{i}"
        for outcome in ("lost", "caught")
        for i in range(len(SLACK_FACTORS))
    ),
]


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Calibrate cutoffs from ``labels.quality``, where 1 is good and 0 is bad.

    Returns a DataFrame with ``CERTIFICATES_SCHEMA``: each stratum's ``cutoffs`` by rule, the
    supporting counts, and an upper ``bound`` on the false rejection rate among good documents that
    pass the base rules.

    With probability at least ``1 - alpha``, no certificate's cutoffs reject more than
    ``max_false_rejection`` of the good documents in its strata. ``alpha`` is split across the
    certificates (Bonferroni correction). The passing setting with the lowest loss is selected.

    Strata with too few labels to pass any test are ``pooled`` and share one guarantee. A stratum
    with no labels or no passing setting gets no certificate. Null is treated as its own stratum.
    Null labels are ignored, and duplicate rows count once. The labelled documents are assumed to be
    independent samples from their strata.
    """
    df = docs.select("doc_id", "text", col(stratum).alias("stratum"))
    df = join_labels(df, labels, "quality")
    labelled_df = store(_with_signals(df, "stratum", "doc_id", "label").distinct())
    is_training = in_fold(0, 4)
    proposal = _propose_cutoffs(labelled_df.filter(is_training))
    if not proposal:
        return literal_table(docs.sparkSession, [], CERTIFICATES_SCHEMA)
    counts_df = store(
        _count_holdout_outcomes(
            labelled_df.filter(~is_training & ~_base_failed()), proposal
        )
    )
    min_samples = risk_control.min_sample_size(
        max_false_rejection, alpha / max(counts_df.count(), 1)
    )
    pooled_df, n_tests = _pool_small_strata(counts_df, min_samples)
    certify_stratum = partial(
        _certify, proposal, max_false_rejection, alpha / max(n_tests, 1)
    )

    def certify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            certify_cached, rows = cache(certify_stratum), zip(
                *batch.to_pydict().values()
            )
            certified_rows = [
                (*row[:2], *result)
                for row in rows
                if (result := certify_cached(*row[2:]))
            ]
            if certified_rows:
                yield list(zip(*certified_rows))

    return store(map_batches(pooled_df, certify_batches, CERTIFICATES_SCHEMA))


def evaluate_quality(
    docs: DataFrame, certificates: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS``, ``base_failed``, ``failed_rules`` and ``kept``.

    Only the base rules apply to a stratum without a certificate. Null or empty text has no words
    and fails the base rules. Long texts are not truncated, and a ratio equal to its cutoff passes.
    Rows with null ids and duplicate rows each produce an output row. Extra columns are ignored, and
    empty input returns no rows.
    """
    evaluated_df = _apply_quality_rules(docs, certificates, stratum, "doc_id")
    return evaluated_df.select(
        "doc_id", *SIGNALS, "base_failed", "failed_rules", "kept"
    )


def drop_rejected(
    docs: DataFrame, certificates: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    No shuffle is needed unless the certificates table is too large to broadcast.
    """
    return (
        _apply_quality_rules(docs, certificates, stratum, row_struct())
        .filter("kept")
        .select("row.*")
    )


def _with_signals(
    docs: DataFrame, stratum: str, *passthrough_cols: Column | str
) -> DataFrame:
    stratum_col = col(stratum).cast("string").alias("stratum")
    # The generator blocks predicate pushdown, which would otherwise recompute each text's signals.
    return docs.select(
        *passthrough_cols, stratum_col, inline(array(compute_signals(sanitize_text())))
    )


def _base_failed() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _signal_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Return the median of the highest-gain cutoffs for each rule that reaches ``_MIN_GAIN``."""
    buckets = array(*(ceil(_signal_ratio(rule) * _CUTOFF_STEPS) for rule in RULES))
    eligible_df = labelled_df.filter((col("label") == 0) | ~_base_failed())
    histogram_df = (
        eligible_df.select(posexplode(buckets), "label")
        .groupBy("pos", "col", "label")
        .count()
    )
    bucket_gains = np.zeros((len(RULES), _CUTOFF_STEPS + 1), np.int64)
    for rule, bucket, is_good, count in histogram_df.collect():
        bucket_gains[rule, bucket] += (
            -_FALSE_REJECTION_COST * count if is_good else count
        )
    cutoff_gains = bucket_gains.sum(axis=1, keepdims=True) - bucket_gains.cumsum(axis=1)
    proposal = {}
    for rule, gains in zip(RULES, cutoff_gains):
        if gains.max() >= _MIN_GAIN:
            best_buckets = np.flatnonzero(gains == gains.max())
            proposal[rule] = int(best_buckets[len(best_buckets) // 2]) / _CUTOFF_STEPS
    return proposal


def _count_holdout_outcomes(
    holdout_df: DataFrame, proposal: Mapping[str, float]
) -> DataFrame:
    """Aggregate the holdout set into ``_COUNT_COLUMNS`` per stratum."""
    rejection_conditions = [
        array_max(
            array(
                *(
                    _signal_ratio(rule) > cutoff * slack
                    for rule, cutoff in proposal.items()
                )
            )
        )
        for slack in SLACK_FACTORS
    ]
    is_good = col("label") == 1
    conditions = [
        is_good,
        *(
            in_class & is_rejected
            for in_class in (is_good, ~is_good)
            for is_rejected in rejection_conditions
        ),
    ]
    count_cols = (
        count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    )
    return holdout_df.groupBy("stratum").agg(*count_cols)


def _pool_small_strata(counts_df: DataFrame, min_samples: int) -> tuple[DataFrame, int]:
    """Replace the counts of small strata with their pooled totals; also return the number of tests."""
    is_small = col("good") < min_samples
    sum_cols = (F.sum(when(is_small, col(name))) for name in _COUNT_COLUMNS)
    n_large, n_small, *totals = counts_df.agg(
        count_if(~is_small), count_if(is_small), *sum_cols
    ).first()
    count_cols = (
        when(is_small, n).otherwise(col(name)).alias(name)
        for name, n in zip(_COUNT_COLUMNS, totals)
    )
    return counts_df.select(
        "stratum", is_small.alias("pooled"), *count_cols
    ), n_large + (n_small > 0)


def _certify(
    proposal: Mapping[str, float],
    max_rate: float,
    chance: float,
    good: int,
    *rejected: int,
) -> tuple | None:
    """Return the best certified cutoffs with their counts and bound, or None if no setting passes."""
    false_rejections = rejected[: len(SLACK_FACTORS)]
    true_rejections = rejected[len(SLACK_FACTORS) :]
    n_certified = risk_control.count_certified_settings(
        false_rejections, good, max_rate, chance
    )
    if not n_certified:
        return None
    best = max(
        range(n_certified),
        key=lambda i: (
            true_rejections[i] - _FALSE_REJECTION_COST * false_rejections[i],
            i,
        ),
    )
    cutoffs = {rule: cutoff * SLACK_FACTORS[best] for rule, cutoff in proposal.items()}
    return (
        cutoffs,
        good,
        false_rejections[best],
        risk_control.clopper_pearson_upper_bound(false_rejections[best], good, chance),
    )


def _stratum_key(stratum: str) -> Column:
    """Build a null-safe join key, so the null stratum matches only itself."""
    return concat_ws("=", lit(""), col(stratum).cast("string")).alias("key")


def _apply_quality_rules(
    docs: DataFrame,
    certificates: DataFrame,
    stratum: str,
    passthrough_col: Column | str,
) -> DataFrame:
    signals_df = _with_signals(docs, stratum, passthrough_col).select(
        "*", _stratum_key("stratum")
    )
    cutoff_cols = (try_element_at("cutoffs", lit(rule)).alias(rule) for rule in RULES)
    cutoffs_df = certificates.select(_stratum_key("stratum"), *cutoff_cols)
    failed_rules = array_compact(
        array(*(when(_signal_ratio(rule) > col(rule), rule) for rule in RULES))
    )
    return (
        join_lookup(
            signals_df, cutoffs_df, ["key"], "left", docs.select(_stratum_key(stratum))
        )
        .withColumns({"base_failed": _base_failed(), "failed_rules": failed_rules})
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
