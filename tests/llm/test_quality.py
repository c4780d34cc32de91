"""Test quality signals against brute force and verify the thresholds' statistical guarantee."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from gaugelake.llm import queries
from gaugelake.llm.common import arrays
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.screening import quality, quality_signals, risk_control
from gaugelake.operators import lookups
from gaugelake.sources.literals import literal_table
from tests.comparing import sorted_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import collect_sorted_by_id, prose

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


def make_text_with_symbols(seed, interval):
    words = prose(seed, 40).split()
    return " ".join(word + "###" * (n % interval == 0) for n, word in enumerate(words))


def test_counts_and_base_rules_match_brute_force(spark, odd):
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = collect_sorted_by_id(
        queries.quality_verdicts(spark, odd.folder),
        *count_columns,
        "base_failed",
        "kept",
    )
    for text, (*counts, base_failed, is_kept) in zip(
        odd.column("text"), rows, strict=True
    ):
        assert tuple(counts) == quality_counts(text)
        assert base_failed == (counts[0] < 20 or 100 * counts[-1] > 30 * counts[0])
        assert not (base_failed and is_kept)


def test_calibrated_rules_reject_low_quality_text_missed_by_base_rules(
    spark, realistic
):
    verdicts = collect_sorted_by_id(
        queries.quality_verdicts(spark, realistic.folder), "base_failed", "kept"
    )
    labeled_verdicts = zip(realistic.label("quality"), verdicts)
    outcomes = [
        (label, is_kept)
        for label, (base_failed, is_kept) in labeled_verdicts
        if not base_failed
    ]
    assert outcomes.count((0, False)) >= max(20, 10 * outcomes.count((0, True)))
    assert outcomes.count((1, True)) >= 100 * outcomes.count((1, False))


def test_binomial_cdf_and_confidence_bound_are_exact():
    expected_cdf = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert risk_control.binomial_cdf(3, 40, 0.1) == pytest.approx(expected_cdf)
    assert risk_control.clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert risk_control.min_sample_size(0.05, 0.05) == 59
    assert [
        risk_control.count_certified_settings([0], n, 0.05, 0.05) for n in (0, 58, 59)
    ] == [0, 0, 1]


def test_setting_above_risk_limit_is_rarely_certified():
    error_rates = np.array([0.005, 0.03, 0.051, 0.052, 0.06])
    rng = np.random.default_rng(1)
    holdouts = (rng.random((400, 1)) < error_rates for _ in range(2000))
    certified_counts = [
        risk_control.count_certified_settings(h.sum(axis=0), 400, 0.05, 0.1)
        for h in holdouts
    ]
    assert np.mean(np.array(certified_counts) > 2) <= 0.1 and min(certified_counts) >= 1


@pytest.mark.parametrize(
    "room", [lookups.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_thresholds_are_calibrated_per_stratum(spark, monkeypatch, room):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", room)
    doc_specs = (
        [("prose", 1, 40)] * 300 + [("prose", 0, 1)] * 600 + [("code", 1, 1)] * 30
    )
    doc_specs += [("code", 1, 40)] * 270 + [("thin", 1, 40)] * 80 + [(None, 1, 40)] * 80
    rows = [
        (n, lang, make_text_with_symbols(n, interval))
        for n, (lang, _, interval) in enumerate(doc_specs)
    ]
    labels_df = literal_table(
        spark, enumerate(spec[1] for spec in doc_specs), "doc_id long, quality int"
    )
    certificates_df = quality.calibrate(
        literal_table(spark, rows, DOCUMENT_SCHEMA), labels_df
    )
    pooled_by_stratum = dict(sorted_rows(certificates_df, "stratum", "pooled"))
    assert pooled_by_stratum == {
        "prose": False,
        "code": False,
        None: True,
        "thin": True,
    }
    assert all(certificate.bound <= 0.05 for certificate in certificates_df.collect())

    strata = ["prose", "code", "thin", None, "unlabelled", ""]
    new_rows = [
        (n, lang, make_text_with_symbols(-n, 1)) for n, lang in enumerate(strata)
    ]
    verdicts_df = quality.evaluate_quality(
        literal_table(spark, new_rows, DOCUMENT_SCHEMA), certificates_df
    )
    assert collect_sorted_by_id(verdicts_df, "kept") == [
        False,
        True,
        False,
        False,
        True,
        True,
    ]


def test_calibration_supports_high_cardinality_strata(spark):
    row_id = col("id")
    is_high_quality = row_id % 5 > 0
    docs_df = spark.range(36_000).select(
        row_id.alias("doc_id"),
        when(row_id % 3 == 0, -1).otherwise(row_id).alias("site"),
        when(is_high_quality, make_text_with_symbols(1, 40))
        .otherwise(make_text_with_symbols(2, 1))
        .alias("text"),
        is_high_quality.cast("int").alias("quality"),
    )
    certificates_df = quality.calibrate(docs_df, docs_df, stratum="site")
    assert certificates_df.count() > 15_000
    assert sorted_rows(certificates_df.filter("NOT pooled"), "stratum") == [("-1",)]
    certified_df = docs_df.join(
        certificates_df, col("site") == col("stratum"), "left_semi"
    )
    filtered_df = quality.drop_rejected(certified_df, certificates_df, stratum="site")
    assert sorted_rows(filtered_df, "doc_id") == sorted_rows(
        certified_df.filter("quality = 1"), "doc_id"
    )


def test_ratio_equal_to_threshold_passes(spark):
    words = [f"w{n:04}" for n in range(20)]
    texts = [
        " ".join(words).replace("w", "#", symbol_count) for symbol_count in (10, 11)
    ]
    docs_df = literal_table(
        spark, [(n, "en", text) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    certificate = "en", False, {"symbols": 0.1}, 100, 0, 0.03
    verdicts_df = quality.evaluate_quality(
        docs_df, literal_table(spark, [certificate], quality.CERTIFICATES_SCHEMA)
    )
    assert collect_sorted_by_id(verdicts_df, "kept", "failed_rules") == [
        (True, []),
        (False, ["symbols"]),
    ]


@pytest.mark.parametrize("letter", "éжḁ𐐨")
def test_multibyte_uppercase_letter_counts_once_and_is_used_in_calibration(
    spark, letter
):
    lowercase_text = " ".join(letter * n for n in range(1, 26))
    rows = [
        (n, "xx", lowercase_text if n % 5 else lowercase_text.upper(), int(n % 5 > 0))
        for n in range(200)
    ]
    docs_df = literal_table(spark, rows, f"{DOCUMENT_SCHEMA}, quality int")
    verdicts_df = quality.evaluate_quality(docs_df, quality.calibrate(docs_df, docs_df))
    expected = [
        (0, True) if is_high_quality else (325, False) for *_, is_high_quality in rows
    ]
    assert collect_sorted_by_id(verdicts_df, "n_capitals", "kept") == expected


def test_window_ids_are_assigned_only_for_texts_with_candidate_repeats(monkeypatch):
    input_sizes, original_fn = [], arrays.numbered
    monkeypatch.setattr(
        arrays,
        "numbered",
        lambda keys: input_sizes.append(len(keys)) or original_fn(keys),
    )
    texts = Texts.of(pa.array([" ".join(map(str, range(1000))), "a " * 9]))
    assert quality_signals._compute_batch_signals(texts)[4].tolist() == [0, 9]
    assert [size for size in input_sizes if size > 9] == [1009]


def test_window_hash_collisions_are_not_counted_as_repeats(monkeypatch):
    texts = [
        prose(1, 30),
        f"{prose(2, 9)} {prose(1, 30)} {prose(2, 9)}",
        "",
        "a " * 9,
        "a b",
    ]
    monkeypatch.setattr(arrays, "scrambled", np.zeros_like)
    repeated_word_counts = quality_signals._compute_batch_signals(
        Texts.of(pa.array(texts))
    )[4]
    assert repeated_word_counts.tolist() == [quality_counts(text)[-1] for text in texts]
