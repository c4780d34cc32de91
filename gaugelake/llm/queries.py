"""Queries that run each operator on a folder of tables and return compact per-document results.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for supervised
operators, ``labels.parquet`` (doc_id, quality, toxic). Large outputs, such as texts and token IDs,
are reduced to digests so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from gaugelake.llm.common.documents import in_fold, read_table, text_bytes
from gaugelake.llm.dedup import exact, passages, simhash
from gaugelake.llm.scoring import class_model, languages
from gaugelake.llm.screening import licenses, quality, toxicity
from gaugelake.llm.tokens import bpe, packing
from gaugelake.llm.tokens.vocabulary import Vocabulary

END_OF_DOCUMENT_ID = 0


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID as kept."""
    groups = exact.find_exact_duplicates(
        read_table(spark, folder, "documents"), keep_largest=True
    )
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, Vocabulary.load(), decode_again=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a class model trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 10)
    model = class_model.train(docs.filter(~held_out))
    return class_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    return languages.identify(docs, languages.train(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("languages").alias("n_languages"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of common license names and all detected license labels per document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        _join_distinct_labels(col("phrases.label")).alias("base_labels"),
        _join_distinct_labels(concat("phrases.label", "detections.label")).alias(
            "labels"
        ),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 100+ bytes; return counts and a digest of the remaining text."""
    return passages.find_duplicate_passages(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a grammar tuned on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's placement."""
    docs = read_table(spark, folder, "documents")
    chunks = packing.tokenize_and_chunk(docs, Vocabulary.load(), END_OF_DOCUMENT_ID)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes rules calibrated per language."""
    docs = read_table(spark, folder, "documents")
    return quality.evaluate_quality(
        docs, quality.calibrate(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")


QUERIES = (
    exact_copy_groups,
    near_copy_components,
    repeated_passage_removal,
    quality_verdicts,
    toxicity_scores,
    license_labels,
    class_model_scores,
    document_languages,
    bpe_round_trip,
    packed_sequences,
)
