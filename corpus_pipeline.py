"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the input columns, regardless of their names. Every stage
returns an empty DataFrame for empty input and processes long texts without truncation.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from gaugelake.llm.common.documents import read_table
from gaugelake.llm.common.tasks import store
from gaugelake.llm.dedup import exact, passages, simhash
from gaugelake.llm.queries import END_OF_DOCUMENT_ID
from gaugelake.llm.screening import quality
from gaugelake.llm.tokens import packing
from gaugelake.llm.tokens.vocabulary import Vocabulary
from gaugelake.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated per ``lang`` on the ``labels`` table.

    Null and empty texts are dropped. A null ``lang`` forms its own stratum, and a ratio equal to
    its threshold passes. Rows with null ids and duplicate rows are evaluated like any other row.
    """
    return quality.drop_rejected(
        docs, quality.calibrate(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null and empty texts are treated as equal. A null id is kept only if its group has no non-null
    id. If rows tie on both id and text, exactly one is kept.
    """
    return exact.drop_exact_duplicates(docs, keep_largest=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Null and blank texts share a cluster, and null ids sort last. Ties on id are broken by the
    smaller text hash, and exactly one copy of a duplicated row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that repeat at least 100 bytes of earlier text, and update ``n_chars``.

    Documents with no remaining text are dropped, but texts that were already null or empty are
    unchanged. Null ids sort last, ties on id are ordered by text hash, and identical rows are not
    deduplicated against each other.
    """
    deduped_df = passages.drop_duplicate_passages(docs, min_length=100)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Null or empty text yields a single end token.

    Returns one row per chunk with its token ``ids``; ``packing.assemble_sequences`` concatenates
    them. Rows with null ids and duplicate rows are all packed. Ties on length are ordered by hash.
    """
    chunks = packing.tokenize_and_chunk(docs, Vocabulary.load(), END_OF_DOCUMENT_ID)
    return packing.pack(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on an input directory. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
