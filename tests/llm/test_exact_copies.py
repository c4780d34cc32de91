"""Tests for exact deduplication: canonical row selection, hash collisions and data skew."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, substring, when

from gaugelake.llm import queries, queries_sql
from gaugelake.llm.dedup import exact
from gaugelake.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from gaugelake.session import session_settings
from tests.comparing import sorted_rows
from tests.llm.corpora import collect_sorted_by_id, documents, create_text_df
from tests.llm.sql import assert_matches_sql


def test_duplicate_groups_match_reference_sql(spark, odd):
    groups_df = queries.exact_copy_groups(spark, odd.folder)
    assert_matches_sql(groups_df, queries_sql.EXACT_DUPLICATE_GROUPS, odd)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, ["a", "A", "a", "a ", None, "", "A"] * 10)
    groups_df = find_exact_duplicates(
        docs, digest=lambda content: substring(content, 1, 0)
    )
    expected = [(0, 20), (1, 20), (0, 20), (3, 10), (4, 20), (4, 20), (1, 20)] * 10
    assert collect_sorted_by_id(groups_df, "keep_id", "group_size") == expected
    assert sorted_rows(groups_df.filter("kept"), "doc_id") == [(0,), (1,), (3,), (4,)]


def test_saturated_bitmap_does_not_change_results(spark, monkeypatch):
    docs = documents(spark, [str(n % 600) for n in range(1000)])
    expected = sorted_rows(find_exact_duplicates(docs))
    monkeypatch.setattr(exact, "_BITMAP_WORDS", 1)
    assert sorted_rows(find_exact_duplicates(docs)) == expected
    assert [size for *_, size, _ in expected] == [2] * 400 + [1] * 200 + [2] * 400


def test_keeps_one_row_per_text_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
    ]
    docs = create_text_df(spark, rows)
    assert sorted_rows(drop_exact_duplicates(docs)) == [
        (None, "b"),
        (1, "a"),
        (2, None),
    ]
    assert sorted_rows(drop_exact_duplicates(docs, keep_largest=True)) == [
        (None, "b"),
        (2, None),
        (2, "a"),
    ]


def test_skewed_group_is_distributed_across_partitions(spark):
    text = when(col("id") % 3 == 0, "same").otherwise(col("id").cast("string"))
    docs = spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, no_aqe_conf):
        rows = (
            find_exact_duplicates(docs)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    duplicates = [row for row in rows if row.text == "same"]
    assert {(row.keep_id, row.group_size) for row in duplicates} == {(0, 3000)}
    assert sum(row.kept for row in rows) == 6001
    assert max(Counter(row.task for row in duplicates).values()) < 1000
