"""Test every query with empty input, nulls, duplicate rows and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest

from gaugelake.llm import queries
from gaugelake.llm.__main__ import main
from gaugelake.llm.queries import QUERIES
from tests.llm.corpora import CLASHING_COLUMNS, DOCUMENT_SCHEMA, prose, write_corpus

DUPLICATE_ROW = {
    "doc_id": 1,
    "text": f"{prose(1, 30)} MIT License",
    "lang": "en",
    "source": "a",
}
ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    {**DUPLICATE_ROW, "text": prose(2, 30), "lang": None},
    {**DUPLICATE_ROW, "doc_id": None},
    {"doc_id": 2, "text": "", "lang": "de", "n_chars": 0},
    {},
]
LABELS = [
    {"doc_id": 1, "quality": 1, "toxic": 0},
    {"doc_id": 1, "quality": 0, "toxic": 1},
    {},
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], []).folder).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_row_and_ignores_extra_columns(
    spark, tmp_path_factory, query
):
    base_corpus = write_corpus(tmp_path_factory.mktemp("plain"), ROWS, LABELS)
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CLASHING_COLUMNS)]
    )
    rows = [row | dict.fromkeys(CLASHING_COLUMNS, "x") for row in ROWS]
    clashing_corpus = write_corpus(
        tmp_path_factory.mktemp("clashing"), rows, LABELS, schema
    )
    result = query(spark, base_corpus.folder).collect()
    assert Counter(row.doc_id for row in result) == {1: 3, None: 2, 2: 1}
    assert Counter(query(spark, clashing_corpus.folder).collect()) == Counter(result)


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.license_labels])
def test_query_plan_has_no_python_udfs(spark, odd, capsys, query):
    query(spark, odd.folder).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not any(
        op in plan for op in ("Python", "Arrow", "Pandas")
    )


def test_cli_writes_query_result(spark, tmp_path):
    output = str(tmp_path / "output")
    main(["license_labels", write_corpus(tmp_path, ROWS, LABELS).folder, output], spark)
    assert spark.read.parquet(output).where("labels = 'mit'").count() == 3
