"""Compare a DataFrame with the result of a DuckDB reference query over a corpus."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpora import Corpus


def assert_matches_sql(df: DataFrame, query: str, corpus: Corpus) -> None:
    """Assert that types and rows match for the columns returned by the SQL query."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus.folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query).to_arrow_table()
    actual_df = df.select(expected.column_names)
    assert actual_df.limit(0).toArrow().schema.types == expected.schema.types
    assert_same_rows(
        sorted_rows(actual_df), [tuple(row.values()) for row in expected.to_pylist()]
    )
