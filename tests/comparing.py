"""Compare tables as multisets of rows, with a tolerance only for floating-point rounding."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugelake.sources.exports import SCHEMAS


def run_sql(statement: str, tables_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the exported tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in ("topic_records", *SCHEMAS):
            path = Path(tables_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, statement: str, tables_dir: str | Path
) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(statement, tables_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_python_rows(actual), _to_python_rows(expected))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_python_rows(table: pa.Table) -> Iterable[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _sort_key(row: Sequence) -> tuple:
    """Build a key that compares non-float values first, so rounding errors cannot misalign rows."""
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        (
            (1, math.isnan(value), 0 if math.isnan(value) else value)
            if isinstance(value, float)
            else (0,)
        )
        for value in row
    ]
    return (*exact_keys, *float_keys)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
