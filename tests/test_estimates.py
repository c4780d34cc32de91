"""Test approximate percentiles and distinct counts against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from gaugelake.operators import profiles
from gaugelake.plans import analytics, topic
from gaugelake.plans.shared_sql import HISTORY, VALID
from tests.comparing import sorted_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["awkward_tables", "larger_tables"]
)


def query_exact_values(query, tables_dir):
    """Run a SQL query and return a dict of its last column, keyed by the other columns."""
    rows = (tuple(row.values()) for row in run_sql(query, tables_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def assert_percentiles(result_df, sorted_values, quantiles, relative_error):
    rows = sorted_rows(result_df)
    num_metrics = len(quantiles) + 1
    assert sorted(map(repr, sorted_values)) == sorted(
        repr(row[:-num_metrics]) for row in rows
    )
    for row in rows:
        values, (count, *estimates) = (
            sorted_values[row[:-num_metrics]],
            row[-num_metrics:],
        )
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = relative_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@parametrize_datasets
def test_value_percentiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    query = f"""WITH {HISTORY}
        SELECT sensor_type, year(event_time), month(event_time), list(value ORDER BY value)
        FROM history GROUP BY ALL"""
    result_df = analytics.value_percentiles(spark, tables_dir)
    assert_percentiles(
        result_df, query_exact_values(query, tables_dir), [0.01, 0.5, 0.95, 0.99], 0.001
    )


@parametrize_datasets
def test_lag_percentiles_are_within_rank_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    query = f"""WITH {VALID}
        SELECT source, list_sort(list(epoch_us(ingestion_ts) // 1000 - timestamp_ms))
        FROM dated GROUP BY ALL"""
    result_df = topic.source_lag_percentiles(spark, tables_dir)
    assert_percentiles(
        result_df, query_exact_values(query, tables_dir), [0.5, 0.95, 0.99], 0.005
    )


@parametrize_datasets
def test_active_source_counts_are_exact_at_low_cardinality(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    query = f"""WITH {HISTORY}
        SELECT grain, date_trunc(grain, event_time)::DATE,
            [count(*), count(DISTINCT source), count(DISTINCT source) FILTER (is_anomaly)]
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM history)
        WHERE source IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    rows = sorted_rows(analytics.active_sources(spark, tables_dir))
    assert {row[:2]: list(row[2:]) for row in rows} == query_exact_values(
        query, tables_dir
    )


def test_active_source_counts_are_within_five_percent_at_high_cardinality(spark):
    num_sources = 100_000
    readings_df = spark.range(2 * num_sources).select(
        (col("id") % num_sources).cast("string").alias("source"),
        (col("id") % 10 == 0).alias("is_anomaly"),
        lit(2026).alias("year"),
        lit(5).alias("month"),
        when(col("id") < num_sources, 1).otherwise(2).alias("day"),
    )
    *_, monthly_row = sorted_rows(profiles.active_sources(readings_df))
    assert monthly_row[:3] == ("month", date(2026, 5, 1), 2 * num_sources)
    assert monthly_row[3:] == pytest.approx((num_sources, num_sources / 10), rel=0.05)
