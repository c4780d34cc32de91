"""Compare every plan that is fully expressible in SQL with its reference query in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gaugelake.plans.catalogue import PLANS
from tests.comparing import assert_matches_sql

# Estimates, models and file sizes; tested elsewhere against brute-force results or expected bounds.
PLANS_WITHOUT_SQL = {
    "active_sources",
    "archive_republish",
    "clipped_baselines",
    "consumption_compaction",
    "daily_cycle_model",
    "lake_folder_inventory",
    "live_trigger_windows",
    "source_clusters",
    "source_lag_percentiles",
    "temperature_forecast",
    "value_percentiles",
}


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLANS_WITHOUT_SQL]
)
def test_plan_matches_reference_sql(
    spark, awkward_tables, sample_tables, empty_tables, name
):
    plan = PLANS[name]
    reference_sql = getattr(import_module(f"{plan.__module__}_sql"), name.upper())

    def assert_plan_matches(tables_dir):
        assert_matches_sql(
            plan(spark.newSession(), tables_dir), reference_sql, tables_dir
        )

    # Jobs this small leave most cores idle, so test the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        edge_case_future = pool.submit(assert_plan_matches, awkward_tables)
        sample_future = pool.submit(assert_plan_matches, sample_tables)
        empty_future = pool.submit(assert_plan_matches, empty_tables)
    edge_case_future.result()
    sample_future.result()
    empty_future.result()


@pytest.mark.parametrize("name", sorted(PLANS_WITHOUT_SQL))
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert PLANS[name](spark, empty_tables).collect() == []
