"""Tests for models against brute-force NumPy implementations or held-out readings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from gaugelake.models import baselines, climate_clusters
from gaugelake.models.climate_clusters import FEATURES, ClimateClusterModel
from gaugelake.models.forecast import HourlyForecastModel
from gaugelake.plans import learning, learning_sql
from gaugelake.rules import TEMPERATURE
from gaugelake.sources.exports import ExportReader
from gaugelake.sources.literals import literal_table
from tests.builders import at, curated, reading
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows, run_sql

CLIMATE_SCHEMA = "source string, " + ", ".join(
    f"{feature} double" for feature in FEATURES
)


def group_by_series(history, *columns):
    series = defaultdict(list)
    for source, sensor, *values in sorted_rows(
        history, "source", "sensor_type", *columns
    ):
        if source is not None and None not in values:
            series[source, sensor].append(values)
    return series


def clipped_by_brute_force(history):
    for key, rows in group_by_series(history, "value").items():
        if len(rows) < 30:
            continue
        inliers, passes = np.ravel(rows), 0
        while passes < 10:
            inlier_mask = (
                np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-6
            )
            if inlier_mask.all():
                break
            inliers, passes = inliers[inlier_mask], passes + 1
        yield *key, len(rows), len(inliers), passes, float(inliers.mean()), float(
            inliers.std(ddof=1)
        )


def cycles_by_brute_force(history):
    for key, rows in group_by_series(history, "event_time", "value").items():
        times, values = zip(*rows)
        if len({time.hour for time in times}) < 8 or len(set(values)) == 1:
            continue
        midnights = (
            time.replace(hour=0, minute=0, second=0, microsecond=0) for time in times
        )
        seconds = np.array(
            [(time - day).total_seconds() for time, day in zip(times, midnights)]
        )
        angle = 2 * np.pi * seconds / 86_400
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.sin(angle), np.cos(angle)]
        )
        coeffs = np.linalg.lstsq(design_matrix, values, rcond=None)[0]
        yield *key, len(rows), *coeffs.tolist(), float(
            np.sqrt(np.mean((design_matrix @ coeffs - values) ** 2))
        )


@pytest.mark.parametrize("tables", ["awkward_tables", "larger_tables"])
@pytest.mark.parametrize(
    ("plan", "brute_force"),
    [
        (learning.clipped_baselines, clipped_by_brute_force),
        (learning.daily_cycle_model, cycles_by_brute_force),
    ],
)
def test_model_matches_brute_force(spark, request, plan, brute_force, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = list(brute_force(ExportReader(spark, tables_dir).history()))
    assert expected
    assert_same_rows(sorted_rows(plan(spark, tables_dir)), expected)


@pytest.mark.parametrize("max_gathered", [35, 1000])
def test_sigma_clipping_is_consistent_for_long_and_short_series(spark, max_gathered):
    series = {
        "never settles": [20.0] * 40 + [4.0**power for power in range(3, 20)],
        "one spike": [20.1] * 40 + [90.0],
        "both sides": [20.0 + n / 10 for n in range(60)] + [-900.0, 80.0, 35.0],
        "constant": [0.1] * 30,
        "too short": [20.0] * 29,
    }
    rows = [
        reading(None, value, source=name) for name in series for value in series[name]
    ]
    history = curated(spark, rows)
    baselines_df = baselines.clipped_baselines(history, max_gathered=max_gathered)
    assert_same_rows(sorted_rows(baselines_df), clipped_by_brute_force(history))


def test_clusters_are_compact_and_deterministic(spark, larger_tables):
    clustered_df = learning.source_clusters(spark, larger_tables)
    assert_matches_sql(
        clustered_df.drop("cluster"), learning_sql.SOURCE_CLIMATES, larger_tables
    )

    rows = np.array(sorted_rows(clustered_df, "cluster", *FEATURES))
    labels = rows[:, 0].astype(int)
    means = rows[:, 1:]
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    assert np.sum(assigned_distances**2) <= np.sum(points**2) / 2

    rerun_df = learning.source_clusters(spark, larger_tables)
    assert sorted_rows(rerun_df, "source", "cluster") == sorted_rows(
        clustered_df, "source", "cluster"
    )


def test_model_with_high_within_cluster_variance_is_not_saved(
    spark, tmp_path, monkeypatch
):
    corners = [(str(n), *map(float, f"{n:03b}")) for n in range(8)]
    monkeypatch.setattr(climate_clusters, "_SEEDS", range(2))
    with pytest.raises(ValueError, match="ask for more groups"):
        ClimateClusterModel(spark, str(tmp_path)).fit(
            literal_table(spark, corners, CLIMATE_SCHEMA), 2
        )
    assert list(tmp_path.iterdir()) == []


def test_few_distinct_climates_get_one_cluster_each_and_new_source_gets_nearest(
    spark, tmp_path
):
    training_rows = [
        ("a", 20.0, 50.0, 1000.0),
        ("b", 20.0, 50.0, 1000.0),
        ("c", 30.0, 80.0, 1000.0),
    ]
    ClimateClusterModel(spark, str(tmp_path)).fit(
        literal_table(spark, training_rows, CLIMATE_SCHEMA)
    )
    climates_df = literal_table(
        spark, [*training_rows, ("new", 29.0, 75.0, 990.0)], CLIMATE_SCHEMA
    )
    assigned_df = ClimateClusterModel(spark, str(tmp_path)).assign(climates_df)
    assert sorted_rows(assigned_df, "source", "cluster") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("new", 1),
    ]


def test_forecast_beats_mean_baseline_on_held_out_readings(spark, larger_tables):
    forecasts_df = learning.temperature_forecast(spark, larger_tables)
    assert_matches_sql(
        forecasts_df.drop("forecast"), learning_sql.HOURLY_TEMPERATURES, larger_tables
    )

    (history,) = run_sql(
        """SELECT avg(value) AS mean, list(DISTINCT source) AS sources FROM archived_readings
        WHERE sensor_type = 'temperature' AND event_time < '2026-05-27'""",
        larger_tables,
    ).to_pylist()
    rows = sorted_rows(forecasts_df, "source", "actual", "forecast")
    assert np.isfinite([forecast for *_, forecast in rows]).all()
    actual, forecast = np.array(
        [row[1:] for row in rows if row[0] in history["sources"]]
    ).T
    assert len(actual) >= 300
    assert (
        np.abs(actual - forecast).mean()
        <= 0.7 * np.abs(actual - history["mean"]).mean()
    )


def test_forecast_respects_training_cutoff_and_handles_unseen_sources(spark, tmp_path):
    training_rows = [reading(-60, 20.0, source="a"), reading(-60, 30.0, source="b")]
    model = HourlyForecastModel(spark, str(tmp_path), TEMPERATURE)
    model.fit(
        curated(spark, [*training_rows, reading(0, 45.0, source="a")]), before=at(0)
    )
    source_hours = [("a", at(0)), ("new", at(0))]
    forecasts_df = model.predict(
        literal_table(spark, source_hours, "source string, hour_start timestamp")
    )
    assert_same_rows(
        sorted_rows(forecasts_df, "source", "forecast"), [("a", 20.0), ("new", 25.0)]
    )
