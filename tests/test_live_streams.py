"""Tests for live tables and monitors across restarts and batch replays."""

from __future__ import annotations

from dataclasses import replace

import pytest

from gaugelake.streaming import monitors
from gaugelake.streaming.live_tables import (
    DeduplicatedReadings,
    LatestState,
    LiveWindows,
)
from gaugelake.streaming.runner import await_all
from tests.builders import MINUTES_PER_DAY, at, curated, data_files, payload, reading
from tests.comparing import assert_same_rows, sorted_rows
from tests.crashes import delete_last_commit

WEEKS_LATER = 30 * MINUTES_PER_DAY


def run_with_a_crash(start_query, feed, run, first_batch, second_batch):
    """Process ``first_batch``, replay it after a simulated crash, then process ``second_batch``."""
    feed.send(*first_batch)
    await_all(start_query(feed.readings(), run))
    delete_last_commit(run)
    await_all(start_query(feed.readings(), run))
    feed.send(*second_batch)
    await_all(start_query(feed.readings(), run))


def test_live_window_accepts_arbitrarily_late_readings(feed, lake, run):
    live_windows = LiveWindows(lake)
    first_batch = [payload(1, 20.0), payload(2, 30.0), payload(WEEKS_LATER)]
    run_with_a_crash(live_windows.start, feed, run, first_batch, [payload(3, 40.0)])
    columns = (
        "window_start",
        "avg_value",
        "max_value",
        "observation_count",
        "anomaly_count",
    )
    assert_same_rows(
        sorted_rows(live_windows.table.read(), *columns),
        [(at(0), 30.0, 40.0, 3, 1), (at(WEEKS_LATER), 20.0, 20.0, 1, 0)],
    )


def test_out_of_order_reading_is_counted_without_replacing_latest_value(
    feed, lake, run
):
    state = LatestState(lake)
    first_batch = [payload(10, 21.0), payload(10, 22.0, source=None)]
    second_batch = [payload(5, 23.0), payload(10, 24.0, source=None)]
    run_with_a_crash(state.start, feed, run, first_batch, second_batch)
    columns = ("source", "value", "readings")
    assert sorted_rows(state.read(), *columns) == [(None, 24.0, 2), ("site", 21.0, 2)]
    assert sorted_rows(state.lookup("site"), *columns) == [("site", 21.0, 2)]


def test_batch_writes_only_changed_keys_until_compaction(feed, lake, run):
    state = LatestState(lake, fold_every=3)
    row_counts = []
    all_site_payloads = [payload(source=f"site {n}") for n in range(500)]
    for batch in (all_site_payloads, [payload(1, source="site 7")]):
        feed.send(*batch)
        files_before = data_files(state.table.path)
        await_all(state.start(feed.readings(), run))
        assert files_before.items() <= data_files(state.table.path).items()
        row_counts.append(state.table.read().count())
    feed.send(payload(2, 30.0, source="site 7"))
    await_all(state.start(feed.readings(), run))
    assert [*row_counts, state.table.read().count()] == [500, 501, 500]
    assert sorted_rows(state.lookup("site 7"), "value", "readings") == [(30.0, 3)]
    with pytest.raises(ValueError, match="was not filled from"):
        state.start(feed.readings(), run.part("new"))


def test_deduplicates_across_restarts(feed, lake, run):
    deduplicated = DeduplicatedReadings(lake)
    first_batch = [
        payload(value=20, timestamp=5),
        payload(timestamp=-1),
        payload(timestamp=None),
    ]
    second_batch = [
        payload(timestamp=5, unit="K"),
        payload(timestamp=-2),
        payload(timestamp=None),
    ]
    run_with_a_crash(deduplicated.start, feed, run, first_batch * 2, second_batch)
    assert sorted_rows(deduplicated.table.read(), "timestamp_ms") == [
        (None,),
        (-2,),
        (-1,),
        (5,),
    ]


@pytest.mark.parametrize("kind", [LiveWindows, LatestState, DeduplicatedReadings])
def test_checkpoint_is_rejected_when_table_is_missing_its_batches(
    feed, lake, run, kind
):
    feed.send(payload())
    await_all(kind(lake).start(feed.readings(), run))
    with pytest.raises(ValueError, match="lacks batch 0"):
        kind(replace(lake, root=f"{lake.root}-new")).start(feed.readings(), run)


def collect_results_per_delivery(start_monitor, feed, *batches):
    """Restart the monitor for each batch and return its cumulative findings after each run."""
    findings = []
    for batch in batches:
        feed.send(*batch)
        monitor = start_monitor(feed.readings())
        await_all(monitor.query)
        findings.append(sorted_rows(monitor.findings()))
    return findings


def test_session_spans_restart_and_gap_of_exactly_ten_minutes(feed, lake, run):
    findings = collect_results_per_delivery(
        lambda readings_df: monitors.start_sessions(readings_df, lake, run),
        feed,
        [payload(0), payload(1, 40.0)],
        [payload(11), payload(23, source="other")],
    )
    assert findings == [[], [("site", at(0), at(11), 3, 1)]]


def test_alert_requires_two_sensors_and_is_finalized_by_normal_reading(feed, lake, run):
    findings = collect_results_per_delivery(
        lambda readings_df: monitors.start_alerts(readings_df, lake, run),
        feed,
        [payload(1, 40.0), *[payload(1, 40.0, source="repeats alone")] * 2],
        [payload(2, 92.0, sensor="humidity"), payload(7)],
        [payload(30)],
    )
    alert = ("site", at(0), 1, 1, 0, at(1))
    assert findings == [[], [alert], [alert]]


def test_deviation_detection_uses_per_source_baseline(spark, feed, lake, run):
    rows = [reading(value=20.0 + n % 2) for n in range(30)]
    rows += [reading(value=20.0 + n % 2, source="short") for n in range(29)]
    history_df = curated(spark, rows + [reading(source="constant")] * 30)
    findings = collect_results_per_delivery(
        lambda readings_df: monitors.start_deviations(
            readings_df, history_df, lake, run
        ),
        feed,
        [
            payload(value=25.0, source=name)
            for name in ("site", "short", "constant", "new")
        ],
        [payload(value=21.5), payload(value=16.0, timestamp=None)],
    )
    assert [[offset for _, offset, *_ in snapshot] for snapshot in findings] == [
        [0],
        [0, 5],
    ]
