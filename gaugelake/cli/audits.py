"""Commands that run the audits and models on a live lake or topic rather than on exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugelake.cli.command import (
    Call,
    command,
    csv_option,
    lake_options,
    option,
    rules_option,
    topic_name_option,
    topic_options,
)
from gaugelake.models import baselines, daily_cycle, thresholds
from gaugelake.operators import (
    delays,
    duplicates,
    lateness,
    offsets,
    profiles,
    quality,
    series,
    windows,
    zones,
)
from gaugelake.operators.readings import decode_records, get_valid_readings

Audit = Callable[[DataFrame], DataFrame]

_OF_CURATED_ROWS: dict[str, Audit] = {
    "gaps": series.reporting_gaps,
    "frozen-values": series.stuck_runs,
    "episodes": series.anomaly_episodes,
    "copies": duplicates.duplicate_impact,
    "percentiles": profiles.value_percentiles,
    "active-sources": profiles.active_sources,
    "baselines": baselines.clipped_baselines,
    "daily-cycles": daily_cycle.fit_daily_cycles,
}
_OF_VALID_READINGS: dict[str, Audit] = {
    "by-hour": delays.hourly_lag,
    "by-source": delays.source_lag_percentiles,
    "losses": lateness.late_arrival_audit,
    "fast-clocks": lateness.fast_clocks,
    "settings": lambda readings: lateness.compute_lateness_tradeoff(
        lateness.compute_partial_windows(readings)
    ),
}
_OF_RECORDS: dict[str, Callable[[DataFrame, Call], DataFrame]] = {
    "faults": lambda records, call: quality.compute_reason_distribution(
        records, call.rules
    ),
    "flags": lambda records, call: quality.compute_flag_agreement(records, call.rules),
    "units": lambda records, call: quality.summarise_unit_usage(
        records, call.rule_table
    ),
    "sources": lambda records, call: quality.build_source_scorecard(
        records, call.rules
    ),
    "partitions": lambda records, _: offsets.summarise_partitions(records),
    "thresholds": lambda records, _: thresholds.learn_thresholds(
        decode_records(records)
    ),
}


@command(option("audit", choices=_OF_CURATED_ROWS), lake_options, csv_option)
def audit_history(call: Call) -> DataFrame:
    """Audit the curated zone for reporting gaps, sensor faults, anomaly episodes or baselines."""
    return _OF_CURATED_ROWS[call.args.audit](call.lake.curated.read())


@command(option("audit", choices=_OF_RECORDS), topic_options, rules_option, csv_option)
def audit_topic(call: Call) -> DataFrame:
    """Report data quality issues in topic records and the sources that produced them."""
    return _OF_RECORDS[call.args.audit](call.topic.read(), call)


@command(
    option("audit", choices=_OF_VALID_READINGS), topic_options, rules_option, csv_option
)
def audit_delays(call: Call) -> DataFrame:
    """Measure arrival lag on the topic and the impact of late data on windowed averages."""
    return _OF_VALID_READINGS[call.args.audit](
        get_valid_readings(call.topic.read(), call.rules)
    )


@command(lake_options, topic_name_option, csv_option)
def reconcile(call: Call) -> DataFrame:
    """Reconcile the raw and curated zones to find missing or duplicate readings."""
    raw_readings = zones.get_readable_raw_lines(call.lake.raw.read())
    return duplicates.reconcile_zones(raw_readings, call.lake.curated.read())


@command(lake_options, csv_option)
def roll_up(call: Call) -> DataFrame:
    """Compute hourly, daily and monthly rollups using only the consumption zone."""
    return windows.roll_up(call.lake.consumption.read())
