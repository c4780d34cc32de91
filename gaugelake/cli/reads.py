"""Commands that query the lake, the topic or a directory of exported tables."""

from __future__ import annotations

from datetime import UTC, datetime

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
from gaugelake.jobs import service
from gaugelake.jobs.analytics import run_analytics, run_sql
from gaugelake.jobs.compaction import build_partition_inventory
from gaugelake.jobs.platform import compute_zone_totals
from gaugelake.operators.reads import DAYS_ARG, LIMIT_ARG, COUNT_ARG
from gaugelake.plans.catalogue import PLANS

_SENSOR = option("sensor", help="the sensor's name")


def year_and_month(text: str) -> datetime:
    """Parse ``YYYY-MM`` into a datetime at the start of that month."""
    return datetime.strptime(text, "%Y-%m")


@command(
    lake_options,
    option(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets one CSV folder per report",
    ),
    option("--sensor", default="temperature", help="the sensor to count a month of"),
    option(
        "--month",
        type=year_and_month,
        metavar="YYYY-MM",
        help="by default the current one",
    ),
)
def analytics(call: Call) -> None:
    """Write and show the standard reports, and count curated rows overall and for a sensor-month."""
    args = call.args
    month = call.args.month or datetime.now(UTC)
    curated_path = call.lake.curated.path
    results = run_analytics(
        call.spark, curated_path, args.output, args.sensor, month.year, month.month
    )
    for name, result in results.items():
        print(name)
        result.show(truncate=False)


@command(
    option("statement", help="Spark SQL"), lake_options, topic_name_option, csv_option
)
def sql(call: Call) -> DataFrame:
    """Run SQL against the raw, curated, consumption and quarantine views."""
    return run_sql(call.args.statement, call.lake)


@command(lake_options)
def sensors(call: Call) -> list[str]:
    """List the sensor types in the curated zone."""
    return service.sensor_types(call.lake.curated)


@command(
    _SENSOR,
    option("--count", type=int, default=COUNT_ARG.default),
    option(
        "--memory",
        metavar="FOLDER",
        help="keeps the answer, so the next call reads only news",
    ),
    topic_options,
    rules_option,
)
def latest(call: Call) -> service.QueryResult:
    """Return a sensor's latest readings from the topic."""
    args = call.args
    return service.latest(call.topic, args.sensor, args.count, call.rules, args.memory)


@command(
    _SENSOR,
    option("--days", type=int, default=DAYS_ARG.default),
    lake_options,
    rules_option,
)
def stats(call: Call) -> service.QueryResult:
    """Return a sensor's daily statistics for its most recent dates with data."""
    return service.daily_stats(
        call.lake.curated, call.args.sensor, call.args.days, call.rules
    )


@command(
    _SENSOR,
    option("--limit", type=int, default=LIMIT_ARG.default),
    lake_options,
    rules_option,
)
def anomalies(call: Call) -> service.QueryResult:
    """Return a sensor's latest anomalies."""
    return service.anomalies(
        call.lake.curated, call.args.sensor, call.args.limit, call.rules
    )


@command(lake_options, csv_option)
def inventory(call: Call) -> DataFrame:
    """List the row count, time range and file statistics of each curated partition."""
    zone = call.lake.curated_domains
    return build_partition_inventory(zone.read(), zone.partition_by).orderBy(
        *zone.partition_by
    )


@command(lake_options, topic_name_option, csv_option)
def totals(call: Call) -> DataFrame:
    """Compute reading totals by sensor and zone."""
    return compute_zone_totals(call.lake).orderBy("sensor_type", "zone")


@command(
    option(
        "name",
        choices=PLANS,
        metavar="name",
        help="one of those that the plans command lists",
    ),
    option("tables", help="the folder of exported tables"),
    csv_option,
)
def plan(call: Call) -> DataFrame:
    """Run a predefined plan on a directory of exported tables."""
    return PLANS[call.args.name](call.spark, call.args.tables)


@command()
def plans(_: Call) -> dict[str, str | None]:
    """List the predefined plans."""
    return {name: plan_fn.__doc__ for name, plan_fn in PLANS.items()}
