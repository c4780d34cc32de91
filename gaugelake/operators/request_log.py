"""Validate and answer a log of read requests in one batch. Requests are deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from gaugelake.functions.clock import period_index
from gaugelake.operators.ordering import with_running_aggregate
from gaugelake.operators.readings import RECORD_ID, recency_sort_keys
from gaugelake.operators.reads import (
    DAYS_ARG,
    LIMIT_ARG,
    get_readings_by_key,
    get_latest_anomalies,
    get_latest_daily_stats,
)
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names

ROUTES = ("sensors", "latest", "stats", "anomalies")

# Size of the time blocks that split each sensor's timeline across tasks.
_REPLAY_BLOCK = timedelta(minutes=10)


def validate_requests(requests: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each request's ``outcome`` (``ok`` or its first error) and effective ``row_limit``."""
    return (
        _with_outcome(requests, rules)
        .select("request_id", "outcome", "row_limit")
        .distinct()
    )


def answer_stats_requests(
    requests: DataFrame, curated: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the daily statistics for each valid ``stats`` request."""
    ranked_results = get_latest_daily_stats(
        curated, sensor_names(rules), DAYS_ARG.greatest
    )
    return _join_results_to_requests(
        ranked_results, _get_accepted_requests(requests, "stats", rules)
    ).select(
        "request_id",
        "date",
        "sensor_type",
        "record_count",
        "avg_value",
        "min_value",
        "max_value",
    )


def answer_anomaly_requests(
    requests: DataFrame, curated: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the latest anomalies for each valid ``anomalies`` request."""
    ranked_results = get_latest_anomalies(
        curated, sensor_names(rules), LIMIT_ARG.greatest
    )
    responses = _join_results_to_requests(
        ranked_results, _get_accepted_requests(requests, "anomalies", rules)
    )
    return responses.select("request_id", "place", "sensor_type", "value", "event_time")


def answer_latest_requests(
    requests: DataFrame, records: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the latest record as of the time each valid ``latest`` request was received.

    This as-of join avoids joining requests directly to records. Both are reduced to distinct
    timestamps and unioned into one timeline per sensor, where a running max tracks the latest record.
    """
    accepted_requests = (
        _get_accepted_requests(requests, "latest", rules)
        .select("request_id", "sensor", col("received_at").alias("instant"))
        .distinct()
    )
    arrivals = (
        get_readings_by_key(records, sensor_names(rules))
        .groupBy(
            col("sensor_key").alias("sensor"), col("ingestion_ts").alias("instant")
        )
        .agg(
            F.max(struct(*recency_sort_keys(), "value", "event_time")).alias("arrival")
        )
    )
    request_times = accepted_requests.select("sensor", "instant").distinct()
    is_request = col("arrival").isNull()
    timeline = with_running_aggregate(
        arrivals.unionByName(request_times, allowMissingColumns=True),
        "newest",
        F.max,
        "arrival",
        groups=["sensor"],
        order=["instant", is_request],
        block=period_index("instant", _REPLAY_BLOCK),
    )
    responses = accepted_requests.join(
        timeline.filter(is_request), ["sensor", "instant"]
    )
    record_cols = (f"newest.{name}" for name in (*RECORD_ID, "value", "event_time"))
    return responses.select("request_id", "sensor", *record_cols)


def _with_outcome(requests: DataFrame, rules: Rules) -> DataFrame:
    route, sensor = col("route"), col("sensor")
    row_limit = when(route == "stats", DAYS_ARG.from_text(col("days_arg"))).when(
        route == "anomalies", LIMIT_ARG.from_text(col("limit_arg"))
    )
    is_invalid_limit = col("row_limit").isNull()
    outcome = (
        when(_is_null_or_not_in(route, ROUTES), "unknown_route")
        .when(route == "sensors", "ok")
        .when(
            (route == "anomalies") & (sensor.isNull() | (sensor == "")),
            "missing_sensor",
        )
        .when(_is_null_or_not_in(sensor, tuple(sensor_names(rules))), "unknown_sensor")
        .when((route == "stats") & is_invalid_limit, "bad_days")
        .when((route == "anomalies") & is_invalid_limit, "bad_limit")
        .otherwise("ok")
    )
    return (
        requests.withColumn("row_limit", row_limit)
        .withColumn("outcome", outcome)
        .withColumn("row_limit", when(col("outcome") == "ok", col("row_limit")))
    )


def _is_null_or_not_in(column: Column, allowed_values: tuple[str, ...]) -> Column:
    return column.isNull() | ~column.isin(*allowed_values)


def _get_accepted_requests(requests: DataFrame, route: str, rules: Rules) -> DataFrame:
    return _with_outcome(requests.filter(col("route") == route), rules).filter(
        col("outcome") == "ok"
    )


def _join_results_to_requests(
    ranked_results: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    """Join each request to the top ``row_limit`` ranked results for its sensor."""
    distinct_requests = accepted_requests.select(
        "request_id", "sensor", "row_limit"
    ).distinct()
    join_condition = (col("sensor") == col("sensor_type")) & (
        col("place") <= col("row_limit")
    )
    # Safe to broadcast: the argument limits cap the results at 100 rows per configured sensor.
    return distinct_requests.join(broadcast(ranked_results), join_condition)
