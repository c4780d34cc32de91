"""Validate readings posted to the service and convert them to topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    map_contains_key,
    schema_of_variant,
    struct,
    unix_millis,
    when,
)

from gaugelake.functions.numerals import parse_double
from gaugelake.operators.json_objects import parse_json_objects
from gaugelake.operators.readings import encode_records
from gaugelake.rules import STANDARD_RULES, Rules, sensor_names

POSTED_SOURCE = "api"

# HTTP status code for each validation outcome.
HTTP_STATUS_CODES = {
    "accepted": 201,
    "invalid_body": 400,
    "missing_field": 400,
    "unknown_sensor": 422,
    "bad_value": 422,
}

# Non-string fields are parsed as their JSON text.
_BODY_SCHEMA = "sensor: string, value: string, unit: string"
_EMPTY_OBJECT_PATTERN = r"^\s*\{\s*\}"
_REQUEST_ID_HEADER = "request_id"


def validate_posts(posts: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each request's ``outcome``: ``accepted`` or its first validation error.

    ``sensor`` and ``value`` are null for rejected requests. Range checks are left to the ingest job.
    """
    return (
        _with_outcome(posts, rules)
        .select("request_id", "outcome", "sensor", "value")
        .distinct()
    )


def convert_posts_to_records(
    posts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build one topic record per accepted request, with the request ID in a header.

    The receipt time is used as the event time. ``request_id`` and ``received_at`` are retained.
    """
    accepted = (
        _with_outcome(posts, rules)
        .filter(col("outcome") == "accepted")
        .select("request_id", "received_at", "sensor", "value", "unit")
        .distinct()
    )
    request_id = col("request_id").cast("string").cast("binary")
    header = struct(lit(_REQUEST_ID_HEADER).alias("key"), request_id.alias("value"))
    payloads = accepted.select(
        "request_id",
        "received_at",
        "sensor",
        "value",
        "unit",
        unix_millis("received_at").alias("timestamp_ms"),
        lit(POSTED_SOURCE).alias("source"),
        lit(False).alias("anomaly"),
        array(header).alias("headers"),
    )
    return encode_records(payloads)


def extract_request_id() -> Column:
    """Extract the request ID from a record's ``headers``, or null if there is none."""
    matching_headers = F.filter(
        "headers", lambda header: header["key"] == _REQUEST_ID_HEADER
    )
    return get(matching_headers, 0)["value"].cast("string").try_cast("bigint")


def _with_outcome(posts: DataFrame, rules: Rules) -> DataFrame:
    unit = when(_has_field("unit"), col("object.unit")).otherwise("")
    parsed = parse_json_objects(posts, col("body"), _BODY_SCHEMA).withColumns(
        {"sensor": col("object.sensor"), "value": _parse_numeric_value(), "unit": unit}
    )
    outcome = (
        when(
            col("object").isNull() | col("body").rlike(_EMPTY_OBJECT_PATTERN),
            "invalid_body",
        )
        .when(~_has_field("sensor") | ~_has_field("value"), "missing_field")
        .when(
            ~col("sensor").isin(sensor_names(rules)).eqNullSafe(True), "unknown_sensor"
        )
        .when(col("value").isNull(), "bad_value")
        .otherwise("accepted")
    )
    is_accepted = col("outcome") == "accepted"
    return parsed.withColumn("outcome", outcome).withColumns(
        {name: when(is_accepted, col(name)) for name in ("sensor", "value")}
    )


def _has_field(name: str) -> Column:
    """Check whether the body has a field, reparsing only if its value could be a JSON null."""
    body = col("body")
    has_key = map_contains_key(from_json(body, "map<string, string>"), name)
    return col("object")[name].isNotNull() | (body.contains("null") & has_key)


def _parse_numeric_value() -> Column:
    """Parse ``value`` from a JSON number, boolean (1 or 0) or numeric string; otherwise null."""
    variant = from_json("body", "value variant")["value"]
    non_string_value = when(
        schema_of_variant(variant) != "STRING", variant.try_cast("double")
    )
    return coalesce(parse_double(col("object.value")), non_string_value)
