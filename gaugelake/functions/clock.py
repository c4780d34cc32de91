"""UTC date and time utilities.

Calculations use epoch microseconds, so results are independent of the Spark session time
zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    format_string,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# 9999-12-31T23:59:59.999Z, the maximum valid event time.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Spark's default timestamp format only has millisecond precision.
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of ``duration`` containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), micros(duration))


def micros_since_period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's microsecond offset within its epoch-aligned period of ``duration``."""
    return pmod(unix_micros(timestamp), lit(micros(duration)))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period of ``duration`` containing ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) - micros_since_period_start(timestamp, duration)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return call_function(
        "div", micros_since_period_start(timestamp, DAY), lit(micros(HOUR))
    ).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    first_day = unix_date(trunc(utc_date(timestamp), "month"))
    return timestamp_micros(first_day.cast("long") * micros(DAY))


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC ``year``, ``month`` and ``day`` partition columns for a timestamp."""
    date = utc_date(timestamp)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range to avoid overflow."""
    return when(millis.between(0, MAX_EPOCH_MILLIS), timestamp_millis(millis))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset; return null for other input."""
    pattern = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as UTC ``YYYY-MM-DDTHH:MM:SS``, appending six-digit microseconds if nonzero."""
    whole_seconds = format_string(
        "%sT%02d:%02d:%02d",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        floor_div(micros_since_period_start(timestamp, HOUR), micros(MINUTE)),
        floor_div(micros_since_period_start(timestamp, MINUTE), micros(SECOND)),
    )
    fraction = micros_since_period_start(timestamp, SECOND)
    with_fraction = concat(whole_seconds, format_string(".%06d", fraction))
    return when(fraction == 0, whole_seconds).when(fraction > 0, with_fraction)
