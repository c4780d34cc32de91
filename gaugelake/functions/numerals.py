"""Strict parsing of user-supplied numeric strings.

Spark's casts are more lenient than the service: they accept ``20F`` as a double and trim control
characters. Input is therefore validated with regular expressions before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"([0-9]++(\.[0-9]*+)?|\.[0-9]++)(e[+-]?[0-9]++)?"
_DECIMAL_OR_INFINITY_PATTERN = rf"(?i)^ *[+-]?({_DECIMAL_PATTERN}|inf|infinity) *\z"
_NAN_PATTERN = r"(?i)^ *[+-]?nan *\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and space padding; null if invalid or outside int32."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal, ``nan``, ``inf`` or ``infinity``, ignoring case; return null otherwise."""
    number = when(text.rlike(_DECIMAL_OR_INFINITY_PATTERN), text.try_cast("double"))
    return number.when(text.rlike(_NAN_PATTERN), float("nan"))
