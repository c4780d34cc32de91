"""Strict parsing of strings that should contain exactly one JSON object."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    size,
    struct,
    when,
)

_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_bad",
}

# Random field name that producers cannot guess.
_SENTINEL = f"_{secrets.token_hex(8)}"

# Literals that Spark parses as infinity in addition to Infinity and -Infinity.
_INFINITY_ALIASES = ("+INF", "-INF", "+Infinity")


def parse_json_objects(
    df: DataFrame, json_col: Column, fields_ddl: str, number: str | None = None
) -> DataFrame:
    """Parse ``json_col`` into an ``object`` struct of ``fields_ddl`` and add a ``mistyped`` flag.

    Malformed input never raises: ``object`` is null unless the input is exactly one complete JSON
    object. A field of the wrong type becomes null and sets ``mistyped`` without affecting other
    fields. The field named by ``number`` also accepts ``NaN``, ``Infinity`` and ``-Infinity``,
    quoted or unquoted, but no other spelling of them.
    """
    # from_json ignores anything after the first object and reports malformed JSON the same way as
    # an object whose fields are all mistyped. Wrapping the input in an array with a sentinel
    # detects both: the sentinel is the second element only after a single complete object. The
    # input can close the array, but cannot reopen it or forge the sentinel.
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), json_col, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, _bad string"
    )
    items = col("_frame")[_SENTINEL]
    is_well_formed = (size(items) == 2) & get(items, 1)[_SENTINEL]
    obj = get(items, 0).dropFields(_SENTINEL)
    is_mistyped = col("_frame._bad").isNotNull()
    if number:
        value = get(items, 0)[number]
        is_infinite = F.abs(value).eqNullSafe(float("inf"))
        raw_value = get_json_object(json_col, f"$.{number}")
        is_inf_alias = is_infinite & raw_value.isin(*_INFINITY_ALIASES).eqNullSafe(True)
        is_well_formed &= ~(
            is_infinite & json_col.rlike(rf'"{number}"\s*:\s*(\+|-?INF)')
        )
        obj = obj.withField(number, when(~is_inf_alias, value))
        is_mistyped = is_mistyped | is_inf_alias
    result_struct = struct(
        when(is_well_formed, obj).alias("object"), is_mistyped.alias("mistyped")
    )
    parsed_df = df.select(
        "*", from_json(wrapped_json, schema, _OPTIONS).alias("_frame")
    )
    # The generator blocks predicate pushdown, which would make every filter parse the JSON again.
    return parsed_df.select(*df.columns, inline(array(result_struct)))
