"""JSON serialization and strict parsing: input must be one well-formed object, with no coercion to numbers."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, struct, to_json

from roadpulse.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process, so that a payload cannot spoof the sentinel.
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, output_col: str, json_expr: str, schema: str
) -> DataFrame:
    """Parse ``json_expr`` into a struct column, which is null unless the input is exactly one JSON object.

    ``schema`` lists the struct's fields, as in ``a: string, b: double``. A field with a mismatched type, such
    as a quoted number, is null. Because ``from_json`` ignores trailing content, the input is wrapped in an
    array with a sentinel appended, and accepted only if it parses as two elements with the sentinel last.
    """
    wrapped_json = expr(
        f"""'[' || try_validate_utf8({json_expr}) || ',{{"{_END_SENTINEL}":0}}]'"""
    )
    elements = from_json(
        wrapped_json,
        f"array<struct<{schema}, {_END_SENTINEL}: int>>",
        _STRICT_JSON_OPTIONS,
    )
    ends_with_sentinel = f"array_size({output_col}) = 2 AND get({output_col}, 1).{_END_SENTINEL} IS NOT NULL"
    return evaluate_once(df, {output_col: elements}).withColumn(
        output_col, expr(f"if({ends_with_sentinel}, get({output_col}, 0), NULL)")
    )


def encode(*columns: str) -> Column:
    """Serialize ``columns`` as a UTF-8 JSON object, keeping null fields so that consumers receive every key."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return to_json(struct(*columns), options).cast("binary")
