"""General-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, from_json, lit


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null, using a predicate that can be pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent expensive expressions from being re-evaluated.

    Catalyst inlines a regular column's expression into every filter that references it, and may push that
    filter below an aggregation. It does neither for the output of a generator such as ``explode``.
    """
    for name, column in columns.items():
        df = df.withColumn(name, explode(array(column)))
    return df
