"""Normalize street names from the pollers and the road network into a common join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    lower,
    regexp_replace,
    transform,
    trim,
)


def street_key(name: Column | str) -> Column:
    """Lowercase the name, collapse runs of spaces and underscores into a single space, and trim it."""
    return trim(regexp_replace(lower(name), "[ _]+", " "))


def street_keys(names: Column | str) -> Column:
    """Return the distinct street keys for an array of names, excluding null and empty keys."""
    return array_except(transform(names, street_key), lit(["", None]))
