"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from roadpulse.plans import (
    dashboard,
    features,
    forecasts,
    indicators,
    jams,
    layers,
    live,
    network,
    online,
    places,
    quality,
    routing,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, excluding imported ones, in definition order."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    layers,
    live,
    dashboard,
    indicators,
    jams,
    quality,
    features,
    online,
    forecasts,
    network,
    places,
    routing,
)


def get_reference_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
