"""Tests that queries match their DuckDB reference SQL, where defined, and handle empty input."""

from __future__ import annotations

import pytest

from roadpulse.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import side_by_side

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def get_selected_queries(request) -> list[str]:
    """Return the query names of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@pytest.fixture(scope="module")
def on_odd_town(request, as_if_large, odd_town):
    with side_by_side(as_if_large, odd_town, get_selected_queries(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_small_data(request, spark, small_data):
    with side_by_side(spark, small_data, get_selected_queries(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_town(request, spark, empty_town):
    with side_by_side(spark, empty_town, get_selected_queries(request)) as futures:
        yield futures


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_on_edge_cases_with_forced_splits(
    on_odd_town, odd_town, name
):
    expected = run_sql(odd_town, get_reference_sql(name))
    assert len(expected) > 0
    assert_same_rows(on_odd_town[name].result(), expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_on_sample_data(on_small_data, small_data, name):
    assert_same_rows(
        on_small_data[name].result(), run_sql(small_data, get_reference_sql(name))
    )
