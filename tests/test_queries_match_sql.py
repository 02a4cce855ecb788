"""Tests that each registered query matches its equivalent SQL, where one is defined."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rosterlint.plans.registry import get_equivalent_sql, discover_queries
from tests.compare import assert_matches_sql

_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

# Scenario name -> (Spark session fixture, data directory fixture).
_SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_without_broadcast": ("shuffling_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=_SCENARIOS)
def comparisons(request) -> Iterator[dict[str, Future]]:
    """Run a scenario's selected comparisons concurrently, since each uses only a few cores."""
    spark, data_dir = map(request.getfixturevalue, _SCENARIOS[request.param])
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        query = _QUERIES[name]
        assert_matches_sql(query(spark, data_dir), get_equivalent_sql(query), data_dir)

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", _QUERIES)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
