"""Test each query against its reference SQL, if it has any, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.sql_check import assert_matches_sql
from ticketmill.queries import get_query_catalog

QUERIES = get_query_catalog()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Queries that return rows even when all input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "class_counts": 1,
    "constraint_check": 12,
    "headline_findings": 2,
    "forecast_pending_cost": 4,
}


@pytest.fixture(scope="module")
def running(spark, request):
    """Yield futures for the selected tests' queries, run concurrently because a small query leaves most cores idle."""

    def run_query(name: str, snapshot_dir: str):
        return QUERIES[name](spark, snapshot_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["snapshot"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, snapshot): pool.submit(
            run_query, name, request.getfixturevalue(snapshot)
        )
        for name, snapshot in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(running, request, name, snapshot):
    actual = running[name, snapshot].result()
    assert actual.num_rows > 0
    assert_matches_sql(actual, REFERENCE_SQL[name], request.getfixturevalue(snapshot))


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(running, name, snapshot):
    assert running[name, snapshot].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
