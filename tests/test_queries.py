"""Tests comparing each named query with its DuckDB reference SQL on edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewmill.plans.catalog import discover_queries
from tests.compare import Result, assert_matches_sql, get_reference_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield futures for the selected test cases. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, data_dir: str) -> Result:
        return Result.of(QUERIES[name](spark.newSession(), data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_query_matches_reference_sql(request, running, name, data):
    assert_matches_sql(
        running[name, data].result(),
        request.getfixturevalue(data),
        get_reference_sql(QUERIES[name]),
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
@pytest.mark.parametrize("data", ["empty_data"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    running, name, data
):
    assert running[name, data].result().rows == []
