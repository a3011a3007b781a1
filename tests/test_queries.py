"""Check that every query with a reference SQL statement returns exactly the same rows as it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tierseries.queries.registry import QUERIES, get_reference_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently and yield their futures, keyed by query name.

    On small datasets, each query spends most of its time waiting for its next Spark job.
    """
    query_names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_its_sql(name, results, data_dir):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
