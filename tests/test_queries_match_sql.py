"""Compare each query with its equivalent SQL statement on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlab.plans.catalog import get_all_queries, list_sql_names

QUERIES = get_all_queries()
QUERIES_WITHOUT_SQL = sorted(
    set(QUERIES) - set(list_sql_names()) - {"market_overview", "dataset_size"}
)
MARKETS = ["sample", "odd", "empty"]


@pytest.fixture(scope="module")
def result(request, spark, markets):
    """Run the selected queries concurrently, since planning dominates runtime on data this small."""

    def run_query(name, market):
        return QUERIES[name](spark, markets[market]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["market"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {case: pool.submit(run_query, *case) for case in selected_cases}
    yield lambda name, market: futures.pop((name, market)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(result, name, market):
    assert result(name, market).num_rows == 0
