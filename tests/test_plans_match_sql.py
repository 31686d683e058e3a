"""Check that every plan with a reference SQL query matches it on both the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bytetally.plans import catalogue
from bytetally.plans.sql import has_sql
from tests.compare import assert_same_rows, run_reference_sql

EXACT_PLANS = [name for name in catalogue() if has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a result future for each selected test. Small plans leave most cores idle, so several run concurrently."""

    def run_plan(name: str, data: str):
        return catalogue()[name](spark, data_dirs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(results, data_dirs, name, data):
    result = results[name, data].result()
    expected = run_reference_sql(data_dirs[data], name)
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", catalogue())
def test_plan_returns_no_rows_for_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == 0
