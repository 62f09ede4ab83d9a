"""Check that every query with reference SQL returns the same rows as that SQL, on sample and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from navlake.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql, get_physical_plan, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since each spends most of its time in single-threaded planning."""

    def compare(query_name, data_dir):
        result_df = QUERIES[query_name](spark, data_dir)
        return result_df, assert_matches_sql(
            result_df, get_reference_sql(query_name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], data_dirs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, data):
    result_df, rows = comparisons[name, data].result()
    assert rows or data == "awkward_dir", "Two empty results prove nothing."
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
