"""Check each query against its expected SQL, if it has any.

Each query runs on the sample tables, and on the edge-case ("odd") tables in a session that splits every group,
disables broadcast joins and uses a time zone with daylight saving time.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetpace.queries.catalog import load_expected_sql, get_named_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_EXPECTED_SQL = [
    name for name in get_named_queries() if load_expected_sql(name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, splitting_spark, sample_dir, odd_dir):
    """Yield futures for the selected comparisons, run concurrently since one small query leaves most cores idle."""
    setups = {"sample": (spark, sample_dir), "odd": (splitting_spark, odd_dir)}

    def compare(name, tables):
        session, data_dir = setups[tables]
        assert_matches_sql(
            get_named_queries()[name](session, data_dir),
            load_expected_sql(name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(comparisons, name, tables):
    comparisons[name, tables].result()
