"""Tests that every query expressible in SQL returns exactly the same rows as its reference SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from termlake import queries
from tests.support import assert_matches_sql, get_sample_lake_path

QUERIES = queries.get_queries_by_name()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
EXACT_QUERY_NAMES = sorted(
    name for name, statement in SQL_STATEMENTS.items() if statement
)


def test_only_estimates_and_models_lack_reference_sql():
    module_names = {
        QUERIES[name].__module__.rpartition(".")[2]
        for name in set(QUERIES) - set(EXACT_QUERY_NAMES)
    }
    assert module_names == {"estimates", "models"}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_lake):
    """Run the selected comparisons concurrently, because each is too small to use all cores."""

    def compare_with_sql(name, lake):
        lake_path = odd_lake if lake == "odd" else get_sample_lake_path("sf0.001")
        assert_matches_sql(
            QUERIES[name](spark, lake_path), lake_path, SQL_STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["lake"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake", ["sample", "odd"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name, lake):
    comparisons[name, lake].result()
