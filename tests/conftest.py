"""Shared fixtures for the Spark session, categories and lakes."""

import pytest

from termlake.sources.category import Category
from tests.odd_lake import write_edge_case_lake
from tests.support import settings, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def category(spark):
    return Category.scratch(spark)


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory):
    return write_edge_case_lake(tmp_path_factory.mktemp("odd_lake"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large lookup tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")
