"""Tests for the query plan properties that determine performance on large feeds."""

import re

import pytest

from termlake.checkpoints import measure
from termlake.operators import matchers
from termlake.operators.dictionary import build_instance_dictionary
from termlake.operators.frequencies import value_frequencies
from termlake.operators.indicators import mask_matched
from termlake.operators.records import standardize_values
from termlake.operators.spans import annotate_texts
from termlake.queries.inputs import ResearchLake
from termlake.sources.call_logs import latest_successful_responses
from termlake.sources.category import build_key_filter
from termlake.sources.lake import read_batches
from termlake.sources.tables import DD_INSTANCE, RUN
from tests.support import get_query_plan, get_sample_lake_path

SHUFFLE_PATTERN = r"^\(\d+\) Exchange"
SCAN_PATTERN = r"^\(\d+\) Scan parquet"


@pytest.fixture
def lake(spark):
    return ResearchLake(spark, get_sample_lake_path("sf0.001"))


def count(pattern, plan):
    return len(re.findall(pattern, plan, re.MULTILINE))


def test_value_frequencies_uses_one_scan_and_one_shuffle(lake):
    plan = get_query_plan(value_frequencies(lake.feed("surveys")))
    assert (count(SCAN_PATTERN, plan), count(SHUFFLE_PATTERN, plan)) == (1, 1)
    assert "partial_count" in plan


@pytest.fixture
def dictionary_plans(lake, monkeypatch):
    """Return the query plan for each step of building one batch's instance dictionary."""
    plans = []
    monkeypatch.setattr(
        matchers, "measure", lambda df: plans.append(get_query_plan(df)) or measure(df)
    )
    dictionary_df = build_instance_dictionary(
        {"s": read_batches(lake.feed("specimens"), ["7"])}, lake.catalog_matcher()
    )
    return [*plans, get_query_plan(dictionary_df)]


def test_dictionary_pushes_down_batch_filter_and_prunes_unprofiled_columns(
    dictionary_plans,
):
    plan = "\n".join(dictionary_plans)
    assert count(r"^PushedFilters: .*EqualTo\(processing_dttm,7\)", plan) == 1
    assert "result_value" not in plan
    assert "Python" not in plan


def test_label_selection_shuffle_excludes_descriptions(dictionary_plans):
    (selection_plan,) = (
        plan for plan in dictionary_plans if "WindowGroupLimit" in plan
    )
    assert "LeftSemi" in selection_plan
    assert "description" not in selection_plan and "definitions" not in selection_plan


def test_run_filter_prunes_dictionary_partitions(category):
    category.create(DD_INSTANCE)
    plan = get_query_plan(
        category.read(DD_INSTANCE).filter(
            build_key_filter(RUN, [("f", "1"), ("g", "2")])
        )
    )
    assert count(r"^PartitionFilters: .*feed_name.*ts", plan) == 1


def test_column_masked_in_every_batch_is_pruned(lake):
    masked_df = mask_matched(
        lake.feed("specimens"), ["7", "8"], {"organism": {"7", "8"}, "diagnosis": {"7"}}
    )
    assert masked_df.dtypes == lake.feed("specimens").dtypes
    assert [
        count(f"^ReadSchema: .*{name}", get_query_plan(masked_df))
        for name in ("organism", "diagnosis")
    ] == [0, 1]


def test_masking_standardization_and_annotation_do_not_shuffle_feed(lake):
    feed = lake.feed("specimens")
    masked_df = mask_matched(feed, ["7", "8"], {"organism": {"7"}})
    for result_df in (
        masked_df,
        standardize_values(feed, lake.classes()),
        annotate_texts(feed, "remark", [], lake.classes()),
    ):
        plan = get_query_plan(result_df)
        assert (count(SCAN_PATTERN, plan), count(SHUFFLE_PATTERN, plan)) == (1, 0)


def test_responses_are_deduplicated_map_side_and_parsed_once(lake):
    plan = get_query_plan(latest_successful_responses(lake.recommender_log()))
    assert count(r"row_number\(\), 1, Partial", plan) == 1
    assert count(r"from_json\(", plan) == 1
