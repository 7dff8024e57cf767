"""The streaming jobs, given late and repeated rows, and failing after a write but before Spark records it."""

import json
import re
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from termlake.operators.matchers import CatalogMatcher
from termlake.sources.stored import StoredTable
from termlake.sources.tables import (
    CLASS_RESPONSES,
    DOMINANT_ONTOLOGY,
    RECOMMENDER_RESPONSES,
)
from termlake.streaming import calls, dominance, feeds
from termlake.streaming.increments import run_available_now
from tests.support import (
    make_response_body,
    catalog,
    dictionary,
    make_dictionary_row,
    create_df,
    make_timestamp,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(spark, category, tmp_path):
    """Return a helper that appends DataFrames to landing directories and resumes a job from its checkpoint.

    With ``crash``, the job fails after its first write and is then restarted.
    """

    original_insert = StoredTable.insert

    def insert_then_fail(table, df, overwrite):
        original_insert(table, df, overwrite)
        raise OSError("made-up crash")

    def run_job(job, *input_dfs, crash=False):
        streams = []
        for i, df in enumerate(input_dfs):
            landing_dir = str(tmp_path / f"landing-{i}")
            df.write.mode("append").parquet(landing_dir)
            streams.append(spark.readStream.schema(df.schema).parquet(landing_dir))
        checkpoint_dir = str(tmp_path / "checkpoint")
        if crash:
            with patch.object(StoredTable, "insert", insert_then_fail):
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_available_now(job(*streams, category), checkpoint_dir)
        run_available_now(job(*streams, category), checkpoint_dir)

    return run_job


def values(spark, *rows):
    return create_df(spark, "v string, processing_dttm string", *rows)


def create_responses_df(spark, *rows):
    return create_df(spark, RECOMMENDER_RESPONSES.schema, *rows)


def test_late_rows_update_dominant_ontology_of_their_own_batch(
    spark, category, deliver
):
    matcher = CatalogMatcher(catalog(spark, ("1", "A", "a"), ("2", "B", "b")))

    def job(stream_df, category):
        return feeds.maintain_profile("f", stream_df, matcher, category)

    deliver(job, values(spark, ("a", "1"), ("b", "1"), ("a", "2"), ("dust", "2")))
    assert collect_sorted_rows(
        category.read(DOMINANT_ONTOLOGY), "ts", "ontology_uri"
    ) == [("1", "A"), ("2", "A")]

    deliver(job, values(spark, ("b", "1"), (None, "1")), crash=True)
    profile_df = feeds.current_profile(category, "f")
    assert collect_sorted_rows(
        profile_df, "processing_dttm", "field_value", "frequency", "indicator"
    ) == [
        ("1", "a", 1, "partial"),
        ("1", "b", 2, "valid"),
        ("2", "a", 1, "valid"),
    ]


def test_unknown_value_is_queued_only_in_its_first_micro_batch(
    spark, category, deliver
):
    def job(stream_df, category):
        return feeds.queue_unknown_values(
            "f", stream_df, catalog(spark, ("1", "A", "known")), category
        )

    deliver(job, values(spark, ("Dust", "1"), ("dust", "1"), ("KNOWN", "1"), ("", "1")))
    deliver(job, values(spark, ("DUST", "2"), ("lint", "0")), crash=True)
    deliver(job, values(spark, ("lint", "3")))
    assert collect_sorted_rows(category.read(feeds.unknown_values_table("f"))) == [
        ("v", "dust", 0),
        ("v", "lint", 1),
    ]


def test_running_dominance_ignores_duplicate_rows(spark, category, deliver):
    duplicate_row = make_dictionary_row("a", "A", frequency=3, ts="2")
    deliver(
        dominance.keep_running_dominance,
        dictionary(
            spark,
            duplicate_row,
            duplicate_row,
            make_dictionary_row("b", "B", frequency=2),
        ),
    )
    assert collect_sorted_rows(dominance.RUNNING_DOMINANCE.read(category)) == [
        ("f", "x", "A", 3, 5, "2")
    ]

    deliver(
        dominance.keep_running_dominance,
        dictionary(spark, duplicate_row, make_dictionary_row("c", "B", frequency=2)),
        crash=True,
    )
    assert collect_sorted_rows(dominance.RUNNING_DOMINANCE.read(category)) == [
        ("f", "x", "B", 4, 7, "2")
    ]


def test_failed_and_older_calls_do_not_overwrite_cached_response(
    spark, category, deliver
):
    first_batch_df = create_responses_df(
        spark,
        (1, "a", make_timestamp(5), 200, "[]"),
        (2, "b", make_timestamp(5), 200, make_response_body("b")),
    )
    second_batch_df = create_responses_df(
        spark,
        (3, "a", make_timestamp(0), 200, make_response_body("a")),
        (4, "a", make_timestamp(9), 500, "[]"),
        (5, "b", make_timestamp(5), 200, "[ ]"),
    )
    deliver(calls.keep_response_cache, first_batch_df)
    deliver(calls.keep_response_cache, second_batch_df, crash=True)
    cached_rows = collect_sorted_rows(
        calls.RESPONSE_CACHE.read(category), "input_text", "request_id", "response_json"
    )
    assert cached_rows == [("a", 1, "[]"), ("b", 5, "[ ]")]


def test_hourly_lookup_health_counts_late_and_duplicate_calls_once(
    spark, category, deliver
):
    duplicate_row = (1, "a", make_timestamp(3599), 200, "[]")
    deliver(
        calls.keep_lookup_health,
        create_responses_df(
            spark,
            duplicate_row,
            (2, "a", make_timestamp(10**7), 200, make_response_body("a")),
        ),
    )
    deliver(
        calls.keep_lookup_health,
        create_responses_df(
            spark, duplicate_row, (3, "a", make_timestamp(0), None, None)
        ),
        crash=True,
    )
    assert [row[1:] for row in collect_sorted_rows(calls.lookup_health(category))] == [
        (2, 1, 1, 0.5),
        (1, 0, 0, 0.0),
    ]


def test_late_class_call_with_earlier_event_time_replaces_existing_match(
    spark, category, deliver
):
    def create_class_responses_df(*seconds):
        rows = (
            (
                second,
                "c",
                make_timestamp(second),
                200,
                json.dumps({"prefLabel": f"at {second}"}),
            )
            for second in seconds
        )
        return create_df(spark, CLASS_RESPONSES.schema, *rows)

    def read_lookup_chain():
        return collect_sorted_rows(
            calls.LOOKUP_CHAIN.read(category), "request_id", "pref_label"
        )

    recommender_df = create_responses_df(
        spark,
        *(
            (
                second,
                "t",
                make_timestamp(second),
                200,
                make_response_body("t", link="c"),
            )
            for second in (49, 50, 50, 111)
        ),
    )
    deliver(
        calls.keep_lookup_chain,
        create_responses_df(spark),
        create_class_responses_df(110),
    )
    deliver(calls.keep_lookup_chain, recommender_df, create_class_responses_df())
    assert read_lookup_chain() == [(50, "at 110")]
    deliver(
        calls.keep_lookup_chain,
        create_responses_df(spark),
        create_class_responses_df(50, 171),
        crash=True,
    )
    assert read_lookup_chain() == [(49, "at 50"), (50, "at 50"), (111, "at 171")]


def test_read_calls_in_window_prunes_week_partitions(spark, category):
    slots = [5, 3 * calls.SLOTS_PER_WEEK - 1, 3 * calls.SLOTS_PER_WEEK]
    rows = [
        (slot, "c", None, None, None, slot, slot // calls.SLOTS_PER_WEEK)
        for slot in slots
    ]
    category.append(
        calls.CHAIN_CALLS, create_df(spark, calls.CHAIN_CALLS.schema, *rows)
    )
    window_calls_df = calls.read_calls_in_window(
        category, create_df(spark, calls.CHAIN_CALLS.schema, rows[2])
    )
    assert collect_sorted_rows(window_calls_df, "slot") == [(slots[1],), (slots[2],)]
    assert re.search(
        r"PartitionFilters: \[week#\w+ IN \((2,3|3,2)\)",
        get_query_plan(window_calls_df),
    )
