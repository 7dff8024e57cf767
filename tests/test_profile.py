"""End-to-end tests for the profile job and its six result tables, covering reruns, backfills and restarts."""

from unittest.mock import patch

import pytest

from termlake.operators.matchers import CatalogMatcher, FreeTextMatcher
from termlake.plans.profile import ProfileOptions, Profiler
from termlake.plans.progress import Stage
from termlake.queries.profiles import profile_feed_batch
from termlake.sources.category import Category
from termlake.sources.tables import Run, Table, result_tables
from tests.support import catalog, list_data_files, create_df, collect_sorted_rows

FEED_SCHEMA = "organ string, note string, dose int, processing_dttm string"
ROWS_BY_FEED = {
    "labs": [
        ("liver", "ok", 1, "1"),
        ("liver", "ok", 2, "1"),
        ("Hepar", None, 3, "1"),
        ("mouse", "", 4, "1"),
        ("dust", "ok", 5, "1"),
        ("liver", "ok", 6, "3"),
        ("mouse", "ok", 7, "3"),
    ],
    "pets": [("mouse", "ok", 1, "2")],
}


def load_feed(category, feed_name, rows):
    feed = create_df(category.spark, FEED_SCHEMA, *rows)
    category.append(Table(f"{feed_name}_valid", feed.schema), feed)


def create_profiler(spark, feeds=ROWS_BY_FEED, **options):
    """Create a profiler for a new category containing only the given feeds."""
    category = Category.scratch(spark)
    for name, rows in feeds.items():
        load_feed(category, name, rows)
    classes = catalog(
        spark,
        ("c1", "BODY", "liver", ["hepar"], ["An organ."]),
        ("c2", "BODY", "organ"),
        ("c3", "TAXA", "mouse"),
    )
    return Profiler(
        category, CatalogMatcher(classes), options=ProfileOptions(**options)
    )


def collect_profile_results(profiler, feed_name="labs"):
    tables = result_tables(feed_name, profiler.source.feed(feed_name).schema)
    return {
        kind: collect_sorted_rows(profiler.category.read(table))
        for kind, table in tables.items()
    }


@pytest.fixture(scope="module")
def first_batch(spark):
    profiler = create_profiler(spark)
    profiler.profile_batch("labs", "1")
    return profiler


@pytest.fixture(scope="module")
def unbroken(spark):
    profiler = create_profiler(spark)
    profiler.backfill()
    return {name: collect_profile_results(profiler, name) for name in ROWS_BY_FEED}


def test_single_batch_populates_all_result_tables(first_batch):
    assert collect_profile_results(first_batch) == {
        "schema": [("labs", "organ", "", "PREF", "organ", "BODY", "organ", "", "1")],
        "instance": [
            ("labs", "organ", "Hepar", 1, "An organ.", "SYN", "hepar", "BODY", "", "1"),
            (
                "labs",
                "organ",
                "liver",
                2,
                "An organ.",
                "PREF",
                "liver",
                "BODY",
                "",
                "1",
            ),
            ("labs", "organ", "mouse", 1, "mouse", "PREF", "mouse", "TAXA", "", "1"),
        ],
        "dominant": [("labs", "organ", "BODY", "1")],
        "no_match": [
            (None, None, 3, "1"),
            (None, "", 4, "1"),
            *((None, "ok", dose, "1") for dose in (1, 2, 5)),
        ],
        "valid": [("organ", "liver", 2, "1")],
        "partial": [("organ", "Hepar", 1, "1"), ("organ", "mouse", 1, "1")],
    }


def test_profile_batch_is_idempotent(first_batch):
    initial_results = collect_profile_results(first_batch)
    first_batch.profile_batch("labs", "1")
    assert collect_profile_results(first_batch) == initial_results


def test_append_mode_duplicates_rows_on_rerun(spark, first_batch):
    profiler = create_profiler(spark, append=True)
    for _ in range(2):
        profiler.profile_batch("labs", "1")
    baseline = collect_profile_results(first_batch)
    # Partial matches are not deduplicated, and the second run reads a dictionary that already has each row twice.
    copies = {**dict.fromkeys(baseline, 2), "partial": 3}
    assert collect_profile_results(profiler) == {
        kind: [row for row in baseline[kind] for _ in range(copies[kind])]
        for kind in baseline
    }


def test_append_mode_writes_to_externally_created_table(spark):
    profiler = create_profiler(spark, append=True)
    table = f"{profiler.category.name}.labs_semantic_valid_match"
    spark.sql(
        f"CREATE TABLE {table} (processing_dttm string, frequency int, field_name string, field_value string)"
    )
    spark.sql(f"INSERT INTO {table} VALUES ('0', 9, 'organ', 'Hepar')")
    profiler.profile_batch("labs", "1")
    assert collect_sorted_rows(spark.table(table)) == [
        ("0", 9, "organ", "Hepar"),
        ("1", 2, "organ", "liver"),
    ]
    assert collect_profile_results(profiler)["partial"] == [("organ", "mouse", 1, "1")]


@pytest.mark.parametrize(
    ("feed_name", "batch"), [("", "1"), (None, "1"), ("labs", ""), ("labs", None)]
)
def test_missing_argument_raises_usage_error_without_creating_database(
    spark, category, feed_name, batch
):
    with pytest.raises(ValueError, match="usage"):
        Profiler(category, CatalogMatcher(catalog(spark))).profile_batch(
            feed_name, batch
        )
    assert not spark.catalog.databaseExists(category.name)


def test_empty_category_name_raises_usage_error(spark, odd_lake):
    with pytest.raises(ValueError, match="usage"):
        profile_feed_batch(spark, odd_lake, category="")


def test_free_text_matcher_populates_all_result_tables_from_embedded_terms(spark):
    rows = [
        ("dust", "Left hepar, swollen", 1, "1"),
        ("dust", "a mouse", 2, "1"),
        *[(None, "liver", 3, "1")] * 2,
    ]
    base_profiler = create_profiler(spark, {"labs": rows})
    profiler = Profiler(
        base_profiler.category, FreeTextMatcher(base_profiler.matcher.classes)
    )
    profiler.backfill()
    assert collect_profile_results(profiler) == {
        "schema": [("labs", "organ", "", "PREF", "organ", "BODY", "organ", "", "1")],
        "instance": [
            (
                "labs",
                "note",
                "Left hepar, swollen",
                1,
                "An organ.",
                "SYN",
                "hepar",
                "BODY",
                "",
                "1",
            ),
            ("labs", "note", "a mouse", 1, "mouse", "PREF", "mouse", "TAXA", "", "1"),
            ("labs", "note", "liver", 2, "An organ.", "PREF", "liver", "BODY", "", "1"),
        ],
        "dominant": [("labs", "note", "BODY", "1")],
        "no_match": [
            (None, None, 3, "1"),
            (None, None, 3, "1"),
            ("dust", None, 1, "1"),
            ("dust", None, 2, "1"),
        ],
        "valid": [("note", "liver", 2, "1")],
        "partial": [
            ("note", "Left hepar, swollen", 1, "1"),
            ("note", "a mouse", 1, "1"),
        ],
    }


def test_backfill_reprocesses_completed_batches_with_late_arriving_data(
    spark, unbroken
):
    profiler = create_profiler(spark, {"labs": ROWS_BY_FEED["labs"][1:], "pets": []})
    profiler.profile([Run("labs", "1"), Run("pets", "2"), Run("labs", "3")])
    load_feed(profiler.category, "labs", ROWS_BY_FEED["labs"][:1])
    load_feed(profiler.category, "pets", ROWS_BY_FEED["pets"])
    profiler.backfill()
    assert {
        name: collect_profile_results(profiler, name) for name in ROWS_BY_FEED
    } == unbroken

    files_after_backfill = list_data_files(profiler.category)
    profiler.backfill()
    assert list_data_files(profiler.category) == files_after_backfill


def test_dominant_ontologies_propagate_across_feeds_and_to_later_batches(unbroken):
    valid_matches = unbroken["labs"]["valid"]
    assert valid_matches == [
        ("organ", "liver", 1, "3"),
        ("organ", "liver", 2, "1"),
        ("organ", "mouse", 1, "3"),
    ]


def test_fallback_can_be_disabled(spark, unbroken):
    profiler = create_profiler(spark, fallback=False)
    assert profiler.profile_newest("pets") == "2"
    assert collect_profile_results(profiler, "pets")["partial"] == []
    assert unbroken["pets"]["partial"] == [("organ", "mouse", 1, "2")]


def test_backfill_matches_incremental_profiling(spark, unbroken):
    profiler = create_profiler(spark)
    for run in [("labs", "1"), ("pets", "2"), ("labs", "3")]:
        profiler.profile_batch(*run)
    assert {
        name: collect_profile_results(profiler, name) for name in ROWS_BY_FEED
    } == unbroken


def test_restart_resumes_interrupted_run_without_rewriting_files(spark, unbroken):
    profiler = create_profiler(spark)
    profiler.profile([Run("labs", "1"), Run("pets", "2")])
    profiler.profile([Run("labs", "3")], through=Stage.DICTIONARIES)
    files_before_restart = list_data_files(profiler.category)

    Profiler(profiler.category, profiler.matcher).backfill()
    files_after_restart = list_data_files(profiler.category)
    assert files_before_restart < files_after_restart
    assert collect_profile_results(profiler) == unbroken["labs"]

    Profiler(profiler.category, profiler.matcher).backfill()
    assert list_data_files(profiler.category) == files_after_restart


def test_partially_failed_stage_is_retried_without_duplicates(spark, unbroken):
    profiler = create_profiler(spark)
    with patch(
        "termlake.operators.indicators.partial_matches", side_effect=OSError
    ), pytest.raises(OSError):
        profiler.backfill()
    assert profiler.progress([Run("labs", "1")]) == {Run("labs", "1"): Stage.DOMINANCE}
    profiler.backfill()
    assert {
        name: collect_profile_results(profiler, name) for name in ROWS_BY_FEED
    } == unbroken


def test_rerun_that_fails_immediately_is_marked_incomplete(spark):
    profiler = create_profiler(spark)
    profiler.profile_batch("pets", "2")
    updated_profiler = Profiler(
        profiler.category, CatalogMatcher(catalog(spark, ("c9", "TOYS", "mouse")))
    )
    with patch(
        "termlake.plans.profile.schema_dictionary", side_effect=OSError
    ), pytest.raises(OSError):
        updated_profiler.profile_batch("pets", "2")
    updated_profiler.backfill(["pets"])
    assert collect_profile_results(updated_profiler, "pets")["dominant"] == [
        ("pets", "organ", "TOYS", "2")
    ]
