"""Tests for data quality reports and the jobs that standardize and quarantine feed rows."""

import pytest

from termlake.operators import quality
from termlake.operators.cover import greedy_ontology_cover
from termlake.operators.terms import term_index
from termlake.operators.records import BAD_FIELDS
from termlake.plans import cleaning
from tests.support import catalog, create_df, collect_sorted_rows

FEED_SCHEMA = (
    "id int, site string, `body.part` string, species string, processing_dttm string"
)


@pytest.fixture
def classes(spark):
    return catalog(
        spark,
        ("liver", "BODY", "liver", ["hepar"]),
        ("leg", "BODY", "lower leg", ["calf"]),
        ("nameless", "BODY", None, ["thing"]),
        ("mouse", "TAXA", "mouse"),
        ("calf", "TAXA", "Calf"),
    )


@pytest.fixture
def feed(spark):
    return create_df(
        spark,
        FEED_SCHEMA,
        *[(1, "north", "liver", "mouse", "1")] * 2,
        (2, "north", "HEPAR", "", "1"),
        (3, None, "mouse", "liver", "1"),
        (4, None, "calf", "dust", "1"),
        (5, "south", "thing", None, "1"),
        (6, "south", "dust", "dust", "2"),
    )


def test_scorecard_counts_each_row_once(feed, classes):
    scorecard_df = quality.field_scorecard({"f": feed}, term_index(classes)).filter(
        "field_name = 'species'"
    )
    assert collect_sorted_rows(scorecard_df) == [
        ("f", "1", "species", 2, 3, 0, 1, 0.75),
        ("f", "2", "species", 0, 0, 0, 1, 0.0),
    ]


def test_misplaced_values_include_swapped_cells_but_not_terms_in_both_ontologies(
    feed, classes
):
    assert collect_sorted_rows(
        quality.count_misplaced_values(feed, term_index(classes), "site")
    ) == [
        ("1", None, "body.part", "species", 1, 1),
        ("1", None, "species", "body.part", 1, 1),
    ]


def test_unmatched_values_come_only_from_fields_with_a_match_in_their_batch(
    feed, classes
):
    assert collect_sorted_rows(
        quality.find_unmatched_values(feed, term_index(classes))
    ) == [("1", "species", "dust", 1)]


def test_greedy_cover_counts_only_newly_covered_cells_per_ontology(feed, classes):
    cover = greedy_ontology_cover(feed, term_index(classes)).filter(
        "field_name = 'body.part'"
    )
    cover = collect_sorted_rows(
        cover, "pick_no", "ontology_uri", "new_cells", "covered_cells"
    )
    assert cover == [(1, "BODY", 5, 5), (2, "TAXA", 1, 6)]


def test_standardization_prefers_dominant_ontology_of_field(
    category, feed, classes, either_join
):
    standardized_df = cleaning.write_standardized(category, "f", feed, classes)
    assert standardized_df.dtypes == feed.dtypes
    assert collect_sorted_rows(standardized_df, "id", "`body.part`", "species") == [
        (1, "liver", "mouse"),
        (1, "liver", "mouse"),
        (2, "liver", ""),
        (3, "mouse", "liver"),
        (4, "lower leg", "dust"),
        (5, "thing", None),
        (6, "dust", "dust"),
    ]


def test_standardization_uses_dominant_ontology_of_each_batch(
    spark, category, classes, either_join
):
    rows = [("calf", "1"), *[("liver", "1")] * 2, ("calf", "2"), ("mouse", "2")]
    feed = create_df(spark, "v string, processing_dttm string", *rows)
    standardized_df = cleaning.write_standardized(category, "f", feed, classes)
    assert collect_sorted_rows(
        standardized_df.filter("v NOT IN ('liver', 'mouse')")
    ) == [("Calf", "2"), ("lower leg", "1")]


def test_every_row_is_either_clean_or_quarantined(category, feed, classes, either_join):
    clean_df, quarantined_df = cleaning.write_quality_split(
        category, "f", feed, classes
    )
    assert clean_df.columns == feed.columns
    assert collect_sorted_rows(clean_df, "id") == [(1,), (1,), (3,), (6,)]
    assert collect_sorted_rows(quarantined_df, "id", BAD_FIELDS) == [
        (2, "body.part"),
        (4, "body.part,species"),
        (5, "body.part"),
    ]


def test_reprocessing_corrected_batch_clears_its_quarantined_rows(
    category, feed, classes
):
    cleaning.write_quality_split(category, "f", feed, classes)
    clean_df, quarantined_df = cleaning.write_quality_split(
        category, "f", feed.filter("id = 1"), classes
    )
    assert collect_sorted_rows(clean_df, "id") == [(1,), (1,), (6,)]
    assert collect_sorted_rows(quarantined_df) == []


def test_quality_split_preserves_feed_columns_on_name_collision(
    spark, category, classes
):
    rows = [("dust", "iv", "none", "1"), ("liver", "oral", "some", "1")]
    feed = create_df(
        spark,
        "organ string, route string, bad_fields string, processing_dttm string",
        *rows,
    )
    clean_df, quarantined_df = cleaning.write_quality_split(
        category, "f", feed, classes
    )
    assert (collect_sorted_rows(clean_df), collect_sorted_rows(quarantined_df)) == (
        [rows[1]],
        [(*rows[0], "organ")],
    )
