"""Tests for selecting columns to profile, casting values to strings and computing value frequencies."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from termlake.operators.drift import value_drift
from termlake.operators.fields import (
    FieldEligibilityRule,
    schema_to_rows,
    profiled_fields,
    with_eligibility,
)
from termlake.operators.frequencies import (
    cells,
    summarize_columns,
    flatten_nested_cells,
    value_frequencies,
)
from tests.support import create_df, collect_sorted_rows, settings

MIXED_TYPES_SCHEMA = """id bigint, n int, small smallint, x double, f float, name string, tags array<string>,
    old_processing_dttm string, processing_dttm string"""


def test_measurements_nested_columns_and_load_timestamps_are_not_profiled(spark):
    assert profiled_fields(create_df(spark, MIXED_TYPES_SCHEMA)) == [
        "id",
        "small",
        "f",
        "name",
    ]


@pytest.mark.parametrize(
    "rule",
    [
        FieldEligibilityRule(),
        FieldEligibilityRule(skip_types=("bigint", "float")),
        FieldEligibilityRule(skip_types=()),
    ],
)
def test_eligibility_is_consistent_between_feed_and_field_listing(spark, rule):
    feed_df = create_df(spark, MIXED_TYPES_SCHEMA)
    eligible_df = with_eligibility(schema_to_rows(feed_df), rule).filter("eligible")
    assert [
        name
        for _, name in collect_sorted_rows(eligible_df, "field_position", "field_name")
    ] == rule.profiled(feed_df)


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("boolean", {True: "true", False: "false"}),
        ("date", {date(2024, 1, 31): "2024-01-31"}),
        ("decimal(9,2)", {Decimal("12.5"): "12.50", Decimal(0): "0.00"}),
        (
            "float",
            {
                170.0: "170.0",
                178.7: "178.7",
                1e7: "1.0E7",
                2e11: "2.0E11",
                1.5e-4: "1.5E-4",
            },
        ),
        (
            "float",
            {
                2.0**87: "1.5474251E26",
                -(2.0**90): "-1.2379401E27",
                2.0**-96: "1.2621775E-29",
            },
        ),
        ("float", {float("nan"): "NaN", float("-inf"): "-Infinity"}),
    ],
)
def test_casts_values_to_strings(spark, data_type, texts):
    feed_df = create_df(spark, f"v {data_type}, processing_dttm string", *texts.items())
    assert collect_sorted_rows(
        cells(feed_df), "processing_dttm", "field_value"
    ) == sorted((text, text) for text in texts.values())


def test_formats_timestamps_in_utc_regardless_of_session_time_zone(spark):
    rows = [
        (datetime(2024, 1, 31, 8, 5, 0, micros, timezone.utc), "1")
        for micros in (0, 120000)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        actual = collect_sorted_rows(
            cells(create_df(spark, "at timestamp, processing_dttm string", *rows)),
            "field_value",
        )
    assert actual == [("2024-01-31 08:05:00",), ("2024-01-31 08:05:00.12",)]


def test_frequencies_exclude_only_null_and_empty_values(spark):
    values = ["a", "a", "A", " ", "NULL", "it's", "", None]
    feed_df = create_df(
        spark,
        "v string, processing_dttm string",
        *((value, "1") for value in values),
        ("a", "2"),
    )
    assert collect_sorted_rows(
        value_frequencies(feed_df), "processing_dttm", "field_value", "frequency"
    ) == [
        ("1", " ", 1),
        ("1", "A", 1),
        ("1", "NULL", 1),
        ("1", "a", 2),
        ("1", "it's", 1),
        ("2", "a", 1),
    ]


def test_frequencies_preserve_special_and_reserved_column_names(spark):
    names = ["a-b-c", "field_name", "field_value", "order", "tick`mark", "x.y"]
    feed_df = spark.range(1).selectExpr(*["'v'"] * 7).toDF(*names, "processing_dttm")
    assert collect_sorted_rows(value_frequencies(feed_df), "field_name") == [
        (name,) for name in names
    ]


def test_frequencies_are_empty_without_profiled_columns(spark):
    assert (
        collect_sorted_rows(
            value_frequencies(
                create_df(spark, "n int, processing_dttm string", (1, "1"))
            )
        )
        == []
    )


def test_flattens_nested_cells_at_any_depth(spark):
    feed_df = create_df(
        spark,
        "visits array<struct<site: string, codes: array<bigint>>>, tags map<string, string>, processing_dttm string",
        (
            [{"site": "liver", "codes": [1, None, 1]}, None],
            [("k", "heart"), ("j", "")],
            "1",
        ),
        (None, None, "1"),
    )
    assert collect_sorted_rows(
        flatten_nested_cells(feed_df), "field_name", "field_value"
    ) == [
        ("tags", "heart"),
        ("visits.codes", "1"),
        ("visits.codes", "1"),
        ("visits.site", "liver"),
    ]


def test_summaries_include_blank_columns_and_break_ties_lexicographically(spark):
    feed_df = create_df(
        spark,
        "a string, b string, processing_dttm string",
        ("y", None, "1"),
        ("x", "", "1"),
    )
    assert collect_sorted_rows(summarize_columns(feed_df)) == [
        ("1", "a", 2, 0, 0, 2, "x", 1),
        ("1", "b", 2, 1, 1, 0, None, 0),
    ]


def test_drift_compares_with_previous_batch_even_if_all_null(spark):
    batches = {"1": "aaab", "2": "ac", "3": [None], "4": "a"}
    feed_df = create_df(
        spark,
        "v string, processing_dttm string",
        *((v, batch) for batch in batches for v in batches[batch]),
    )
    assert collect_sorted_rows(
        value_drift(feed_df), "processing_dttm", "new_values", "lost_values", "distance"
    ) == [
        ("2", 1, 1, 0.5),
        ("3", 0, 2, None),
        ("4", 1, 0, None),
    ]
