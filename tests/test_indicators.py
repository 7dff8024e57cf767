"""Tests for dominant ontology selection and the valid, partial and no-match indicators."""

from termlake.operators import indicators
from termlake.operators.dominance import dominance_periods, dominant_ontologies
from termlake.operators.indicators import ValidityLookback, DominanceScope
from tests.support import (
    dictionary,
    make_dictionary_row,
    create_df,
    collect_sorted_rows,
)


def get_accepted_rows(df, scope=DominanceScope.ANY_FIELD):
    return indicators.filter_accepted_rows(df, dominant_ontologies(df), scope)


def valid(df, scope=DominanceScope.ANY_FIELD):
    return indicators.valid_matches(get_accepted_rows(df, scope))


def compute_verdicts(df, lookback=ValidityLookback.ALL_RUNS):
    return indicators.classify_matches(df, dominant_ontologies(df), memory=lookback)


def test_dominance_ranks_by_total_frequency_and_breaks_ties_by_uri(spark):
    df = dictionary(
        spark,
        *[make_dictionary_row("a", "B", frequency=2**31)] * 2,
        *(make_dictionary_row(value, "A") for value in "bcd"),
        make_dictionary_row("a", "Z", field_name="tied"),
        make_dictionary_row("b", "Y", field_name="tied"),
    )
    dominant_rows = collect_sorted_rows(
        dominant_ontologies(df), "field_name", "ontology_uri", "total_sum"
    )
    assert dominant_rows == [("tied", "Y", 1), ("x", "B", 2**32)]


def test_ontology_regaining_dominance_starts_new_period(spark):
    df = dictionary(
        spark,
        *(make_dictionary_row("a", uri, ts=ts) for ts, uri in zip("1245", "AABA")),
    )
    periods = collect_sorted_rows(
        dominance_periods(dominant_ontologies(df)),
        "from_ts",
        "to_ts",
        "ontology_uri",
        "run_count",
    )
    assert periods == [("1", "4", "A", 2), ("4", "5", "B", 1), ("5", None, "A", 1)]


def test_valid_matches_require_exact_preferred_label_and_are_deduplicated(spark):
    df = dictionary(
        spark,
        make_dictionary_row("a"),
        make_dictionary_row("a"),
        make_dictionary_row("B", preferred_label="b"),
        make_dictionary_row("c", preferred_type="SYN"),
    )
    assert collect_sorted_rows(valid(df), "field_value") == [("a",)]


def test_cross_field_dominance_applies_from_its_run_onward_unless_scoped_to_own_field(
    spark, either_join
):
    df = dictionary(
        spark,
        *(
            make_dictionary_row("main", "A", frequency=9, ts=ts, preferred_type="SYN")
            for ts in "123"
        ),
        *(make_dictionary_row("minor", "B", ts=ts) for ts in "123"),
        make_dictionary_row("other", "B", feed_name="g", ts="2", preferred_type="SYN"),
    )
    assert collect_sorted_rows(valid(df), "field_value", "ts") == [
        ("minor", "2"),
        ("minor", "3"),
    ]
    assert collect_sorted_rows(valid(df, DominanceScope.OWN_FIELD)) == []


def test_previously_valid_value_is_not_partial_unless_lookback_is_current_run(
    spark, either_join
):
    synonym_rows = {
        ts: make_dictionary_row("a", ts=ts, preferred_type="SYN") for ts in "13"
    }
    df = dictionary(
        spark,
        synonym_rows["1"],
        synonym_rows["1"],
        make_dictionary_row("a", ts="2"),
        synonym_rows["3"],
    )
    assert collect_sorted_rows(
        indicators.partial_matches(compute_verdicts(df)), "ts"
    ) == [("1",), ("1",)]
    assert collect_sorted_rows(
        indicators.partial_matches(compute_verdicts(df, ValidityLookback.CURRENT_RUN)),
        "ts",
    ) == [("1",), ("1",), ("3",)]


def test_falls_back_to_distinct_accepted_rows_only_when_run_has_no_partial_matches(
    spark,
):
    df = dictionary(
        spark,
        make_dictionary_row("a"),
        make_dictionary_row("a"),
        make_dictionary_row("a", ts="2"),
        make_dictionary_row("b", ts="2", preferred_type="SYN"),
    )
    partial_df = indicators.partial_matches_with_fallback(compute_verdicts(df))
    assert collect_sorted_rows(partial_df, "ts", "field_value", "fallback") == [
        ("1", "a", True),
        ("2", "b", False),
    ]


def test_strict_indicators_report_least_severe_reason_per_value(spark):
    df = dictionary(
        spark,
        make_dictionary_row("foreign", "Z"),
        make_dictionary_row("alias", preferred_type="SYN"),
        make_dictionary_row("CASE", preferred_label="case"),
        make_dictionary_row("both", preferred_type="SYN", frequency=5),
        make_dictionary_row("both"),
    )
    indicators_df = indicators.strict_indicators(df, dominant_ontologies(df))
    assert collect_sorted_rows(
        indicators_df, "field_value", "frequency", "indicator", "reason"
    ) == [
        ("CASE", 1, "partial", "spelling"),
        ("alias", 1, "partial", "synonym"),
        ("both", 5, "valid", "none"),
        ("foreign", 1, "partial", "other_ontology"),
    ]


def test_masking_nulls_matched_columns_per_batch_and_preserves_rows_and_types(spark):
    rows = [
        ("hit", 1, ["t"], "1"),
        ("miss", 2, None, "1"),
        ("miss", 2, None, "1"),
        ("hit", 3, [], "2"),
    ]
    feed_df = create_df(
        spark,
        "`dx.main` string, `a-b-c` bigint, tags array<string>, processing_dttm string",
        *rows,
    )
    matched_df = create_df(
        spark,
        "processing_dttm string, field_name string",
        ("1", "dx.main"),
        ("1", "A-B-C"),
    )
    masked_df = indicators.mask_matched(
        feed_df, ["1", "2"], indicators.batches_by_field(matched_df)
    )
    assert masked_df.dtypes == feed_df.dtypes
    assert collect_sorted_rows(masked_df) == [
        (None, 1, ["t"], "1"),
        (None, 2, None, "1"),
        (None, 2, None, "1"),
        ("hit", 3, [], "2"),
    ]
