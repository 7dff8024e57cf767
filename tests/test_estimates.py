"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from termlake.operators.estimates import (
    field_cardinalities,
    estimate_field_overlaps,
    estimate_frequent_values,
)
from termlake.queries import estimates
from termlake.queries import sql_parts as sql
from tests.support import collect_sorted_rows, get_sample_lake_path, fetch_sql_rows


@pytest.fixture(scope="module", params=["sample", "odd"])
def lake(request, odd_lake):
    return odd_lake if request.param == "odd" else get_sample_lake_path("sf0.01")


@pytest.fixture(scope="module")
def all_cells(lake):
    """Map each (feed, field) to its cells as (batch, value) pairs."""
    cells_by_field = defaultdict(list)
    statement = f"WITH {sql.ALL_CELLS} SELECT feed_name, field_name, processing_dttm, field_value FROM cells"
    for feed, field, batch, value in fetch_sql_rows(lake, statement):
        cells_by_field[feed, field].append((batch, value))
    return dict(cells_by_field)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_cardinalities(spark, lake, all_cells):
    rows = collect_sorted_rows(estimates.approx_field_cardinality(spark, lake))
    expected_keys = fetch_sql_rows(
        lake,
        f"WITH {sql.ALL_CELLS} SELECT DISTINCT feed_name, processing_dttm, field_name FROM vals",
    )
    assert [row[:3] for row in rows] == sorted(expected_keys)
    for feed, batch, field, count, batch_distinct, cumulative_distinct in rows:
        cells = all_cells.get((feed, field), [])
        batch_values = [value for cell_batch, value in cells if cell_batch == batch]
        assert count == len(batch_values)
        assert is_within_tolerance(batch_distinct, len(set(batch_values)))
        assert is_within_tolerance(
            cumulative_distinct,
            len({value for cell_batch, value in cells if cell_batch <= batch}),
        )


def test_frequent_values(spark, lake, all_cells):
    reported = {
        (field, value): stats
        for field, value, *stats in collect_sorted_rows(
            estimates.approx_frequent_values(spark, lake)
        )
    }
    for field in sql.PROFILED_FIELDS["specimens"]:
        counts = Counter(value for _, value in all_cells["specimens", field])
        for value, count in counts.items():
            if (field, value) in reported:
                estimate, total = reported.pop((field, value))
                assert total == counts.total()
                assert count >= 0.005 * total >= abs(estimate - count)
            else:
                assert count < 0.01 * counts.total()
    assert not reported


def test_value_lengths(spark, lake, all_cells):
    rows = collect_sorted_rows(estimates.approx_value_lengths(spark, lake))
    assert [row[:2] for row in rows] == sorted(all_cells)
    for feed, field, count, *percentiles, max_length in rows:
        lengths = sorted(len(value) for _, value in all_cells[feed, field])
        assert (count, max_length) == (len(lengths), lengths[-1])
        for percent, length in zip((50, 90, 99), percentiles):
            assert (
                100 * bisect_left(lengths, length)
                < percent * count
                <= 100 * bisect_right(lengths, length)
            )


def test_field_overlaps(spark, lake, all_cells):
    values = {
        field: {value.lower() for _, value in cells}
        for field, cells in all_cells.items()
    }
    similarities = {
        (row[:2], row[2:4]): row[4]
        for row in collect_sorted_rows(estimates.approx_field_overlap(spark, lake))
    }
    assert set(similarities) == {(a, b) for a in values for b in values if a[0] < b[0]}
    for (a, b), similarity in similarities.items():
        assert similarity == pytest.approx(
            len(values[a] & values[b]) / len(values[a] | values[b]), abs=0.05
        )


def test_sampled_dominance_is_deterministic_and_within_sampling_error(spark, lake):
    weights = defaultdict(dict)
    statement = "SELECT field_name, ontology_uri, sum(frequency)::BIGINT FROM matched GROUP BY ALL"
    for field, ontology, weight in fetch_sql_rows(
        lake, f"WITH {sql.SPECIMEN_CELLS}, {sql.MATCHED} {statement}"
    ):
        weights[field][ontology] = weight
    rows = collect_sorted_rows(estimates.sampled_dominant_ontology(spark, lake))
    assert rows == collect_sorted_rows(estimates.sampled_dominant_ontology(spark, lake))
    assert [field for field, *_ in rows] == sorted(sql.PROFILED_FIELDS["specimens"])
    for field, ontology, estimate in rows:
        max_weight = max(weights[field].values(), default=0)
        if ontology is None:
            assert estimate == 0 and max_weight < 200
        else:
            weight = weights[field][ontology]
            assert abs(estimate - weight) <= 15 * math.sqrt(weight) + 30
            assert weight >= max_weight - 22 * math.sqrt(max_weight)


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    def create_feed(start):
        value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'warm' ELSE string(id) END"
        return spark.range(start, start + 450_000).selectExpr(
            "id", f"{value_expr} AS v", "'1' AS processing_dttm"
        )

    assert is_within_tolerance(
        field_cardinalities(create_feed(0).drop("v")).first().total_distinct, 450_000
    )
    frequencies = dict(
        collect_sorted_rows(
            estimate_frequent_values(create_feed(0)),
            "field_value",
            "estimated_frequency",
        )
    )
    assert frequencies == pytest.approx({"hot": 150_000, "warm": 5_000}, abs=2_250)
    overlap_df = estimate_field_overlaps(
        {"a": create_feed(0).drop("v"), "b": create_feed(150_000).drop("v")}
    )
    assert overlap_df.first().similarity == pytest.approx(0.5, abs=0.05)
