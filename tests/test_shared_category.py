"""Tests that queries writing to shared tables can run against one category repeatedly and in any order."""

import shutil

import pyarrow.parquet as pq
import pytest

from termlake.queries import dictionaries, indicators, profiles
from termlake.sources.tables import DD_INSTANCE, DD_SCHEMA, DOMINANT_ONTOLOGY
from tests.support import assert_matches_sql, list_data_files

WRITERS = [
    (profiles.profile_feed_batch, None),
    (
        dictionaries.instance_dictionary_from_responses,
        dictionaries.INSTANCE_DICTIONARY_FROM_RESPONSES_SQL,
    ),
    (dictionaries.instance_dictionary, dictionaries.INSTANCE_DICTIONARY_SQL),
    (
        dictionaries.instance_dictionary_spans,
        dictionaries.INSTANCE_DICTIONARY_SPANS_SQL,
    ),
    (dictionaries.schema_dictionary, dictionaries.SCHEMA_DICTIONARY_SQL),
    (
        dictionaries.schema_dictionary_from_responses,
        dictionaries.SCHEMA_DICTIONARY_FROM_RESPONSES_SQL,
    ),
    (indicators.dominant_ontology, indicators.DOMINANT_ONTOLOGY_SQL),
]


@pytest.fixture(scope="module")
def shrunken_lake(odd_lake, tmp_path_factory):
    """Return the path to a copy of ``odd_lake`` with its catalog truncated to two classes."""
    lake_dir = shutil.copytree(odd_lake, tmp_path_factory.mktemp("shrunken") / "lake")
    pq.write_table(
        pq.read_table(lake_dir / "ontology_classes.parquet")[:2],
        lake_dir / "ontology_classes.parquet",
    )
    return str(lake_dir)


@pytest.mark.parametrize("order", [1, -1], ids=["profile first", "profile last"])
def test_writers_share_tables_without_leaving_stale_or_unexpected_rows(
    spark, category, odd_lake, shrunken_lake, order
):
    def run_and_verify(writers, lake):
        for query, expected_sql in writers:
            result_df = query(spark, lake, category)
            if expected_sql:
                assert_matches_sql(result_df, lake, expected_sql)

    run_and_verify(WRITERS[::order], odd_lake)
    other_feed_files = {
        path for path in list_data_files(category) if "feed_name=labs" in str(path)
    }
    run_and_verify(WRITERS[2:], shrunken_lake)
    assert other_feed_files and other_feed_files <= list_data_files(category)

    for table, writers in [(DD_INSTANCE, WRITERS[2:4]), (DD_SCHEMA, WRITERS[4:6])]:
        assert_matches_sql(
            category.read(table),
            shrunken_lake,
            " UNION ALL ".join(f"({sql})" for _, sql in writers),
        )
    dominant_ontology_sql = (
        f"SELECT * EXCLUDE (total_sum) FROM ({indicators.DOMINANT_ONTOLOGY_SQL})"
    )
    assert_matches_sql(
        category.read(DOMINANT_ONTOLOGY).filter("feed_name <> 'specimens'"),
        shrunken_lake,
        dominant_ontology_sql,
    )
    assert (
        not category.read(DOMINANT_ONTOLOGY).filter("feed_name = 'specimens'").isEmpty()
    )
