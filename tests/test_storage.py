"""Tests for create, append, replace and upsert on a category's tables, and the maintenance jobs that use them."""

import json
import uuid
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from termlake.plans import maintenance
from termlake.sources import keyed
from termlake.sources.category import Category
from termlake.sources.keyed import KeyedTable
from termlake.sources.stored import StoredTable
from termlake.sources.tables import (
    CLASS_RESPONSES,
    DD_INSTANCE,
    INT,
    RUN,
    Run,
    Table,
    build_schema,
    no_match_table,
)
from tests.support import (
    catalog,
    list_data_files,
    dictionary,
    make_dictionary_row,
    create_df,
    make_timestamp,
    collect_sorted_rows,
)

PAIRS_TABLE = KeyedTable("pairs", build_schema(key=INT, value=INT), ("key",))


def read_stored_rows(category):
    return collect_sorted_rows(category.read(DD_INSTANCE), "ts", "field_value")


def reopen_category(category):
    """Reopen the category from its directory alone, simulating a new session without a metastore."""
    return Category(category.spark, f"later_{uuid.uuid4().hex}", category.folder)


def test_append_does_not_deduplicate_runs(spark, category):
    for _ in range(2):
        category.append(DD_INSTANCE, dictionary(spark, make_dictionary_row("a")))
    assert read_stored_rows(category) == [("1", "a"), ("1", "a")]


def test_replace_is_idempotent_and_does_not_rewrite_other_runs(spark, category):
    category.append(DD_INSTANCE, dictionary(spark, make_dictionary_row("kept")))
    other_run_files = list_data_files(category)
    category.append(
        DD_INSTANCE, dictionary(spark, make_dictionary_row("stale", ts="2"))
    )
    for _ in range(2):
        category.replace(
            DD_INSTANCE,
            dictionary(
                spark,
                make_dictionary_row("fresh", ts="2"),
                make_dictionary_row("stray"),
            ),
            [Run("f", "2")],
        )
    assert read_stored_rows(category) == [("1", "kept"), ("2", "fresh")]
    assert other_run_files < list_data_files(category)


@pytest.mark.parametrize("ts", ["007", "2024-01-31 08:05:00", "it's a/b=c\\%"])
def test_replace_with_empty_df_clears_run_for_any_partition_value(spark, category, ts):
    category.append(
        DD_INSTANCE,
        dictionary(
            spark,
            make_dictionary_row("kept", ts="7"),
            make_dictionary_row("stale", ts=ts),
        ),
    )
    assert (ts, "stale") in read_stored_rows(category)
    category.replace(DD_INSTANCE, dictionary(spark), [Run("f", ts)])
    assert read_stored_rows(category) == [("7", "kept")]


@pytest.mark.parametrize(
    "table",
    [DD_INSTANCE, DD_INSTANCE.unpartitioned()],
    ids=["partitioned", "unpartitioned"],
)
def test_rows_persist_across_sessions(spark, category, table):
    category.append(table, dictionary(spark, make_dictionary_row("a", ts="01")))
    reopened = reopen_category(category)
    assert read_stored_rows(reopened) == [("01", "a")]
    reopened.append(DD_INSTANCE, dictionary(spark, make_dictionary_row("b", ts="2")))
    assert read_stored_rows(reopened) == [("01", "a"), ("2", "b")]


@pytest.mark.parametrize("stored_by", [(), ("feed_name",), ("field_value",)], ids=str)
def test_replace_preserves_existing_partition_layout(spark, category, stored_by):
    rows = [
        make_dictionary_row("a"),
        make_dictionary_row("a"),
        make_dictionary_row("a", ts="2"),
        make_dictionary_row("gone", ts="3"),
        make_dictionary_row("z", feed_name="g", ts=None),
    ]
    category.append(
        replace(DD_INSTANCE, partition_by=stored_by), dictionary(spark, *rows)
    )
    dtypes_before = category.table("dd_instance").dtypes
    other_feed_files = {
        path for path in list_data_files(category) if "feed_name=g" in str(path)
    }
    for _ in range(2):
        category.replace(
            DD_INSTANCE,
            dictionary(spark, make_dictionary_row("c")),
            [Run("f", "1"), Run("f", "3")],
        )
    assert read_stored_rows(reopen_category(category)) == [
        (None, "z"),
        ("1", "c"),
        ("2", "a"),
    ]
    assert category.table(
        "dd_instance"
    ).dtypes == dtypes_before and other_feed_files <= list_data_files(category)


def test_new_run_in_unpartitioned_table_does_not_rewrite_files(spark, category):
    category.append(
        DD_INSTANCE.unpartitioned(), dictionary(spark, make_dictionary_row("a"))
    )
    files_before = list_data_files(category)
    category.replace(
        DD_INSTANCE,
        dictionary(spark, make_dictionary_row("b", ts="2")),
        [Run("f", "2")],
    )
    assert files_before < list_data_files(category)


@pytest.mark.parametrize(
    "has_folder", [True, False], ids=["in a folder", "in the warehouse"]
)
def test_replace_failure_after_truncate_does_not_lose_other_runs(
    spark, category, has_folder
):
    category = category if has_folder else Category(spark, category.name)
    category.append(
        DD_INSTANCE.unpartitioned(),
        dictionary(
            spark, make_dictionary_row("stale"), make_dictionary_row("kept", ts="2")
        ),
    )
    original_insert = StoredTable.insert

    def truncate_then_fail(table, df, overwrite):
        original_insert(table, df.filter("false"), overwrite)
        raise OSError("made-up crash")

    with patch.object(StoredTable, "insert", truncate_then_fail), pytest.raises(
        OSError
    ):
        category.replace(
            DD_INSTANCE,
            dictionary(spark, make_dictionary_row("fresh")),
            [Run("f", "1")],
        )
    retry_category = reopen_category(category) if has_folder else category
    for value in ("fresh", "fresher"):
        retry_category.replace(
            DD_INSTANCE, dictionary(spark, make_dictionary_row(value)), [Run("f", "1")]
        )
        retry_category.create(DD_INSTANCE)
        assert read_stored_rows(retry_category) == [("1", value), ("2", "kept")]


def test_externally_written_files_are_registered_with_existing_types(spark, category):
    external_df = dictionary(
        spark, make_dictionary_row("a", ts="01"), make_dictionary_row("b", ts="2")
    ).withColumn("frequency", F.lit(1))
    external_df.write.partitionBy("ts").parquet(f"{category.folder}/dd_instance")
    category.replace(
        DD_INSTANCE,
        dictionary(spark, make_dictionary_row("c", ts="2")),
        [Run("f", "2")],
    )
    assert read_stored_rows(category) == [("01", "a"), ("2", "c")]
    assert ("frequency", "int") in category.table("dd_instance").dtypes


def test_full_overwrite_is_rejected_for_table_partitioned_by_run(spark, category):
    category.append(DD_INSTANCE, dictionary(spark, make_dictionary_row("a")))
    for target_category in (category, reopen_category(category)):
        with pytest.raises(ValueError, match="another category"):
            target_category.overwrite(DD_INSTANCE.unpartitioned(), dictionary(spark))
    assert read_stored_rows(category) == [("1", "a")]


@pytest.mark.parametrize("stored_by", [None, (), RUN], ids=str)
def test_overwrite_small_runs_writes_only_changed_runs(
    spark, category, stored_by, either_join
):
    if stored_by is not None:
        category.create(replace(DD_INSTANCE, partition_by=stored_by))
    unchanged_row = make_dictionary_row("same", feed_name="g", ts="4")
    initial_df = dictionary(
        spark,
        make_dictionary_row("kept"),
        make_dictionary_row("stale", ts="2"),
        make_dictionary_row("gone", feed_name="h", ts="3"),
        unchanged_row,
    )
    maintenance.overwrite_small_runs(category, DD_INSTANCE, initial_df, initial_df)
    unchanged_files = {
        path for path in list_data_files(category) if "feed_name=g" in str(path)
    }
    updated_df = dictionary(spark, make_dictionary_row("fresh", ts="2"), unchanged_row)
    maintenance.overwrite_small_runs(
        category, DD_INSTANCE, updated_df, initial_df.filter("ts > '1'")
    )
    assert read_stored_rows(category) == [("1", "kept"), ("2", "fresh"), ("4", "same")]
    assert unchanged_files <= list_data_files(category)


def test_schema_evolves_when_feed_adds_and_drops_columns(spark, category):
    initial_df = create_df(spark, "`a-b` string, processing_dttm string", ("old", "1"))
    evolved_df = create_df(spark, "processing_dttm string, `x.y` bigint", ("2", 5))
    for feed_df in (initial_df, evolved_df):
        category.overwrite(no_match_table("f", feed_df.schema), feed_df)
    assert collect_sorted_rows(category.table("f_semantic_no_match")) == [
        (None, 5, "2"),
        ("old", None, "1"),
    ]


@pytest.mark.parametrize("partitioned", [True, False])
def test_feed_column_type_change_widens_to_string_without_data_loss(
    spark, category, partitioned
):
    batches = [
        ("dose bigint, gone int", 2**53 + 1, 7),
        ("dose double", 1.5),
        ("dose array<int>", [3]),
    ]
    for batch_id, (columns_ddl, *values) in enumerate(batches):
        feed_df = create_df(
            spark, f"{columns_ddl}, processing_dttm string", (*values, str(batch_id))
        )
        table = no_match_table("f", feed_df.schema)
        category = reopen_category(category)
        category.create(table if partitioned else table.unpartitioned())
        category.overwrite(table, feed_df)
    stored_rows = collect_sorted_rows(
        reopen_category(category).table("f_semantic_no_match")
    )
    assert stored_rows == [
        ("1.5", None, "1"),
        ("9007199254740993", 7, "0"),
        ("[3]", None, "2"),
    ]


def test_non_feed_column_type_change_raises_instead_of_truncating(spark, category):
    bigint_df = create_df(spark, "dose bigint", (1,))
    double_df = create_df(spark, "dose double", (1.5,))
    category.append(Table("doses", bigint_df.schema), bigint_df)
    for target_category in (category, reopen_category(category)):
        with pytest.raises(ValueError, match="dose as bigint, not double"):
            target_category.append(Table("doses", double_df.schema), double_df)


def test_upsert_inserts_and_updates_without_rewriting_files(spark, category):
    PAIRS_TABLE.upsert(
        category,
        create_df(spark, PAIRS_TABLE.schema, *((key, 0) for key in range(20_000))),
    )
    files_before = list_data_files(category)
    PAIRS_TABLE.upsert(
        category,
        create_df(
            spark, PAIRS_TABLE.schema, *((key, 1) for key in range(500, 20_001, 500))
        ),
    )
    assert collect_sorted_rows(PAIRS_TABLE.read(category)) == [
        (key, int(key > 0 == key % 500)) for key in range(20_001)
    ]
    assert files_before < list_data_files(category)
    assert collect_sorted_rows(
        PAIRS_TABLE.look_up(
            category, create_df(spark, "key int", (1,), (500,), (500,), (-1,))
        )
    ) == [(1, 0), (500, 1)]


def test_compaction_drops_superseded_versions_and_recovers_from_failure(
    spark, category, monkeypatch
):
    monkeypatch.setattr(keyed, "WRITES_PER_TIER", 2)
    for i in range(1, 7):
        updates_df = create_df(spark, PAIRS_TABLE.schema, (0, i), (i, i))
        if i == 5:
            with patch.object(category, "replace", side_effect=OSError), pytest.raises(
                OSError
            ):
                PAIRS_TABLE.upsert(category, updates_df)
        PAIRS_TABLE.upsert(category, updates_df)
    assert collect_sorted_rows(PAIRS_TABLE.read(reopen_category(category))) == [
        (0, 6),
        *((i, i) for i in range(1, 7)),
    ]
    assert collect_sorted_rows(
        category.read(PAIRS_TABLE.versions).filter("key = 0").distinct(), "value"
    ) == [(4,), (5,), (6,)]


def test_recompacting_dictionary_preserves_deduplicated_rows(spark, category):
    conflicting_rows = [
        make_dictionary_row("b", "A", preferred_type="SYN"),
        make_dictionary_row("b", "B", frequency=3),
    ]
    dictionary_df = dictionary(
        spark, make_dictionary_row("a"), make_dictionary_row("a"), *conflicting_rows
    )
    compacted_df = maintenance.compact_dictionary(category, dictionary_df)
    columns = ("field_value", "ontology_uri", "frequency", "copies", "conflicting")
    assert collect_sorted_rows(compacted_df, *columns) == [
        ("a", "O", 1, 2, False),
        ("b", "B", 3, 2, True),
    ]
    recompacted_df = maintenance.compact_dictionary(
        category, category.read(maintenance.COMPACTED_DICTIONARY)
    )
    assert collect_sorted_rows(recompacted_df, *columns) == [
        ("a", "O", 1, 1, False),
        ("b", "B", 3, 1, False),
    ]


@pytest.mark.parametrize(
    "loads", [["123"], ["3", "1", "23", "1"]], ids=["at once", "late and repeated"]
)
def test_current_dictionary_is_unaffected_by_load_order_or_replays(
    spark, category, loads
):
    rows_by_ts = {
        "1": [
            make_dictionary_row("a", "A", frequency=2),
            make_dictionary_row("a", "B", frequency=5),
            make_dictionary_row("gone"),
        ],
        "2": [make_dictionary_row("a", "C", ts="2")],
        "3": [make_dictionary_row("a", "D", ts="3", frequency=3)],
    }
    for load in loads:
        maintenance.merge_runs(
            category, dictionary(spark, *(row for ts in load for row in rows_by_ts[ts]))
        )
    assert collect_sorted_rows(maintenance.current_dictionary(category)) == [
        ("f", "x", "a", "1", "3", 3, 9, 3, "D"),
        ("f", "x", "gone", "1", "1", 1, 1, 1, "O"),
    ]


def test_refresh_catalog_preserves_parents_and_is_idempotent(spark, category):
    def make_class_json(label, ontology="O"):
        return json.dumps({"prefLabel": label, "links": {"ontology": ontology}})

    maintenance.STORED_CLASSES.upsert(
        category, catalog(spark, ("a", "O", "old", [], [], ["b"]), ("b", "O", "same"))
    )
    # The last two responses simulate failures: a missing ontology and truncated JSON.
    responses = [
        ("a", make_class_json("new")),
        ("c", make_class_json("added")),
        ("b", make_class_json("x")),
    ]
    responses += [("b", make_class_json("y", None)), ("a", "{")]
    responses_df = create_df(
        spark,
        CLASS_RESPONSES.schema,
        *(
            (n, uri, make_timestamp(n), 200, body)
            for n, (uri, body) in enumerate(responses)
        ),
    )

    changes_df = maintenance.refresh_catalog(category, responses_df)
    assert collect_sorted_rows(changes_df, "class_uri", "change_kind") == [
        ("a", "updated"),
        ("b", "kept"),
        ("c", "inserted"),
    ]
    classes = collect_sorted_rows(
        maintenance.STORED_CLASSES.read(category),
        "class_uri",
        "pref_label",
        "parent_uris",
    )
    assert classes == [("a", "new", ["b"]), ("b", "same", None), ("c", "added", None)]

    files_before = list_data_files(category)
    assert (
        collect_sorted_rows(
            maintenance.refresh_catalog(category, responses_df), "change_kind"
        )
        == [("kept",)] * 3
    )
    assert list_data_files(category) == files_before
