"""Maintenance jobs for the stored dictionary and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from termlake.checkpoints import measure, pin
from termlake.operators import history
from termlake.operators.catalog import upsert_class_documents
from termlake.operators.dictionary import build_instance_dictionary
from termlake.operators.indicators import VALUE_KEY
from termlake.operators.joins import join_lookup
from termlake.operators.matchers import Matcher
from termlake.operators.spreading import repartition_by_salted_range
from termlake.sources.call_logs import class_documents
from termlake.sources.category import Category
from termlake.sources.keyed import KeyedTable
from termlake.sources.lake import read_batches
from termlake.sources.tables import (
    DD_INSTANCE,
    LONG,
    ONTOLOGY_CLASSES,
    TEXT,
    Run,
    Table,
    build_schema,
)

COMPACTED_DICTIONARY = Table("dd_instance_compacted", DD_INSTANCE.schema)

STORED_CLASSES = KeyedTable(
    ONTOLOGY_CLASSES.name, ONTOLOGY_CLASSES.schema, ("class_uri",)
)

CURRENT_DICTIONARY = KeyedTable(
    "current_dictionary",
    build_schema(
        **dict.fromkeys(VALUE_KEY, TEXT),
        first_ts=TEXT,
        last_ts=TEXT,
        run_count=LONG,
        total_frequency=LONG,
        last_frequency=LONG,
        ontology_uri=TEXT,
        runs=ArrayType(build_schema(ts=TEXT, frequency=LONG, ontology_uri=TEXT)),
    ),
    VALUE_KEY,
)


def append_dictionary(
    category: Category, feed_name: str, df: DataFrame, matcher: Matcher
) -> None:
    """Append the value dictionary for the batches in ``df`` to ``dd_instance`` without checking for existing rows."""
    category.append(DD_INSTANCE, build_instance_dictionary({feed_name: df}, matcher))


def replace_dictionary(
    category: Category,
    feed_name: str,
    feed_df: DataFrame,
    batches: Sequence[str],
    matcher: Matcher,
) -> None:
    """Rerun matching for the batches and overwrite their rows in ``dd_instance``, removing any stale rows."""
    dictionary_df = build_instance_dictionary(
        {feed_name: read_batches(feed_df, batches)}, matcher
    )
    category.replace(
        DD_INSTANCE, dictionary_df, [Run(feed_name, batch) for batch in batches]
    )


def overwrite_small_runs(
    category: Category, table: Table, df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Overwrite the runs in ``runs_df`` with ``df``, leaving other runs unchanged, and return ``df``.

    Intended for thousands of small runs. Partitioning by run would create many small files, so a missing table is
    created partitioned by feed. Only runs whose rows differ from the stored rows are written.
    """
    key_cols, df = list(table.partition_by), pin(df)
    category.create(replace(table, partition_by=("feed_name",)))
    new_df = df.select(*table.columns)
    clustered_table = replace(table, clustered=True)
    if not category.has_files(table):
        category.append(
            clustered_table, repartition_by_salted_range(new_df, "feed_name")
        )
        return df
    existing_df = join_lookup(
        category.read(table), runs_df.select(key_cols).distinct(), key_cols, "left_semi"
    ).select(*table.columns)
    changed_keys = measure(
        existing_df.exceptAll(new_df)
        .union(new_df.exceptAll(existing_df))
        .select(key_cols)
        .distinct()
    )
    if not changed_keys.is_empty:
        category.replace_many(
            clustered_table,
            repartition_by_salted_range(
                join_lookup(new_df, changed_keys, key_cols, "left_semi"), *key_cols
            ),
            changed_keys.rows,
        )
    return df


def compact_dictionary(category: Category, dictionary_df: DataFrame) -> DataFrame:
    """Deduplicate by run, field and value into ``dd_instance_compacted`` and return the rows with their copy counts."""
    deduplicated_df = pin(history.deduplicate_dictionary(dictionary_df))
    category.overwrite(COMPACTED_DICTIONARY, deduplicated_df)
    return deduplicated_df


def merge_runs(category: Category, dictionary_df: DataFrame) -> None:
    """Merge dictionary rows into ``current_dictionary``. Loads are idempotent and may arrive in any order.

    Each entry tracks its merged runs, so no run is counted twice and an interrupted load can be retried.
    A load reads only the entries for its own values and upserts those that changed.
    """
    existing_df = pin(
        CURRENT_DICTIONARY.look_up(category, dictionary_df.select(*VALUE_KEY))
    )
    existing_runs_df = existing_df.select(*VALUE_KEY, F.inline("runs"))
    merged_df = history.current_entries(
        existing_runs_df.unionByName(dictionary_df.select(existing_runs_df.columns))
    )
    CURRENT_DICTIONARY.upsert(
        category, merged_df.join(existing_df, [*VALUE_KEY, "runs"], "left_anti")
    )


def current_dictionary(category: Category) -> DataFrame:
    """Return one entry per feed, field and value across the runs merged so far."""
    return CURRENT_DICTIONARY.read(category).drop("runs")


def refresh_catalog(category: Category, class_log_df: DataFrame) -> DataFrame:
    """Upsert the latest logged class documents and return the catalog with a ``change_kind`` for each class."""
    merged_df = pin(
        upsert_class_documents(
            STORED_CLASSES.read(category), class_documents(class_log_df)
        )
    )
    STORED_CLASSES.upsert(category, merged_df.filter("change_kind <> 'kept'"))
    return merged_df
