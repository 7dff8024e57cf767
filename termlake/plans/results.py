"""Read and summarize the profiling results stored in a category."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.dominance import RUN_FIELD_KEY
from termlake.operators.frequencies import union_across_feeds, count_non_nulls
from termlake.operators.joins import join_lookup
from termlake.sources.category import Category
from termlake.sources.tables import (
    BATCH,
    DD_INSTANCE,
    DD_SCHEMA,
    DOMINANT_ONTOLOGY,
    NO_MATCH_SUFFIX,
    RUN,
    partial_match_table,
    valid_match_table,
)


def read_indicators(category: Category, feed_name: str) -> DataFrame:
    """Read the feed's valid and partial matches with an ``indicator`` column and each field's ``dominant_uri``."""
    valid_df = category.read(valid_match_table(feed_name)).selectExpr(
        "'valid' AS indicator", "*"
    )
    matches_df = valid_df.union(
        category.read(partial_match_table(feed_name)).selectExpr("'partial'", "*")
    )
    dominant_df = category.read(DOMINANT_ONTOLOGY).filter(
        F.col("feed_name") == feed_name
    )
    dominant_df = dominant_df.selectExpr(
        f"ts AS {BATCH}", "field_name", "ontology_uri AS dominant_uri"
    ).distinct()
    return join_lookup(matches_df, dominant_df, [BATCH, "field_name"], "left").select(
        *matches_df.columns, "dominant_uri"
    )


def read_indicators_with_labels(category: Category, feed_name: str) -> DataFrame:
    """Return :func:`read_indicators` joined with each value's matched label, label type and ontology."""
    dictionary_df = (
        category.read(DD_INSTANCE)
        .filter(F.col("feed_name") == feed_name)
        .withColumnRenamed("ts", BATCH)
    )
    join_keys = [BATCH, "field_name", "field_value"]
    match_cols = ["preferred_type", "preferred_label", "ontology_uri"]
    labeled_df = read_indicators(category, feed_name).join(
        dictionary_df.select(*join_keys, *match_cols), join_keys
    )
    return labeled_df.select(
        "indicator", *join_keys, "frequency", *match_cols, "dominant_uri"
    )


def count_stored_rows(category: Category, feed_names: Collection[str]) -> DataFrame:
    """Count the rows in each of the six result tables for every stored run of the feeds."""
    table_names = {
        "schema": DD_SCHEMA.name,
        "instance": DD_INSTANCE.name,
        "dominant": DOMINANT_ONTOLOGY.name,
    }
    table_names |= {kind: kind for kind in ("no_match", "valid", "partial")}
    no_match_df = union_across_feeds(
        _read_no_match_tables(category, feed_names),
        lambda df: df.selectExpr(f"string({BATCH})"),
    )
    results_df = (
        _entries(category, feed_names)
        .select(*RUN, "result_table")
        .union(no_match_df.selectExpr("*", "'no_match'"))
    )
    count_exprs = (
        F.expr(f"count_if(result_table = '{name}') AS {kind}_rows")
        for kind, name in table_names.items()
    )
    return results_df.groupBy(*RUN).agg(*count_exprs)


def summarize_stored_runs(category: Category, feed_names: Collection[str]) -> DataFrame:
    """Return the row count, field count and total frequency per run in the shared tables and the given feeds' tables.

    For a no-match table, the field count is the number of columns with at least one non-null value.
    """
    summary_df = (
        _entries(category, feed_names, all_feeds=True)
        .groupBy("result_table", *RUN)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT field_name) AS field_count"),
            F.expr("sum(frequency) AS total_frequency"),
        )
    )
    no_match_by_run = _no_match_column_stats(category, feed_names).groupBy(
        F.lit("no_match"), *RUN
    )
    return summary_df.union(
        no_match_by_run.agg(
            F.max("row_count"), F.expr("count_if(kept_values > 0)"), F.lit(None)
        )
    )


def summarize_stored_fields(
    category: Category, feed_names: Collection[str]
) -> DataFrame:
    """Summarize the six result tables for each run and column in the feeds' no-match tables."""
    count_cols = {
        "instance_rows": DD_INSTANCE.name,
        "valid_rows": "valid",
        "partial_rows": "partial",
    }
    uri_cols = {"name_uri": DD_SCHEMA.name, "dominant_uri": DOMINANT_ONTOLOGY.name}
    field_stats_df = (
        _entries(category, feed_names)
        .groupBy(*RUN_FIELD_KEY)
        .agg(
            *(
                F.expr(
                    f"min(if(result_table = '{table}', ontology_uri, NULL)) AS {alias}"
                )
                for alias, table in uri_cols.items()
            ),
            *(
                F.expr(f"count_if(result_table = '{table}') AS {alias}")
                for alias, table in count_cols.items()
            ),
        )
    )
    report_df = (
        _no_match_column_stats(category, feed_names)
        .join(field_stats_df, list(RUN_FIELD_KEY), "left")
        .fillna(0, list(count_cols))
    )
    return report_df.select(
        *RUN_FIELD_KEY, "data_type", *uri_cols, *count_cols, "row_count", "kept_values"
    )


def _entries(
    category: Category, feed_names: Collection[str], all_feeds: bool = False
) -> DataFrame:
    """Union the five field-level result tables, recording each row's source in ``result_table``."""

    def iter_tables() -> Iterator[tuple[str, DataFrame]]:
        for table in (DD_SCHEMA, DD_INSTANCE, DOMINANT_ONTOLOGY):
            df = category.read(table)
            yield table.name, (
                df
                if all_feeds
                else df.filter(F.col("feed_name").isin(list(feed_names)))
            )
        for name in feed_names:
            for kind, table in (
                ("valid", valid_match_table(name)),
                ("partial", partial_match_table(name)),
            ):
                yield kind, category.read(table).withColumnRenamed(
                    BATCH, "ts"
                ).withColumn("feed_name", F.lit(name))

    tagged_dfs = (
        df.withColumn("result_table", F.lit(name)) for name, df in iter_tables()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _read_no_match_tables(
    category: Category, feed_names: Collection[str]
) -> dict[str, DataFrame]:
    return {name: category.table(name + NO_MATCH_SUFFIX) for name in feed_names}


def _no_match_column_stats(
    category: Category, feed_names: Collection[str]
) -> DataFrame:
    """Return ``data_type``, ``row_count`` and non-null count (``kept_values``) per run and no-match table column."""

    def compute_column_stats(df: DataFrame) -> DataFrame:
        type_map = F.create_map(
            *(F.lit(item) for name_and_type in df.dtypes for item in name_and_type)
        )
        counts_df = count_non_nulls(df).selectExpr(
            "*", f"string({BATCH}) AS ts", "filled_count AS kept_values"
        )
        return counts_df.withColumn("data_type", type_map[F.col("field_name")]).drop(
            BATCH
        )

    return union_across_feeds(
        _read_no_match_tables(category, feed_names), compute_column_stats
    )
