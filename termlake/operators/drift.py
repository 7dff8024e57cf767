"""Detect drift in a feed's schema, dictionary and value frequencies between consecutive runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import measure
from termlake.functions.values import cast_to_string
from termlake.operators.fields import profiled_fields
from termlake.operators.frequencies import CELL_KEY, aggregate_fields, value_frequencies
from termlake.operators.joins import join_lookup
from termlake.sources.tables import BATCH, RUN


def changes_between_runs(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the keys whose ``value_col`` differs between consecutive runs of a feed.

    ``old`` and ``new`` hold the value (the minimum, for duplicate keys) and are null where the key is absent.
    Each row is emitted for both its own run and the next, so the comparison needs only one aggregation.
    """
    feed_window = Window.partitionBy("feed_name").orderBy("ts")
    runs = df.select(*RUN).distinct()
    adjacent_runs = runs.withColumns(
        {
            "before": F.lag("ts").over(feed_window),
            "after": F.lead("ts").over(feed_window),
        }
    )
    stack_sql = f"stack(2, ts, before, NULL, {value_col}, after, ts, {value_col}, NULL) AS (ts, previous_ts, old, new)"
    return (
        join_lookup(df.select(*RUN, *key_cols, value_col), adjacent_runs, RUN)
        .selectExpr("feed_name", *key_cols, stack_sql)
        .filter("ts IS NOT NULL AND previous_ts IS NOT NULL")
        .groupBy(*RUN, "previous_ts", *key_cols)
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
    )


def schema_changes(fields: DataFrame) -> DataFrame:
    """Return the columns that were ``added``, ``dropped`` or ``retyped``. Column reordering is ignored."""
    return changes_between_runs(fields, ["field_name"], "data_type").selectExpr(
        *RUN,
        "previous_ts",
        "field_name",
        _change_kind_sql("dropped", "retyped"),
        "old AS old_type",
        "new AS new_type",
    )


def dictionary_changes(dictionary: DataFrame) -> DataFrame:
    """Return the values that were ``added``, ``removed`` or ``remapped`` to another ontology."""
    return changes_between_runs(dictionary, CELL_KEY, "ontology_uri").selectExpr(
        *RUN,
        "previous_ts",
        *CELL_KEY,
        _change_kind_sql("removed", "remapped"),
        "old AS old_uri",
        "new AS new_uri",
    )


def _change_kind_sql(removed_label: str, changed_label: str) -> str:
    return f"CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN '{removed_label}' ELSE '{changed_label}' END AS change_kind"


def value_drift(feed: DataFrame) -> DataFrame:
    """Compute new and lost value counts and total variation distance per profiled field and batch after the first.

    The distance is one minus the probability mass shared with the previous batch, so only values present in
    both need pairing. The sum uses exact integer arithmetic, so the result does not depend on partitioning.
    """
    key_cols = [BATCH, "field_name"]
    field_window = Window.partitionBy("field_name").orderBy(BATCH)
    cell_counts = aggregate_fields(
        feed,
        profiled_fields(feed),
        lambda name: {"cells": F.count_if(cast_to_string(feed.schema[name]) != "")},
        [BATCH],
    )
    totals = measure(
        cell_counts.withColumns(
            {
                "previous_dttm": F.lag(BATCH).over(field_window),
                "cells_before": F.lag("cells").over(field_window),
            }
        )
    )

    value_window = Window.partitionBy(*CELL_KEY).orderBy(BATCH)
    previous_frequency = F.when(
        F.lag(BATCH).over(value_window) == F.col("previous_dttm"),
        F.lag("frequency").over(value_window),
    )
    shared_mass_sql = "least(frequency::decimal(18) * cells_before, frequency_before::decimal(18) * cells)"
    overlap = (
        join_lookup(value_frequencies(feed), totals, key_cols)
        .withColumn("frequency_before", previous_frequency)
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS values_now"),
            F.expr("count(frequency_before) AS values_kept"),
            F.expr(
                f"sum({shared_mass_sql}) FILTER (WHERE frequency_before IS NOT NULL) AS shared"
            ),
        )
    )
    total_mass_sql = "(cells::decimal(18) * cells_before)"
    return (
        totals.rows.join(overlap, key_cols, "left")
        .fillna(0, ["values_now", "values_kept"])
        .withColumn("values_before", F.lag("values_now").over(field_window))
        .filter("previous_dttm IS NOT NULL")
        .selectExpr(
            BATCH,
            "previous_dttm",
            "field_name",
            "values_now - values_kept AS new_values",
            "values_before - values_kept AS lost_values",
            f"try_divide(double({total_mass_sql} - coalesce(shared, 0)), double({total_mass_sql})) AS distance",
        )
    )
