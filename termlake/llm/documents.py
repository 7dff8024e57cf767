"""Row keys for identifying corpus rows and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure
from termlake.operators.joins import join_lookup

ROW_KEY = ["row_id", "row_variant"]


def with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute ``ROW_KEY`` and select it along with the given columns.

    The key is never null. Rows with a null or duplicate ``doc_id`` get distinct keys unless their texts are also
    identical.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return docs.select(
        row_id.alias("row_id"),
        F.hash("text").cast("long").alias("row_variant"),
        *columns,
    )


def whole_row() -> Column:
    """Pack all columns into a ``document`` struct to avoid column name collisions."""
    return F.struct("*").alias("document")


def select_unique_rows(
    rows: DataFrame,
    all_keys: DataFrame,
    selected_keys: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row for each key in ``selected_keys``.

    ``rows`` comes from :func:`with_row_key`, and ``all_keys`` holds the key of every row. Most rows are selected and
    unique, so only the unselected and duplicate keys are stored, using ``materialize``. As long as that table can be
    broadcast, only the text of duplicate rows is shuffled.
    """
    flagged_keys = all_keys.selectExpr(*ROW_KEY, "false AS is_chosen").union(
        selected_keys.selectExpr(*ROW_KEY, "true")
    )
    key_counts = flagged_keys.groupBy(ROW_KEY).agg(
        F.bool_or("is_chosen").alias("stays"), F.expr("count_if(NOT is_chosen) AS n")
    )
    exception_keys = measure(
        key_counts.filter("n > 1 OR NOT stays").drop("n"),
        materialize,
        repeated=F.count_if("stays"),
    )
    unique_rows = join_lookup(rows, exception_keys, ROW_KEY, "left_anti")
    if not exception_keys.figures["repeated"]:
        return unique_rows
    duplicate_rows = join_lookup(
        rows,
        exception_keys.narrowed(exception_keys.rows.filter("stays")),
        ROW_KEY,
        "left_semi",
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(ROW_KEY))
