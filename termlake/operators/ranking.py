"""Window helpers for selecting the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position(partition_by: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return the 1-based row number within each group."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with the row number in the column named by ``rank``, if given.

    Spark applies the limit in each task before the shuffle, so a skewed group is never shuffled in full.
    """
    rank_col = rank or "_rank"
    top_rows = df.withColumn(rank_col, position(partition_by, order_by)).filter(
        f"{rank_col} <= {limit:d}"
    )
    return top_rows if rank else top_rows.drop(rank_col)
