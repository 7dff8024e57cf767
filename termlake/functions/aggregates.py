"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_count_distinct(id_col: str, cardinality: int) -> Column:
    """Count distinct values in a low-cardinality column of integer IDs from 0 to ``cardinality - 1``.

    Each group stores one bit per ID, avoiding the second shuffle that ``count(DISTINCT ...)`` requires.
    """
    bit_count_exprs = (
        f"bit_count(bit_or(if({id_col} DIV 64 = {word_index}, shiftleft(1L, int({id_col} % 64)), 0L)))"
        for word_index in range(cardinality // 64 + 1)
    )
    return F.expr(" + ".join(bit_count_exprs))
