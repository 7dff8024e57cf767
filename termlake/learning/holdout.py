"""Deterministic train/holdout split that is stable across runs and as the data grows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(text_col: str) -> Column:
    """Return true for about one in ``NUM_FOLDS`` values, based on the CRC-32 of their UTF-8 bytes."""
    return F.crc32(F.col(text_col).cast("binary")) % NUM_FOLDS == 0
