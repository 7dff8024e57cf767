"""Repartitioning and salting helpers for balancing tasks when key skew or data size would limit parallelism."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.functions.values import is_nested, quoted
from termlake.session import shuffle_partitions

# A task can sort or hash this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 2_000_000


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions for at most ``ROWS_PER_TASK`` rows each, and at least the session's shuffle partitions."""
    return max(shuffle_partitions(spark), 1 + rows // ROWS_PER_TASK)


def salt(rows: DataFrame) -> Column:
    """Return a salt that distinguishes rows with the same key, including duplicates in different input partitions.

    It does not depend on randomness or row order, so a retried task sends every row to the same partition.
    """
    scalar_cols = [
        quoted(field.name) for field in rows.schema if not is_nested(field.dataType)
    ]
    return F.xxhash64(F.spark_partition_id(), *scalar_cols)


def repartition_by_hash(
    rows: DataFrame, *key: str, tasks: int | None = None
) -> DataFrame:
    """Distribute rows with distinct keys across all partitions, for compute-heavy work on small data.

    The key is hashed so that Spark cannot reuse an earlier shuffle on it, which it may have coalesced.
    """
    return rows.repartition(
        tasks or shuffle_partitions(rows.sparkSession), F.xxhash64(*key)
    )


def repartition_by_salted_range(rows: DataFrame, *key: str) -> DataFrame:
    """Range-partition evenly by salted key: rare keys share a partition, hot keys span several. Scans ``rows`` twice."""
    salted = rows.withColumn("_salt", salt(rows))
    return salted.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *key, "_salt"
    ).drop("_salt")
