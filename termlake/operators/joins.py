"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure, pin
from termlake.operators.spreading import salt
from termlake.session import shuffle_partitions
from termlake.sources.lake import create_metadata_df
from termlake.sources.tables import LONG, build_schema

BROADCAST_SETTING = "spark.termlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

BLOOM_FILTER_WORDS = 1 << 20
# Number of keys at which the Bloom filter's false positive rate is about 1%.
SIEVE_KEYS = 4 * BLOOM_FILTER_WORDS


def fits_broadcast(lookup: MaterializedFrame) -> bool:
    """Return whether the session allows broadcasts and the lookup's measured size is within the threshold."""
    conf = lookup.rows.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return lookup.size <= int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    The lookup's size is measured first. A small lookup is broadcast, so ``df`` is not shuffled. A large one
    uses a shuffle join with hot keys salted. Detecting hot keys takes an extra pass over ``df``; set ``costly``
    to materialize it first if it is expensive to recompute. ``how`` is inner, left, left_semi or left_anti.
    Callers that know the row count can set the number of shuffle partitions with ``tasks``.
    """
    if not isinstance(lookup, MaterializedFrame):
        lookup = measure(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.rows), list(on), how)
    if how in ("inner", "left_semi"):
        df = BloomFilter(lookup.rows, *on).keep(df, *on)
    return salted_join(pin(df) if costly else df, lookup.rows, on, how, tasks)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join with each hot key in ``df`` salted across partitions. Only lookup rows for hot keys are replicated.

    The sort-merge hint is needed because Spark's size estimates ignore exploded rows, so it might
    otherwise broadcast a side that is known to be too large.
    """

    def sort_merge_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *key)
            right = right.repartition(tasks, *key)
        return left.join(right.hint("merge"), key, how)

    # Salt buckets are hash-partitioned. With an explicit task count, use smaller buckets to balance the partitions.
    salt_counts = _hot_key_salt_counts(
        df, on, 16 * tasks if tasks else 2 * shuffle_partitions(df.sparkSession)
    )
    if not salt_counts:
        return sort_merge_join(df, lookup, list(on))
    hot_keys = F.broadcast(
        create_metadata_df(
            df.sparkSession,
            salt_counts.items(),
            build_schema(_hot_key=LONG, _salts=LONG),
        )
    )
    salt_count = F.expr("coalesce(_salts, 1)")

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        joined = side.join(hot_keys, F.xxhash64(*on) == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt_expr).drop("_hot_key", "_salts")

    salted_df = with_salt(df, F.pmod(salt(df), salt_count))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return sort_merge_join(salted_df, replicated_lookup, [*on, "_salt"]).drop("_salt")


def _hot_key_salt_counts(
    df: DataFrame, on: Sequence[str], num_buckets: int
) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs.

    A key is hot if its rows fill more than one of ``num_buckets`` equal-sized buckets. There cannot be more
    hot keys than buckets, so the collected result is bounded by the task count.
    """
    counts = df.groupBy(F.xxhash64(*on).alias("key")).count()
    bucket_size = counts.select(
        F.greatest(F.sum("count") / num_buckets, F.lit(1))
    ).scalar()
    return dict(
        counts.filter(F.col("count") > bucket_size)
        .select("key", F.ceil(F.col("count") / bucket_size))
        .collect()
    )


class BloomFilter:
    """A Bloom filter over a table's join keys, used to drop unmatched rows before a shuffle.

    Each key sets three bits in one of ``BLOOM_FILTER_WORDS`` 64-bit words, so the broadcast size is bounded
    regardless of table size. There are no false negatives, and the subsequent join removes any false
    positives.
    """

    _WORD = f"(_hash & {BLOOM_FILTER_WORDS - 1})"
    _BITS = (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in (32, 40, 48)
        )
        + ")"
    )

    def __init__(self, table: DataFrame, *key: Column | str):
        hashed = table.select(F.xxhash64(*key).alias("_hash"))
        self._words = hashed.groupBy(F.expr(f"{self._WORD} AS _word")).agg(
            F.expr(f"bit_or({self._BITS}) AS _bits")
        )

    def keep(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Filter ``df`` to the rows whose key may be in the table."""
        return self._probe(df, key, "left_semi")

    def flag(self, df: DataFrame, flag_col: str, *key: Column | str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's key may be in the table."""
        return (
            self._probe(df, key, "left")
            .withColumn(flag_col, F.isnotnull("_word"))
            .drop("_word", "_bits")
        )

    def _probe(self, df: DataFrame, key: Sequence[Column | str], how: str) -> DataFrame:
        all_bits_set = F.expr(f"_word = {self._WORD} AND (~_bits & {self._BITS}) = 0")
        hashed = df.withColumn("_hash", F.xxhash64(*key))
        return hashed.join(F.broadcast(self._words), all_bits_set, how).drop("_hash")
