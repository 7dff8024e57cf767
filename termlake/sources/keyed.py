"""Merge-on-read tables with one row per key, where upsert cost scales with the incoming data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termlake.checkpoints import measure
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.sources.category import Category
from termlake.sources.tables import INT, LONG, Table, build_schema

# Number of writes to one tier that are compacted into a single write to the next.
WRITES_PER_TIER = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table whose upserts append to ``<name>_versions``. The view ``name`` exposes the latest row per key.

    The latest row has the greatest ``newest_by`` values, with ties going to the later upsert. Recent writes are
    periodically compacted into a higher tier, dropping superseded rows, so each row is rewritten only O(log n)
    times. Compaction never changes a key's latest row, so it can be interrupted safely at any point.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()

    @property
    def versions(self) -> Table:
        schema = StructType([*self.schema, *build_schema(version=LONG, tier=INT)])
        return Table(f"{self.name}_versions", schema, ("tier",), clustered=True)

    def read(self, category: Category) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written yet."""
        return self._newest(self._all_versions(category)).select(
            *self.schema.fieldNames()
        )

    def look_up(self, category: Category, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, whose columns must be a prefix of the table's key.

        Files are sorted by key, so those outside the key range are skipped and only matching rows are shuffled.
        """
        leading_key = self.key[0]
        lookup_keys = measure(
            keys_df.distinct(), lowest=F.min(leading_key), highest=F.max(leading_key)
        )
        in_range = F.col(leading_key).between(
            lookup_keys.figures["lowest"], lookup_keys.figures["highest"]
        )
        matched_df = join_lookup(
            self._all_versions(category).filter(in_range),
            lookup_keys,
            keys_df.columns,
            "left_semi",
        )
        return self._newest(matched_df).select(*self.schema.fieldNames())

    def upsert(self, category: Category, rows: DataFrame) -> None:
        """Insert new keys and update existing ones. ``rows`` must have one row per key."""
        incoming = measure(rows.select(*self.schema.fieldNames()))
        if incoming.is_empty:
            return
        existing_df = self._all_versions(category)
        last_version = _last_version(existing_df.filter("tier = 0")) or _last_version(
            existing_df
        )
        if not last_version:
            category.create_view(self.name, self.versions, self._newest_sql())
        delta_df = self._in_tier(
            incoming.rows.withColumn("version", F.lit(last_version + 1)), 0
        )

        num_full_tiers = 0
        while (
            last_version and last_version % WRITES_PER_TIER ** (num_full_tiers + 1) == 0
        ):
            num_full_tiers += 1
        if num_full_tiers:
            compacted_df = self._newest(
                existing_df.filter(F.col("tier") < num_full_tiers)
            )
            category.append(self.versions, self._in_tier(compacted_df, num_full_tiers))
            category.replace(
                self.versions,
                delta_df,
                [(str(tier),) for tier in range(num_full_tiers)],
            )
        else:
            category.append(self.versions, delta_df)

    def _all_versions(self, category: Category) -> DataFrame:
        category.create(self.versions)
        return category.read(self.versions)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versions_df,
            self.key,
            [F.desc(name) for name in (*self.newest_by, "version")],
        )

    def _newest_sql(self) -> str:
        order_by = ", ".join(f"{name} DESC" for name in (*self.newest_by, "version"))
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
        return f"SELECT * EXCEPT (version, tier, age) FROM (SELECT *, {row_number_sql} AS age FROM {{source}}) WHERE age = 1"

    def _in_tier(self, rows: DataFrame, tier: int) -> DataFrame:
        """Assign rows to a tier. Sort by the partition column first, or the writer would re-sort and lose key order."""
        tiered_df = rows.withColumn("tier", F.lit(tier))
        return (
            tiered_df.repartitionByRange(*self.key) if tier else tiered_df
        ).sortWithinPartitions("tier", *self.key)


def _last_version(versions_df: DataFrame) -> int:
    return versions_df.agg(F.max("version")).first()[0] or 0
