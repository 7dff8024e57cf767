"""A category: the database that holds a group of feeds and their derived tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from termlake.checkpoints import measure, new_checkpoint_path, pin
from termlake.functions.values import cast_to_string, quoted, cast_to_string_sql
from termlake.operators.joins import join_lookup
from termlake.sources import files
from termlake.sources.lake import Lake
from termlake.sources.stored import StoredTable, create_database
from termlake.sources.tables import TEXT, Table

KEY_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"


def build_key_filter(columns: Sequence[str], keys: Collection[Sequence[str]]) -> Column:
    """Build a predicate matching rows whose ``columns`` equal one of ``keys``.

    The additional per-column predicates enable partition pruning in the metastore.
    """
    predicate = F.concat_ws(KEY_SEPARATOR, *columns).isin(
        [KEY_SEPARATOR.join(key) for key in keys]
    )
    for name, values in zip(columns, zip(*keys)):
        predicate &= F.col(name).isin(sorted(set(values)))
    return predicate


class Category(Lake):
    """The tables of one database in the session catalog, created as Parquet tables on first use.

    If ``folder`` is set, each table is stored in a subfolder named after it, where later sessions can discover it
    without a metastore. An existing table keeps its partitioning, which applies to every write.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        if not name:
            raise ValueError("usage: a category needs the name of its database")
        self.spark = spark
        self.name = name
        self.folder = files.qualify_path(spark, str(folder)) if folder else None
        self._ready: set[Table] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "termlake") -> Category:
        """Return a new, empty category in the cluster's shared folder."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex}",
            new_checkpoint_path(spark, "category"),
        )

    @classmethod
    def given(cls, spark: SparkSession, category: Category | str | None) -> Category:
        """Resolve a category from an instance or a name. Return a scratch category only for ``None``."""
        if category is None:
            return cls.scratch(spark)
        return category if isinstance(category, Category) else cls(spark, category)

    def table_names(self) -> list[str]:
        names = set(
            files.list_visible_entries(self.spark, self.folder) if self.folder else ()
        )
        if self.spark.catalog.databaseExists(quoted(self.name)):
            catalog_tables = self.spark.sql(
                f"SHOW TABLES IN {quoted(self.name)}"
            ).collect()
            names.update(row.tableName for row in catalog_tables if not row.isTemporary)
        return sorted(names)

    def table(self, name: str) -> DataFrame:
        stored_table = self._stored(name)
        stored_table.attach()
        return stored_table.rows()

    def read(self, table: Table) -> DataFrame:
        return self.table(table.name).selectExpr(*map(quoted, table.columns))

    def stream(self, name: str) -> DataFrame:
        stored_table = self._stored(name)
        stored_table.attach()
        return self.spark.readStream.table(stored_table.qualified)

    def has_files(self, table: Table) -> bool:
        """Check for data files without reading them. A table that has files may still be empty."""
        return bool(self.table(table.name).inputFiles())

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. Otherwise, add any new columns and preserve its rows.

        On an incompatible type change, a feed copy casts the column to string; any other table raises ``ValueError``.
        """
        stored_table = self._stored(table.name)
        if not self._ready:
            create_database(self.spark, self.name, self.folder)
        stored_table.resume()
        if table not in self._ready:
            if stored_table.attach():
                self._extend(stored_table, table)
            else:
                stored_table.define(table)
            self._ready.add(table)

    def create_view(self, name: str, source: Table, query: str) -> None:
        """Create a view unless the name is in use. ``{source}`` in ``query`` is a placeholder for the source table."""
        stored_table = self._stored(name)
        if not stored_table.attach():
            stored_table.define_view(source.name, query)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows in a single write. Not idempotent: appending the same run twice creates duplicates."""
        stored_table, layout = self._opened(table)
        stored_table.insert(_prepare_for_write(rows, table, layout), overwrite=False)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        stored_table, layout = self._opened(table, to_overwrite=True)
        if layout.partition_by == table.partition_by:
            stored_table.insert(_prepare_for_write(rows, table, layout), overwrite=True)
        else:
            rows = pin(rows)
            self.replace_many(table, rows, rows.select(*table.partition_by).distinct())

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[tuple[str, ...]]
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, truncating any that receive no rows.

        This is idempotent and preserves all other rows. If the stored partitioning matches that of ``table``,
        no other partition is read or rewritten. Otherwise, see :meth:`replace_many`.
        """
        stored_table, layout = self._opened(table, to_overwrite=True)
        partition_filter = build_key_filter(table.partition_by, partitions)
        rows = _prepare_for_write(rows.filter(partition_filter), table, layout)
        if layout.partition_by != table.partition_by:
            stale_rows, retained_rows = (
                stored_table.rows().filter(predicate)
                for predicate in (partition_filter, ~partition_filter.eqNullSafe(True))
            )
            _replace_stale_rows(stored_table, layout, stale_rows, retained_rows, rows)
        elif stale_partitions := stored_table.partitions().intersection(partitions):
            observation = Observation()
            stored_table.insert(
                rows.observe(observation, _collect_partition_values(layout)),
                overwrite=True,
            )
            for partition in stale_partitions - set(
                map(tuple, observation.get["partitions"])
            ):
                stored_table.empty(layout, partition)
        else:
            stored_table.insert(rows, overwrite=True)

    def replace_many(
        self, table: Table, rows: DataFrame, partitions: DataFrame
    ) -> None:
        """Like :meth:`replace`, for partition sets too large to collect. All ``rows`` must belong to ``partitions``.

        The stored table may have coarser partitioning or be unpartitioned. If no existing rows match, the new rows
        are appended. Otherwise, the affected stored partitions are rewritten; an interrupted rewrite is recoverable.
        """
        stored_table, layout = self._opened(table, to_overwrite=True)
        partition_keys = measure(partitions)
        columns = list(map(quoted, layout.columns))
        stale_rows, retained_rows = (
            join_lookup(
                stored_table.rows(), partition_keys, table.partition_by, how
            ).selectExpr(*columns)
            for how in ("left_semi", "left_anti")
        )
        _replace_stale_rows(
            stored_table,
            layout,
            stale_rows,
            retained_rows,
            _prepare_for_write(rows, table, layout),
        )

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.name, self.folder, name)

    def _opened(
        self, table: Table, to_overwrite: bool = False
    ) -> tuple[StoredTable, Table]:
        """Return the stored table and its layout, creating the table if needed.

        With ``to_overwrite``, raise ``ValueError`` if an overwrite would also delete unrelated rows.
        """
        self.create(table)
        stored_table = self._stored(table.name)
        layout = stored_table.definition()
        if to_overwrite and layout.partition_by:
            if (
                not table.partition_by
                or not stored_table.overwrites_only_filled_partitions()
            ):
                raise ValueError(
                    f"cannot replace rows of {self.name}.{table.name}: its partitions by {layout.partition_by} can be "
                    "replaced only by key and with dynamic partition overwrite; append, or write to another category"
                )
        return stored_table, layout

    def _extend(self, stored_table: StoredTable, table: Table) -> None:
        layout = stored_table.definition()
        existing_fields = {field.name.lower(): field for field in layout.schema}
        new_fields = StructType(
            [
                field
                for field in table.schema
                if field.name.lower() not in existing_fields
            ]
        )
        if set(new_fields.fieldNames()) & set(table.partition_by):
            raise ValueError(
                f"{self.name}.{table.name} has no {table.partition_by}; write to another category"
            )

        column_casts = {}
        for field in table.schema:
            old_field = existing_fields.get(field.name.lower(), field)
            old_type = old_field.dataType.simpleString()
            new_type = field.dataType.simpleString()
            if (
                old_type == new_type
                or old_field.name in layout.partition_by
                or (table.follows_feed and old_field.dataType == TEXT)
            ):
                continue
            if table.follows_feed:
                column_casts[old_field.name] = cast_to_string(old_field)
            elif not all(
                isinstance(f.dataType, IntegralType) for f in (old_field, field)
            ):
                raise ValueError(
                    f"{self.name}.{table.name} holds {field.name} as {old_type}, not {new_type}; cast the column"
                )
        if column_casts:
            converted_rows = stored_table.rows().withColumns(column_casts)
            stored_table.rewrite(
                Table(
                    table.name, converted_rows.schema.toNullable(), layout.partition_by
                ),
                converted_rows,
            )
        if new_fields:
            stored_table.add_columns(new_fields)


def _replace_stale_rows(
    stored_table: StoredTable,
    layout: Table,
    stale_rows: DataFrame,
    retained_rows: DataFrame,
    rows: DataFrame,
) -> None:
    """Replace ``stale_rows`` with ``rows``, preserving the ``retained_rows`` that share their stored partitions."""
    if stale_rows.isEmpty():
        stored_table.insert(rows, overwrite=False)
    elif not layout.partition_by:
        stored_table.rewrite(layout, retained_rows.union(rows))
    else:
        rows, observation = pin(rows), Observation()
        affected_partitions = set(
            map(
                tuple,
                stale_rows.union(rows)
                .select(_collect_partition_values(layout))
                .first()
                .partitions,
            )
        )
        merged_rows = (
            retained_rows.filter(
                build_key_filter(layout.partition_by, affected_partitions)
            )
            .union(rows)
            .hint("rebalance", *layout.partition_by)
        )
        stored_table.rewrite(
            layout, merged_rows.observe(observation, _collect_partition_values(layout))
        )
        for partition in affected_partitions - set(
            map(tuple, observation.get["partitions"])
        ):
            stored_table.empty(layout, partition)


def _collect_partition_values(layout: Table) -> Column:
    return F.collect_set(
        F.array(*(F.col(name).cast("string") for name in layout.partition_by))
    ).alias("partitions")


def _prepare_for_write(rows: DataFrame, table: Table, layout: Table) -> DataFrame:
    """Align ``rows`` with the stored column order and types.

    For partitioned, unclustered tables, rebalance so that small partitions get one file and large ones get several.
    """
    declared_fields = {field.name.lower(): field for field in table.schema}

    def build_source_expr(target_field: StructField) -> str:
        field = declared_fields.get(target_field.name.lower())
        if field is None:
            return "NULL"
        if isinstance(target_field.dataType, IntegralType):
            return (
                f"CAST({quoted(field.name)} AS {target_field.dataType.simpleString()})"
            )
        return (
            cast_to_string_sql(field)
            if target_field.dataType == TEXT
            else quoted(field.name)
        )

    rows = rows.selectExpr(
        *(
            f"{build_source_expr(field)} AS {quoted(field.name)}"
            for field in layout.schema
        )
    )
    return (
        rows.hint("rebalance", *layout.partition_by)
        if layout.partition_by and not table.clustered
        else rows
    )
