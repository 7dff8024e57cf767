"""Manage a table's entry in the session catalog and its files in the category folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from termlake.functions.values import sql_string_literal, quoted
from termlake.sources import files
from termlake.sources.tables import TEXT, Table

# Stored alongside the tables: their definitions (for sessions without a metastore) and staging data for rewrites.
DEFINITIONS = "_definitions"
REWRITES = "_rewrites"
STAGED, APPLIED = "_staged.json", "_applied"


class StoredTable:
    """The catalog entry and files of ``database``.``name``. ``folder`` is the category's optional storage location."""

    def __init__(
        self, spark: SparkSession, database: str, folder: str | None, name: str
    ):
        self.spark = spark
        self.name = name
        self.qualified = f"{quoted(database)}.{quoted(name)}"
        self._database = database
        self._folder = folder

    def attach(self) -> bool:
        """Return whether the table exists, registering it in the catalog if it is found only in the folder."""
        if self.spark.catalog.tableExists(self.qualified):
            return True
        if self._folder and files.exists(self.spark, self._view_file()):
            self._register_view(
                **json.loads(files.read_text(self.spark, self._view_file()))
            )
            return True
        definition = self._folder and (
            self._saved_definition() or self._definition_from_files()
        )
        if definition:
            self._register(definition)
            if definition.partition_by:
                self.spark.catalog.recoverPartitions(self.qualified)
        return bool(definition)

    def define(self, table: Table) -> None:
        """Create the table. It must not already exist in the catalog."""
        self._register(table)
        self._save_definition(table)

    def define_view(self, source: str, query: str) -> None:
        """Create a view. In ``query``, ``{source}`` is a placeholder for the source table in the same category."""
        self._register_view(source, query)
        if self._folder:
            files.write_text(
                self.spark,
                self._view_file(),
                json.dumps({"source": source, "query": query}),
            )

    def definition(self) -> Table:
        """Return the table's current schema and partitioning."""
        return Table(
            self.name,
            self.rows().schema,
            tuple(self._details().get("partition_columns", ())),
        )

    def add_columns(self, columns: StructType) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified} ADD COLUMNS ({columns.toDDL()})")
        self._save_definition(self.definition())

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified)
        return self.spark.table(self.qualified)

    def partitions(self) -> set[tuple[str, ...]]:
        """Return each partition's values as strings, without scanning any data."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified}").collect()
        return {
            tuple(unquote(part.partition("=")[2]) for part in path.split("/"))
            for (path,) in partition_rows
        }

    def overwrites_only_filled_partitions(self) -> bool:
        session_mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        mode = (
            self._details()
            .get("storage_properties", {})
            .get("partitionOverwriteMode", session_mode)
        )
        return mode.lower() == "dynamic"

    def insert(self, df: DataFrame, overwrite: bool) -> None:
        df.write.insertInto(self.qualified, overwrite=overwrite)

    def empty(self, table: Table, partition: Sequence[str]) -> None:
        spec = ", ".join(
            f"{quoted(key)} = {sql_string_literal(value)}"
            for key, value in zip(table.partition_by, partition)
        )
        nulls = ", ".join(["NULL"] * (len(table.columns) - len(partition)))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified} PARTITION ({spec}) SELECT {nulls} WHERE false"
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified} DROP IF EXISTS PARTITION ({spec})"
        )

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite this table with ``df``, which is derived from it, and apply the column types of ``table``.

        Spark deletes the existing data before the new rows are committed, so they are first written in full to a
        staging directory. If the rewrite is interrupted after staging, :meth:`resume` completes it.
        """
        staging_path = f"{self._rewrites()}/{uuid.uuid4().hex}"
        df.toDF(*table.columns).write.parquet(staging_path)
        files.write_text(self.spark, f"{staging_path}/{STAGED}", _as_json(table))
        self._apply(staging_path)
        files.remove(self.spark, staging_path)

    def resume(self) -> None:
        """Complete any rewrite that was staged but not applied."""
        staging_root = self._rewrites()
        for entry in (
            files.list_entries(self.spark, staging_root)
            if files.exists(self.spark, staging_root)
            else ()
        ):
            file_names = files.list_entries(self.spark, f"{staging_root}/{entry}")
            if STAGED in file_names and APPLIED not in file_names:
                self._apply(f"{staging_root}/{entry}")

    def _apply(self, staging_path: str) -> None:
        table = _from_json(
            self.name, files.read_text(self.spark, f"{staging_path}/{STAGED}")
        )
        if (
            not self.attach()
            or self.rows().schema.simpleString() != table.schema.simpleString()
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified}")
            self.define(table)
        self.insert(
            self.spark.read.schema(table.schema).parquet(staging_path), overwrite=True
        )
        files.write_text(self.spark, f"{staging_path}/{APPLIED}", "")

    def _rewrites(self) -> str:
        base_path = (
            self._folder
            or self.spark.catalog.getDatabase(quoted(self._database)).locationUri
        )
        return f"{base_path}/{REWRITES}/{self.name}"

    def _register(self, table: Table) -> None:
        create_database(self.spark, self._database, self._folder)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified} ({table.schema.toDDL()}) USING parquet"
        ]
        if table.partition_by:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
            )
        if self._folder:
            files.make_folder(self.spark, f"{self._folder}/{self.name}")
            clauses.append(
                f"LOCATION {sql_string_literal(f'{self._folder}/{self.name}')}"
            )
        self.spark.sql(" ".join(clauses))

    def _register_view(self, source: str, query: str) -> None:
        table = StoredTable(self.spark, self._database, self._folder, source)
        table.attach()
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified} AS {query.format(source=table.qualified)}"
        )

    def _view_file(self) -> str:
        return f"{self._folder}/{DEFINITIONS}/{self.name}.view.json"

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified} AS JSON"
            ).collect()[0][0]
        )

    def _save_definition(self, table: Table) -> None:
        if self._folder:
            files.write_text(
                self.spark, self._definition_file(self._saved_count()), _as_json(table)
            )

    def _saved_definition(self) -> Table | None:
        count = self._saved_count()
        return (
            _from_json(
                self.name, files.read_text(self.spark, self._definition_file(count - 1))
            )
            if count
            else None
        )

    def _saved_count(self) -> int:
        count = 0
        while files.exists(self.spark, self._definition_file(count)):
            count += 1
        return count

    def _definition_file(self, version: int) -> str:
        return f"{self._folder}/{DEFINITIONS}/{self.name}.{version}.json"

    def _definition_from_files(self) -> Table | None:
        """Infer an externally written table's schema from its last partition, appending string partition columns."""
        path = f"{self._folder}/{self.name}"
        partition_cols = []
        while entries := files.list_visible_entries(self.spark, path):
            if "=" not in max(entries):
                file_schema = self.spark.read.parquet(path).schema
                return Table(
                    self.name,
                    StructType(
                        [
                            *file_schema,
                            *(StructField(col, TEXT) for col in partition_cols),
                        ]
                    ),
                    tuple(partition_cols),
                )
            path += f"/{max(entries)}"
            partition_cols.append(max(entries).partition("=")[0])
        return None


def create_database(spark: SparkSession, name: str, folder: str | None) -> None:
    location = f"LOCATION {sql_string_literal(folder)}" if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location}")


def _as_json(table: Table) -> str:
    return json.dumps(
        {"schema": table.schema.jsonValue(), "partition_by": table.partition_by}
    )


def _from_json(name: str, text: str) -> Table:
    definition = json.loads(text)
    return Table(
        name,
        StructType.fromJson(definition["schema"]),
        tuple(definition["partition_by"]),
    )
