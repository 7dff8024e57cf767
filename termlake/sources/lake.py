"""Readers for feeds, their batches and the lake's other input tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlake.sources import files
from termlake.sources.tables import BATCH, FEED_SUFFIX, RUN, Run, Table


class Lake(ABC):
    """A set of named tables. Feed ``x`` is stored in the table ``x_valid`` and can have any schema."""

    spark: SparkSession

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of all tables."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with the columns and column order of its declared schema."""

    @abstractmethod
    def stream(self, name: str) -> DataFrame:
        """Read an append-only table as a stream."""

    def feed(self, name: str) -> DataFrame:
        return self.table(name + FEED_SUFFIX)

    def feed_names(self) -> list[str]:
        return sorted(
            name.removesuffix(FEED_SUFFIX)
            for name in self.table_names()
            if name.endswith(FEED_SUFFIX)
        )

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.feed(name) for name in self.feed_names()}


class ParquetFolder(Lake):
    """A read-only folder in which the table ``t`` is the file or directory ``t.parquet``."""

    SUFFIX = ".parquet"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table_names(self) -> list[str]:
        entries = files.list_entries(self.spark, self.path)
        return [
            entry.removesuffix(self.SUFFIX)
            for entry in entries
            if entry.endswith(self.SUFFIX)
        ]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path_of(name))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path_of(table.name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table. The braces make the path a glob, which unlike a plain path can refer to a single file."""
        return self.spark.readStream.schema(self.table(name).schema).parquet(
            self._path_of(f"{{{name}}}")
        )

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}{self.SUFFIX}"


def in_batches(batches: Iterable[str]) -> Column:
    """Return a predicate matching feed rows in the given batches."""
    return F.col(BATCH).isin(sorted(batches))


def read_batches(feed_df: DataFrame, batches: Iterable[str]) -> DataFrame:
    """Filter a feed to the given batches. The predicate is pushed down for partition pruning."""
    return feed_df.where(in_batches(batches))


def list_batches(feed_df: DataFrame) -> list[str]:
    """List a feed's batches, oldest first."""
    return [run.ts for run in list_runs({"": feed_df})]


def read_newest(feed_df: DataFrame) -> DataFrame:
    """Return the rows of the feed's latest batch."""
    return read_batches(feed_df, list_batches(feed_df)[-1:])


def list_runs(feeds: Mapping[str, DataFrame]) -> list[Run]:
    """List all batches of the given feeds, oldest first."""
    return list(count_runs(feeds))


def count_runs(feeds: Mapping[str, DataFrame]) -> dict[Run, int]:
    """Return the row count for each batch of the given feeds, oldest first. Reads only the batch column."""
    if not feeds:
        return {}
    key_dfs = (
        df.select(F.lit(name), F.col(BATCH).cast("string")).toDF(*RUN)
        for name, df in feeds.items()
    )
    row_counts = (
        reduce(DataFrame.union, key_dfs)
        .dropna()
        .groupBy("ts", "feed_name")
        .count()
        .collect()
    )
    return {Run(feed_name, ts): count for ts, feed_name, count in sorted(row_counts)}


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame (e.g. column names or runs) that can be scanned without a Python worker."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
