"""Helpers for running Spark in tests and comparing its results with plain SQL."""

from __future__ import annotations

import io
import json
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termlake.session import build_local_session
from termlake.sources.category import Category
from termlake.sources.lake import create_metadata_df
from termlake.sources.tables import DD_INSTANCE, ONTOLOGY_CLASSES

# Tests run many tiny jobs, so start-up and compile times matter more than peak speed.
TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.retainedExecutions": "10",
}


def start_spark(warehouse_dir: Path) -> SparkSession:
    spark = build_local_session(
        4, {**TEST_SETTINGS, "spark.sql.warehouse.dir": str(warehouse_dir)}
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_sample_lake_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    return create_metadata_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def catalog(spark: SparkSession, *classes: tuple) -> DataFrame:
    """Create a class catalog from (class, ontology, preferred label[, synonyms, definitions, parents]) tuples."""
    return create_df(spark, ONTOLOGY_CLASSES.schema, *classes)


def make_dictionary_row(value: str, ontology: str = "O", **overrides: object) -> tuple:
    """Build a dictionary row. By default, the value is its own preferred label in run 1 of feed ``f``, field ``x``."""
    row = dict.fromkeys(DD_INSTANCE.columns, "")
    row.update(
        feed_name="f",
        field_name="x",
        ts="1",
        frequency=1,
        preferred_type="PREF",
        preferred_label=value,
    )
    row.update(field_value=value, ontology_uri=ontology, **overrides)
    return tuple(row.values())


def dictionary(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, DD_INSTANCE.schema, *rows)


def make_timestamp(seconds: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_response_body(
    label: str, ontology: str = "O", link: str | None = "c", match_type: str = "PREF"
) -> str:
    """Build a JSON recommender response body containing one recommendation."""
    annotation = {
        "text": label,
        "matchType": match_type,
        "annotatedClass": {"links": {"self": link}},
    }
    return json.dumps(
        [
            {
                "ontologies": [{"@id": ontology}],
                "coverageResult": {"annotations": [annotation]},
            }
        ]
    )


def list_data_files(category: Category, table_name: str = "") -> set[Path]:
    """List the Parquet files of one or all tables. File names are unique per write, so equal sets mean no rewrite."""
    return set(Path(urlsplit(category.folder).path, table_name).rglob("*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return _rows(run_sql(data_dir, statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match the SQL result, including duplicates. Compare floats to nine digits."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    diff = Counter(exact for exact, _ in actual_rows)
    diff.subtract(exact for exact, _ in expected_rows)
    assert (
        not +diff and not -diff
    ), f"surplus rows: {list(+diff)[:3]}, missing rows: {list(-diff)[:3]}"
    for (exact, floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert all(
            math.isclose(a, b, abs_tol=1e-12) for a, b in zip(floats, expected_floats)
        ), (exact, floats, expected_floats)


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Split each row into a repr of its exactly compared values and a list of its finite floats, then sort."""

    def is_finite_float(value: object) -> bool:
        return isinstance(value, float) and math.isfinite(value)

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).isoformat()
        return float if is_finite_float(value) else value

    return sorted(
        (repr([normalize(value) for value in row]), list(filter(is_finite_float, row)))
        for row in _rows(table)
    )
