"""Value frequency counts for a feed. All columns are counted in one scan and one shuffle.

A *cell* is a non-null, non-empty value of a profiled column, cast to string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from termlake.functions.values import cast_to_string, quoted_column, is_nested
from termlake.operators.fields import profiled_fields
from termlake.sources.tables import BATCH

CELL_KEY = ("field_name", "field_value")


def unpivot_fields(
    feed: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into rows with the ``keep`` columns, a zero-based ``field_no`` and a string ``field_value``.

    This explodes an array because ``unpivot`` compiles a wide feed into a method too large for the JIT.
    """
    string_values = F.array(
        *(cast_to_string(feed.schema[name]) for name in fields)
    ).cast("array<string>")
    return feed.select(
        *keep, F.posexplode(string_values).alias("field_no", "field_value")
    )


def field_values(
    feed: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Unpivot the feed to the ``keep`` columns, ``field_name`` and ``field_value``, including nulls and empty strings.

    ``fields`` defaults to the profiled columns.
    """
    fields = profiled_fields(feed) if fields is None else list(fields)
    field_name = F.get(F.lit(fields).cast("array<string>"), "field_no")
    return unpivot_fields(feed, fields, keep).select(
        *keep, field_name.alias("field_name"), "field_value"
    )


def cells(
    feed: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Return :func:`field_values` with nulls and empty strings filtered out."""
    return field_values(feed, fields, keep).filter("field_value <> ''")


def count_cells(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row as ``frequency``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("frequency"))


def value_frequencies(
    feed: DataFrame, fields: Sequence[str] | None = None, per: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Count the occurrences of each cell value in each field, grouped by ``per`` (the batch by default)."""
    return count_cells(cells(feed, fields, per))


def union_across_feeds(
    feeds: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each feed and union the results, with ``feed_name`` as the first column."""
    results = (
        transform(feed).select(F.lit(name).alias("feed_name"), "*")
        for name, feed in feeds.items()
    )
    return reduce(DataFrame.unionByName, results)


def aggregate_fields(
    feed: DataFrame,
    fields: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and field with the aggregates ``build_aggs(field)``, without unpivoting the feed."""

    def build_summary(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            *(v.alias(k) for k, v in build_aggs(field).items()),
        )

    summaries = F.array(*map(build_summary, fields or feed.columns[:1]))
    result = (
        feed.groupBy(*per)
        .agg(summaries.alias("_fields"))
        .select(*per, F.inline("_fields"))
    )
    return result if fields else result.filter("false")


def count_non_nulls(feed: DataFrame, per: Sequence[str] = (BATCH,)) -> DataFrame:
    """Return the ``row_count`` and the non-null count (``filled_count``) for each group and column."""
    row_count = F.count("*")
    return aggregate_fields(
        feed,
        feed.columns,
        lambda name: {
            "row_count": row_count,
            "filled_count": F.count(quoted_column(name)),
        },
        per,
    )


def summarize_columns(
    feed: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Compute row, null, empty and distinct counts and the mode (smallest value on ties) per batch and field."""
    mode_sql = (
        "min(if(field_value <> '', struct(-frequency AS rarity, field_value), NULL))"
    )
    return (
        count_cells(field_values(feed, fields))
        .groupBy(BATCH, "field_name")
        .agg(
            F.expr("sum(frequency) AS row_count"),
            F.expr("sum(if(field_value IS NULL, frequency, 0)) AS null_count"),
            F.expr("sum(if(field_value = '', frequency, 0)) AS empty_count"),
            F.expr("count_if(field_value <> '') AS distinct_values"),
            F.expr(f"{mode_sql}.field_value AS top_value"),
            F.expr(f"coalesce(-{mode_sql}.rarity, 0) AS top_frequency"),
        )
    )


def flatten_nested_cells(feed: DataFrame) -> DataFrame:
    """Recursively flatten the feed's array, map and struct columns into cells.

    Array elements and map values keep their column's name; struct fields are named ``column.field``.
    Each leaf is read from its own Parquet column.
    """
    nested_cols = [field.name for field in feed.schema if is_nested(field.dataType)]
    leaves = (
        leaf
        for name in nested_cols
        for leaf in _flatten_to_leaves(
            feed.select(BATCH, quoted_column(name).alias("field_value")), name
        )
    )
    return reduce(DataFrame.unionByName, leaves, cells(feed, [])).filter(
        "field_value <> ''"
    )


def _flatten_to_leaves(df: DataFrame, path: str) -> Iterator[DataFrame]:
    field = df.schema["field_value"]
    value = F.col("field_value")
    if isinstance(field.dataType, StructType):
        for subfield in field.dataType.fieldNames():
            yield from _flatten_to_leaves(
                df.withColumn("field_value", value[subfield]), f"{path}.{subfield}"
            )
    elif isinstance(field.dataType, MapType):
        yield from _flatten_to_leaves(
            df.withColumn("field_value", F.map_values(value)), path
        )
    elif isinstance(field.dataType, ArrayType):
        yield from _flatten_to_leaves(
            df.withColumn("field_value", F.explode(value)), path
        )
    else:
        yield df.select(BATCH, F.lit(path).alias("field_name"), cast_to_string(field))
