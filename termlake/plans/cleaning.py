"""Jobs that write masked, standardized or routed copies of a feed based on its matches, partitioned by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termlake.checkpoints import pin
from termlake.operators.fields import schema_to_rows
from termlake.operators.frequencies import count_non_nulls
from termlake.operators.indicators import batches_by_field, mask_matched
from termlake.operators.records import (
    BAD_FIELDS,
    ROUTE,
    route_records,
    standardize_values,
)
from termlake.operators.terms import matched_frequencies, term_index
from termlake.sources.category import Category
from termlake.sources.lake import list_batches
from termlake.sources.tables import BATCH, derived_feed_table, no_match_table

ROUTES = ("clean", "quarantine")


def write_no_match(
    category: Category, feed_name: str, feed: DataFrame, classes: DataFrame
) -> DataFrame:
    """Write the feed's no-match table directly from the catalog, and return the fields masked in each batch."""
    matched_fields = pin(
        matched_frequencies(feed, term_index(classes))
        .select(BATCH, "field_name")
        .distinct()
    )
    masked = mask_matched(feed, list_batches(feed), batches_by_field(matched_fields))
    category.overwrite(no_match_table(feed_name, feed.schema), masked)
    return matched_fields


def no_match_report(no_match_df: DataFrame, matched_fields: DataFrame) -> DataFrame:
    """Report whether each column of a stored no-match table was masked, and its non-null count, per batch."""
    return (
        count_non_nulls(no_match_df)
        .join(schema_to_rows(no_match_df), "field_name")
        .join(
            matched_fields.selectExpr("*", "true AS masked"),
            [BATCH, "field_name"],
            "left",
        )
        .selectExpr(
            BATCH,
            "field_name",
            "field_position",
            "masked IS TRUE AS masked",
            "row_count",
            "filled_count",
        )
    )


def write_standardized(
    category: Category, feed_name: str, feed: DataFrame, classes: DataFrame
) -> DataFrame:
    """Write ``<feed>_standardized``, replacing matched values with preferred labels, and return the stored rows."""
    table = derived_feed_table(f"{feed_name}_standardized", feed.schema)
    category.overwrite(table, standardize_values(feed, classes))
    return category.read(table)


def write_quality_split(
    category: Category, feed_name: str, feed: DataFrame, classes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write every row as clean or quarantined; return the clean rows, and the quarantined rows with ``BAD_FIELDS``.

    The two sets are the ``clean`` and ``quarantine`` partitions of ``<feed>_routed``, so a single
    pass over the feed writes both and each row ends up in exactly one.
    """
    routed = route_records(feed, term_index(classes))
    table = derived_feed_table(f"{feed_name}_routed", routed.schema, ROUTE)
    category.replace(
        table,
        routed,
        [(route, batch) for batch in list_batches(feed) for route in ROUTES],
    )
    clean, quarantined = (
        category.read(table).filter(f"{ROUTE} = '{route}'").drop(ROUTE)
        for route in ROUTES
    )
    return clean.drop(BAD_FIELDS), quarantined
