"""Select the columns of a feed that are eligible for value profiling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.sources.lake import create_metadata_df
from termlake.sources.tables import BATCH, INT, TEXT, build_schema

NESTED_TYPE_PREFIXES = ("array<", "map<", "struct<")


@dataclass(frozen=True)
class FieldEligibilityRule:
    """Excludes load timestamps, numeric measures and nested columns. All other columns are profiled as strings."""

    skip_types: tuple[str, ...] = ("int", "double")
    skip_name_part: str = BATCH

    def profiled(self, feed: DataFrame) -> list[str]:
        """Return the names of the columns to profile, in schema order. Other columns are never scanned."""
        return [
            name
            for name, data_type in feed.dtypes
            if self.skip_name_part not in name
            and data_type not in self.skip_types
            and not data_type.startswith(NESTED_TYPE_PREFIXES)
        ]

    def skip_reason(self) -> Column:
        """Return this rule as an expression on ``field_name`` and ``data_type`` that gives the skip reason, or null."""
        data_type = F.col("data_type")
        return (
            F.when(F.col("field_name").contains(self.skip_name_part), "name")
            .when(data_type.isin(list(self.skip_types)), "type")
            .when(data_type.rlike(f"^({'|'.join(NESTED_TYPE_PREFIXES)})"), "nested")
        )


DEFAULT_RULE = FieldEligibilityRule()


def profiled_fields(feed: DataFrame) -> list[str]:
    """Return the columns to profile under the default rule."""
    return DEFAULT_RULE.profiled(feed)


def text_fields(feed: DataFrame) -> list[str]:
    """Return the profiled columns of string type."""
    types = dict(feed.dtypes)
    return [name for name in profiled_fields(feed) if types[name] == "string"]


def schema_to_rows(feed: DataFrame) -> DataFrame:
    """Return the feed's schema as rows of ``field_position`` (1-based), ``field_name`` and ``data_type``."""
    rows = [(position, *field) for position, field in enumerate(feed.dtypes, 1)]
    return create_metadata_df(
        feed.sparkSession,
        rows,
        build_schema(field_position=INT, field_name=TEXT, data_type=TEXT),
    )


def with_eligibility(
    fields: DataFrame, rule: FieldEligibilityRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``eligible`` and ``skip_reason`` to a DataFrame of column metadata."""
    reason = rule.skip_reason()
    return fields.withColumns({"eligible": reason.isNull(), "skip_reason": reason})
