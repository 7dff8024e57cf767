"""Build the data dictionaries for column names (``dd_schema``) and values (``dd_instance``)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from termlake.operators.fields import DEFAULT_RULE, FieldEligibilityRule
from termlake.operators.frequencies import union_across_feeds, cells, count_cells
from termlake.operators.joins import join_lookup
from termlake.operators.matchers import Matcher
from termlake.sources.lake import create_metadata_df
from termlake.sources.tables import (
    BATCH,
    DD_INSTANCE,
    DD_SCHEMA,
    TEXT,
    Run,
    build_schema,
)


def list_run_fields(
    spark: SparkSession, feeds: Mapping[str, DataFrame], runs: Iterable[Run]
) -> DataFrame:
    """Return one row per run and top-level column of its feed, regardless of data type."""
    fields = [(*run, name) for run in runs for name in feeds[run.feed_name].columns]
    return create_metadata_df(
        spark, fields, build_schema(feed_name=TEXT, ts=TEXT, field_name=TEXT)
    ).coalesce(1)


def schema_dictionary(fields: DataFrame, matcher: Matcher) -> DataFrame:
    """Annotate each (``feed_name``, ``ts``, ``field_name``) whose name matches. Each distinct name is matched once."""
    return join_lookup(fields, matcher.describe_names(fields), ["field_name"]).select(
        *DD_SCHEMA.columns
    )


def candidate_frequencies(
    feeds: Mapping[str, DataFrame],
    matcher: Matcher,
    rule: FieldEligibilityRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the occurrences of each candidate value per run and field. Supports streaming feeds."""
    all_cells = union_across_feeds(feeds, lambda feed: cells(feed, rule.profiled(feed)))
    run_cells = all_cells.selectExpr(
        "feed_name", f"string({BATCH}) AS ts", "field_name", "field_value"
    )
    return count_cells(matcher.shortlist(run_cells))


def build_instance_dictionary(
    feeds: Mapping[str, DataFrame],
    matcher: Matcher,
    rule: FieldEligibilityRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per run, field and distinct matched value, with its frequency and ontology annotation."""
    return matcher.describe_values(candidate_frequencies(feeds, matcher, rule)).select(
        *DD_INSTANCE.columns
    )
