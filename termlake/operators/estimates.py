"""Low-cost feed profiling. Each operator scans the feed once and shuffles only small summaries, never raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import pin
from termlake.functions.text import match_key
from termlake.functions.values import cast_to_string
from termlake.operators.dominance import FEED_FIELD_KEY, dominant_ontologies
from termlake.operators.fields import schema_to_rows, profiled_fields, with_eligibility
from termlake.operators.frequencies import union_across_feeds, aggregate_fields, cells
from termlake.operators.terms import matched_frequencies
from termlake.sources.tables import BATCH

# Sketches of 2^14 and 2^13 entries: standard errors of about 0.8% on a count and 0.006 on a similarity.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 13

# A frequent-items sketch with this many counters has an error below 0.1% of the cells processed.
MAX_TRACKED_VALUES = 4096

LENGTH_PERCENTILES = (50, 90, 99)


def field_cardinalities(feed: DataFrame) -> DataFrame:
    """Return the exact ``cells`` count and estimated batch and cumulative distinct counts per batch and field."""

    def build_aggregations(name: str) -> dict:
        cell = F.nullif(cast_to_string(feed.schema[name]), F.lit(""))
        return {"cells": F.count(cell), "sketch": F.hll_sketch_agg(cell, HLL_LOG_SIZE)}

    cumulative_window = Window.partitionBy("field_name").orderBy(BATCH)
    return aggregate_fields(
        feed, profiled_fields(feed), build_aggregations, [BATCH]
    ).select(
        BATCH,
        "field_name",
        "cells",
        F.hll_sketch_estimate("sketch").alias("batch_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_distinct"
        ),
    )


def estimate_frequent_values(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every value with at least ``min_share`` of its field's cells, and none below half of that."""
    cutoff = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = max(MAX_TRACKED_VALUES, 16 * top_k)
    return (
        cells(feed, keep=[])
        .groupBy("field_name")
        .agg(
            F.count("*").alias("field_cells"),
            F.expr(f"approx_top_k(field_value, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr(
            "field_name",
            "inline(top) AS (field_value, estimated_frequency)",
            "field_cells",
        )
        .filter(F.col("estimated_frequency") >= F.col("field_cells") * cutoff)
    )


def value_lengths(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute percentiles and the maximum of each field's value lengths from a length histogram."""
    field_window = Window.partitionBy(*FEED_FIELD_KEY)
    percentiles = (
        f"min(if(100 * up_to >= {p} * cells, length, NULL)) AS p{p}_length"
        for p in LENGTH_PERCENTILES
    )
    return (
        union_across_feeds(feeds, lambda feed: cells(feed, keep=[]))
        .groupBy(*FEED_FIELD_KEY, F.length("field_value").alias("length"))
        .count()
        .withColumns(
            {
                "cells": F.sum("count").over(field_window),
                "up_to": F.sum("count").over(field_window.orderBy("length")),
            }
        )
        .groupBy(*FEED_FIELD_KEY, "cells")
        .agg(*map(F.expr, percentiles), F.max("length").alias("max_length"))
    )


def estimate_field_overlaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the Jaccard similarity of lowercased values for each pair of fields from different feeds.

    Each field is aggregated into one theta sketch, so the join size depends on the schemas, not the row counts.
    """
    sketches = pin(
        union_across_feeds(feeds, lambda feed: cells(feed, keep=[]))
        .groupBy(*FEED_FIELD_KEY)
        .agg(F.theta_sketch_agg(match_key("field_value"), THETA_LOG_SIZE))
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LOG_SIZE + 2))
    return (
        sketches.toDF("feed_a", "field_a", "a")
        .withColumn("feed_b", F.explode(F.lit(list(feeds))))
        .filter("feed_a < feed_b")
        .join(sketches.toDF("feed_b", "field_b", "b"), "feed_b")
        .select(
            "feed_a",
            "field_a",
            "feed_b",
            "field_b",
            F.least(F.lit(1.0), intersection_size / union_size).alias("similarity"),
        )
    )


def estimate_dominance(
    feed: DataFrame, index: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate each profiled field's dominant ontology from a random sample, scaling its weight to the full feed."""
    matched = matched_frequencies(
        feed.sample(fraction=fraction, seed=seed), index, per=[]
    )
    weight = F.coalesce(F.round(F.col("total_sum") / fraction).cast("long"), F.lit(0))
    return (
        with_eligibility(schema_to_rows(feed))
        .filter("eligible")
        .join(dominant_ontologies(matched, ["field_name"]), "field_name", "left")
        .select("field_name", "ontology_uri", weight.alias("estimated_weight"))
    )
