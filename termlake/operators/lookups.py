"""Planning and evaluation of calls to the matching service."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.functions.aggregates import bitmap_count_distinct
from termlake.functions.text import coalesce_or_empty
from termlake.operators.fields import profiled_fields
from termlake.operators.frequencies import unpivot_fields
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.operators.spans import rank_ontologies, with_text_ids
from termlake.sources.call_logs import (
    latest_successful_responses,
    recommendation_outcomes,
)

CHAIN_WINDOW_SECONDS = 60


def find_pending_lookups(
    feeds: Mapping[str, DataFrame], recommender_log: DataFrame
) -> DataFrame:
    """Return each distinct cell value that has no successful call, with its cell, field and failed call counts."""
    unpivoted_feeds, field_count = [], 0
    for feed in feeds.values():
        fields = profiled_fields(feed)
        unpivoted_feeds.append(
            unpivot_fields(feed, fields).withColumn(
                "field_no", F.col("field_no") + field_count
            )
        )
        field_count += len(fields)
    value_counts = (
        reduce(DataFrame.union, unpivoted_feeds)
        .filter("field_value <> ''")
        .groupBy(F.col("field_value").alias("input_text"))
        .agg(
            F.count("*").alias("cells"),
            bitmap_count_distinct("field_no", field_count).alias("field_count"),
        )
    )
    call_stats = (
        recommendation_outcomes(recommender_log)
        .groupBy("input_text")
        .agg(
            F.bool_or("successful").alias("answered"),
            F.count_distinct("request_id").alias("failed_calls"),
        )
    )
    return (
        value_counts.join(call_stats, "input_text", "left")
        .filter("answered IS NOT TRUE")
        .drop("answered")
        .fillna(0)
    )


def service_catalog_agreement(
    recommender_log: DataFrame, classes: DataFrame
) -> DataFrame:
    """Cross-tabulate the ontology selected by the service for each text against the one selected by the catalog.

    ``''`` means no ontology was selected. ``text_share`` is computed within each ``service_uri``.
    """
    texts = with_text_ids(
        latest_successful_responses(recommender_log).select("input_text", "service_uri")
    )
    catalog_matches = rank_ontologies(texts, "input_text", classes).filter(
        "ontology_rank = 1"
    )
    return (
        texts.join(catalog_matches, "text_id", "left")
        .groupBy(
            coalesce_or_empty("service_uri").alias("service_uri"),
            coalesce_or_empty("ontology_uri").alias("catalog_uri"),
        )
        .agg(F.count("*").alias("texts"))
        .withColumn(
            "text_share",
            F.col("texts") / F.sum("texts").over(Window.partitionBy("service_uri")),
        )
    )


def time_bucket(bucket_seconds: int = CHAIN_WINDOW_SECONDS) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket that contains ``fetched_at``."""
    return F.floor(F.unix_seconds("fetched_at") / bucket_seconds)


def asof_join_lookups(
    recommendations: DataFrame,
    documents: DataFrame,
    tolerance_seconds: int = CHAIN_WINDOW_SECONDS,
) -> DataFrame:
    """Join each recommendation to the next fetch of its ``class_uri`` within ``tolerance_seconds``.

    This is a forward as-of join. Both sides are deduplicated by class and timestamp, unioned, and windowed
    by class and time bucket, which avoids a quadratic join for frequently requested classes.
    """
    event_key = ["class_uri", "fetched_at"]
    bucket = time_bucket(tolerance_seconds)
    recommendation_events = (
        recommendations.select(*event_key).distinct().withColumn("slot", bucket)
    )
    fetch_events = top_n_per_group(documents, event_key, ["request_id"]).select(
        *event_key,
        F.struct("fetched_at", "request_id", "pref_label").alias("document"),
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
    )
    descending_window = Window.partitionBy("class_uri", "slot").orderBy(
        F.desc("fetched_at"), F.isnull("document")
    )
    next_fetches = (
        recommendation_events.unionByName(fetch_events, allowMissingColumns=True)
        .withColumn(
            "next", F.last("document", ignorenulls=True).over(descending_window)
        )
        .filter(
            f"document IS NULL AND unix_micros(next.fetched_at) - unix_micros(fetched_at) <= {tolerance_seconds * 10**6}"
        )
        .selectExpr(
            *event_key, "next.request_id AS class_request_id", "next.pref_label"
        )
    )
    return join_lookup(
        recommendations.select("request_id", "input_text", *event_key),
        next_fetches,
        event_key,
    )
