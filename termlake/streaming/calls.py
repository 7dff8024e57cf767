"""Streaming jobs over the matching service's call logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termlake.checkpoints import measure, pin
from termlake.operators.joins import join_lookup
from termlake.operators.lookups import (
    CHAIN_WINDOW_SECONDS,
    asof_join_lookups,
    time_bucket,
)
from termlake.sources import call_logs
from termlake.sources.category import Category
from termlake.sources.keyed import KeyedTable
from termlake.sources.tables import LONG, TEXT, TIME, Table, build_schema
from termlake.streaming.increments import (
    EPOCH,
    update_running_totals,
    deduplicate_stream,
    for_each_micro_batch,
)

RESPONSE_CACHE = KeyedTable(
    "response_cache",
    build_schema(input_text=TEXT, request_id=LONG, fetched_at=TIME, response_json=TEXT),
    ("input_text",),
    newest_by=("fetched_at", "request_id"),
)

HOURLY_CALLS = KeyedTable(
    "hourly_calls",
    build_schema(
        hour_start=TIME, calls=LONG, failed_calls=LONG, empty_calls=LONG, epoch=LONG
    ),
    ("hour_start",),
)

SLOTS_PER_WEEK = 7 * 24 * 3600 // CHAIN_WINDOW_SECONDS

CHAIN_CALLS = Table(
    "lookup_chain_calls",
    build_schema(
        request_id=LONG,
        class_uri=TEXT,
        fetched_at=TIME,
        input_text=TEXT,
        pref_label=TEXT,
        slot=LONG,
        week=LONG,
    ),
    ("week",),
)

LOOKUP_CHAIN = KeyedTable(
    "lookup_chain",
    build_schema(
        request_id=LONG,
        input_text=TEXT,
        fetched_at=TIME,
        class_uri=TEXT,
        class_request_id=LONG,
        pref_label=TEXT,
    ),
    ("request_id",),
)


def keep_response_cache(
    recommender_log: DataFrame, category: Category
) -> DataStreamWriter:
    """Upsert each text's latest successful response into ``response_cache``. Failed or older calls never replace it."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        RESPONSE_CACHE.upsert(category, call_logs.latest_calls(batch_df, "input_text"))

    successful_df = call_logs.with_parsed_body(
        recommender_log, call_logs.RECOMMENDATIONS_SCHEMA
    ).filter("successful")
    return for_each_micro_batch(
        successful_df.select(*RESPONSE_CACHE.schema.fieldNames()), process_batch
    )


def keep_lookup_health(
    recommender_log: DataFrame, category: Category
) -> DataStreamWriter:
    """Maintain ``hourly_calls``, counting each call once in its UTC event-time hour, however late it arrives."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        delta_df = batch_df.groupBy("hour_start").agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(NOT successful) AS failed_calls"),
            F.expr("count_if(empty) AS empty_calls"),
        )
        update_running_totals(
            category,
            HOURLY_CALLS,
            delta_df,
            epoch_id,
            calls="sum",
            failed_calls="sum",
            empty_calls="sum",
        )

    calls_df = call_logs.recommendation_outcomes(recommender_log).selectExpr(
        "request_id",
        "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start",
        "successful",
        "outcome = 'no_match' AS empty",
    )
    return for_each_micro_batch(deduplicate_stream(calls_df), process_batch)


def lookup_health(category: Category) -> DataFrame:
    """Return the stored hourly metrics with a ``failure_rate`` column."""
    return (
        HOURLY_CALLS.read(category)
        .drop(EPOCH)
        .withColumn("failure_rate", F.expr("failed_calls / calls"))
    )


def keep_lookup_chain(
    recommender_log: DataFrame, class_log: DataFrame, category: Category
) -> DataStreamWriter:
    """Maintain ``lookup_chain``, which joins each recommendation to the class document fetched right after it.

    Calls can arrive out of order, and a late record may be a better match than the current one. Calls are
    therefore stored in a table, and each micro-batch rejoins those with the same class and a nearby timestamp.
    A recommendation's own time bucket is always read in full, so any match found is the earliest.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        category.append(CHAIN_CALLS, batch_df.withColumn("week", _week()))
        window_df = pin(read_calls_in_window(category, batch_df))
        pairs_df = asof_join_lookups(
            window_df.filter("input_text IS NOT NULL"),
            window_df.filter("input_text IS NULL"),
        )
        LOOKUP_CHAIN.upsert(category, pairs_df)

    class_uri_expr = (
        "get(get(body, 0).coverageResult.annotations, 0).annotatedClass.links.self"
    )
    recommendations_df = (
        call_logs.with_parsed_body(recommender_log, call_logs.RECOMMENDATIONS_SCHEMA)
        .filter(f"successful AND {class_uri_expr} IS NOT NULL")
        .selectExpr(
            "request_id", f"{class_uri_expr} AS class_uri", "fetched_at", "input_text"
        )
    )
    class_docs_df = call_logs.class_versions(class_log).select(
        "request_id", "class_uri", "fetched_at", "pref_label"
    )
    calls_df = recommendations_df.unionByName(class_docs_df, allowMissingColumns=True)
    return for_each_micro_batch(
        calls_df.withColumn("slot", time_bucket()), process_batch
    )


def read_calls_in_window(category: Category, calls_df: DataFrame) -> DataFrame:
    """Read stored calls that match a row of ``calls_df`` on class and fall in the same or an adjacent time bucket.

    Only the relevant week partitions are scanned. Duplicates from micro-batch replays or repeated logging are dropped.
    """
    window_keys_df = calls_df.selectExpr(
        "class_uri", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    lookup_keys = measure(
        window_keys_df,
        weeks=F.collect_set(_week()),
        first=F.min("slot"),
        last=F.max("slot"),
    )
    weeks, min_slot, max_slot = lookup_keys.figures.values()
    time_filter = F.col("week").isin(weeks) & F.col("slot").between(min_slot, max_slot)
    existing_df = category.read(CHAIN_CALLS).filter(time_filter).drop("week")
    return join_lookup(
        existing_df, lookup_keys, ["class_uri", "slot"], "left_semi"
    ).distinct()


def _week() -> Column:
    return F.floor(F.col("slot") / SLOTS_PER_WEEK)
