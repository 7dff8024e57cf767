"""Query the live matching service for a batch, caching responses in the category's call logs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.functions.text import field_name_to_text
from termlake.operators.fields import DEFAULT_RULE, FieldEligibilityRule, schema_to_rows
from termlake.operators.frequencies import cells
from termlake.operators.matchers import ResponseMatcher
from termlake.sources import call_logs
from termlake.sources.category import Category
from termlake.sources.service import MatchingService
from termlake.sources.tables import (
    CLASS_RESPONSES,
    ONTOLOGY_RESPONSES,
    RECOMMENDER_RESPONSES,
    Table,
)

CALLS_PER_WRITE = 20_000


def fetch_service_responses(
    category: Category,
    service: MatchingService,
    feeds: Iterable[DataFrame],
    rule: FieldEligibilityRule = DEFAULT_RULE,
    calls_per_write: int = CALLS_PER_WRITE,
) -> ResponseMatcher:
    """Fetch service responses for the column names and values of ``feeds``, and return a matcher backed by them.

    Each distinct text, class and ontology is requested once, or skipped if the category's logs already
    contain a successful call. A failed call is treated as no match and is retried on the next run.
    Responses are written in chunks of about ``calls_per_write``, so a failed job loses at most one chunk.
    """

    def fetch_missing(
        log_table: Table,
        schema: str,
        requests: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        category.create(log_table)
        cached = call_logs.with_parsed_body(category.read(log_table), schema).filter(
            "successful"
        )
        for chunk in _iter_chunks(
            requests.join(cached, requests.columns, "left_anti"), calls_per_write
        ):
            category.append(log_table, fetch(chunk))
        return category.read(log_table)

    def extract_input_texts(feed: DataFrame) -> DataFrame:
        names = schema_to_rows(feed).select(
            field_name_to_text("field_name").alias("input_text")
        )
        return names.union(cells(feed, rule.profiled(feed)).select("field_value"))

    texts = reduce(DataFrame.union, map(extract_input_texts, feeds)).distinct()
    recommender_log = fetch_missing(
        RECOMMENDER_RESPONSES,
        call_logs.RECOMMENDATIONS_SCHEMA,
        texts,
        service.recommend,
    )

    uris = pin(
        call_logs.latest_successful_responses(recommender_log)
        .select("class_uri", "ontology_uri")
        .distinct()
    )
    class_uris, ontology_uris = (
        uris.select(uri_col).dropna().distinct() for uri_col in uris.columns
    )
    class_log = fetch_missing(
        CLASS_RESPONSES, call_logs.CLASS_SCHEMA, class_uris, service.fetch_classes
    )
    ontology_log = fetch_missing(
        ONTOLOGY_RESPONSES,
        call_logs.ONTOLOGY_SCHEMA,
        ontology_uris,
        service.fetch_ontologies,
    )
    return ResponseMatcher(
        recommender_log, class_log, call_logs.ontology_documents(ontology_log)
    )


def _iter_chunks(df: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Materialize ``df`` up front, then yield it in chunks of about ``chunk_size`` rows."""
    materialized = measure(df, count=F.count("*"))
    chunk_count = math.ceil(materialized.figures["count"] / chunk_size)
    for chunk_index in range(chunk_count):
        yield materialized.rows.filter(
            F.pmod(F.xxhash64(*df.columns), chunk_count) == chunk_index
        )
