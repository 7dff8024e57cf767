"""Audits and reports on the stored value dictionary, which may contain duplicates from reruns and interrupted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.dominance import FEED_FIELD_KEY, RUN_FIELD_KEY
from termlake.operators.fields import (
    DEFAULT_RULE,
    FieldEligibilityRule,
    with_eligibility,
)
from termlake.operators.indicators import VALUE_KEY, matched_fields
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.operators.spans import rank_field_names
from termlake.sources.tables import DD_INSTANCE, RUN

# Deduplication keeps the first row in this sort order for each run, field and value.
DEDUP_ORDER = (
    "preferred_type",
    "ontology_uri",
    "preferred_label",
    "frequency",
    "description",
    "ontology_name",
)


def deduplicate_dictionary(dictionary: DataFrame) -> DataFrame:
    """Keep one complete stored row per run, field and value, with its number of ``copies`` and a conflict flag."""
    row = F.struct(*DEDUP_ORDER)
    return (
        dictionary.groupBy(*RUN_FIELD_KEY, "field_value")
        .agg(
            F.min(row).alias("survivor"),
            F.count("*").alias("copies"),
            (F.min(row) != F.max(row)).alias("conflicting"),
        )
        .select("*", "survivor.*")
        .select(*DD_INSTANCE.columns, "copies", "conflicting")
    )


def distinct_run_values(dictionary: DataFrame) -> DataFrame:
    """Return one row per run, field and value, with its maximum frequency and smallest ontology URI."""
    return dictionary.groupBy(*VALUE_KEY, "ts").agg(
        F.max("frequency").alias("frequency"),
        F.min("ontology_uri").alias("ontology_uri"),
    )


def current_entries(dictionary: DataFrame) -> DataFrame:
    """Return one entry per feed, field and value, with its run history (``runs``), frequencies and latest match."""
    return (
        distinct_run_values(dictionary)
        .groupBy(*VALUE_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("run_count"),
            F.sum("frequency").alias("total_frequency"),
            F.max_by("frequency", "ts").alias("last_frequency"),
            F.max_by("ontology_uri", "ts").alias("ontology_uri"),
            F.sort_array(
                F.collect_list(F.struct("ts", "frequency", "ontology_uri"))
            ).alias("runs"),
        )
    )


def field_totals(dictionary: DataFrame) -> DataFrame:
    """Compute the stored row count, distinct value count and total frequency per run and field."""
    return dictionary.groupBy(*RUN_FIELD_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("field_value").alias("distinct_values"),
        F.sum("frequency").alias("total_frequency"),
    )


def audit_runs(listing: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Reconcile the runs in the lake listing with those in the dictionary.

    ``run_state`` is ``missing`` (never profiled), ``unlisted``, ``repeated`` (has duplicate rows) or ``ok``.
    """
    listed_runs = listing.groupBy(*RUN).agg(F.count("*").alias("listed_fields"))
    stored_runs = (
        field_totals(dictionary)
        .groupBy(*RUN)
        .agg(
            F.expr("count(*) AS matched_fields"),
            F.expr("sum(row_count) AS dictionary_rows"),
            F.expr("sum(row_count - distinct_values) AS surplus_rows"),
        )
    )
    state_sql = """CASE WHEN dictionary_rows = 0 THEN 'missing' WHEN listed_fields = 0 THEN 'unlisted'
                    WHEN surplus_rows > 0 THEN 'repeated' ELSE 'ok' END"""
    return (
        listed_runs.join(stored_runs, list(RUN), "full")
        .fillna(0)
        .withColumn("run_state", F.expr(state_sql))
    )


def field_eligibility(
    listing: DataFrame, dictionary: DataFrame, rule: FieldEligibilityRule = DEFAULT_RULE
) -> DataFrame:
    """Annotate each listed column with its profiling eligibility, skip reason and whether any value matched."""
    matched = matched_fields(dictionary).withColumn("has_match", F.lit(True))
    return (
        with_eligibility(listing, rule)
        .join(matched, list(RUN_FIELD_KEY), "left")
        .selectExpr(
            *listing.columns,
            "eligible",
            "skip_reason",
            "has_match IS TRUE AS has_match",
        )
    )


def top_terms(dictionary: DataFrame, limit: int = 5) -> DataFrame:
    """Return each field's most frequent terms in its feed's latest run. Exact duplicate rows are counted once."""
    latest_runs = dictionary.groupBy("feed_name").agg(F.max("ts").alias("ts"))
    terms = (
        join_lookup(dictionary, latest_runs, RUN, "left_semi")
        .distinct()
        .groupBy(*RUN_FIELD_KEY, "ontology_uri", "preferred_label")
        .agg(
            F.sum("frequency").alias("frequency"),
            F.count_distinct("field_value").alias("spellings"),
            F.min("description").alias("description"),
        )
    )
    ranked = top_n_per_group(
        terms,
        FEED_FIELD_KEY,
        [F.desc("frequency"), "ontology_uri", "preferred_label"],
        limit,
        "term_rank",
    )
    return ranked.select(
        *RUN_FIELD_KEY, "term_rank", *terms.drop(*RUN_FIELD_KEY).columns
    )


def name_value_agreement(dominant: DataFrame, classes: DataFrame) -> DataFrame:
    """Compare the top-ranked ontology for a field's name with the dominant ontology of its values.

    The ``verdict`` is ``unnamed`` (no label in the name), ``agree``, ``possible`` (the values' ontology
    also matches the name) or ``differ``. ``dominant`` is read twice, so pass a stored or materialized DataFrame.
    """
    name_ontologies = (
        rank_field_names(dominant, classes)
        .groupBy("field_name")
        .agg(
            F.min_by("ontology_uri", "ontology_rank").alias("name_uri"),
            F.collect_set("ontology_uri").alias("hitting"),
        )
    )
    agreement_sql = """CASE WHEN name_uri IS NULL THEN 'unnamed' WHEN name_uri = ontology_uri THEN 'agree'
                      WHEN array_contains(hitting, ontology_uri) THEN 'possible' ELSE 'differ' END"""
    return join_lookup(dominant, name_ontologies, ["field_name"], "left").selectExpr(
        *RUN_FIELD_KEY,
        "name_uri",
        "ontology_uri AS value_uri",
        f"{agreement_sql} AS verdict",
    )
