"""Lake-wide reports built from the value dictionary history and the column listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.checkpoints import pin
from termlake.operators import dominance, drift, history, similarity
from termlake.plans.maintenance import compact_dictionary
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.category import Category


def dictionary_compaction(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Rewrite the dictionary deduplicated by run, field and value; return the retained rows with copy counts."""
    return compact_dictionary(
        Category.given(spark, category), ResearchLake(spark, data_dir).history()
    )


DICTIONARY_COMPACTION_SQL = """
SELECT * EXCLUDE (alike), (sum(alike) OVER same_key)::BIGINT AS copies, count(*) OVER same_key > 1 AS conflicting
FROM (SELECT *, count(*) AS alike FROM dictionary_history GROUP BY ALL)
WINDOW same_key AS (PARTITION BY feed_name, ts, field_name, field_value)
QUALIFY row_number() OVER (
    same_key ORDER BY preferred_type, ontology_uri, preferred_label, frequency, description, ontology_name) = 1
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's status: never profiled, unlisted, duplicated or OK."""
    lake = ResearchLake(spark, data_dir)
    return history.audit_runs(lake.listing(), lake.history())


RUN_AUDIT_SQL = """
WITH lines AS (
    SELECT feed_name, ts, field_name, field_value FROM dictionary_history
    UNION ALL SELECT feed_name, ts, NULL, NULL FROM feed_fields)
SELECT *, CASE WHEN dictionary_rows = 0 THEN 'missing' WHEN listed_fields = 0 THEN 'unlisted'
    WHEN surplus_rows > 0 THEN 'repeated' ELSE 'ok' END AS run_state
FROM (SELECT feed_name, ts, count(*) - count(field_name) AS listed_fields, count(DISTINCT field_name) AS matched_fields,
        count(field_name) AS dictionary_rows,
        count(field_name) - count(DISTINCT [field_name, field_value]) FILTER (field_name IS NOT NULL) AS surplus_rows
    FROM lines GROUP BY ALL)
"""


def field_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column is eligible for profiling and whether any of its values matched."""
    lake = ResearchLake(spark, data_dir)
    return history.field_eligibility(lake.listing(), lake.history())


FIELD_ELIGIBILITY_SQL = """
SELECT * EXCLUDE (skip_reason), skip_reason IS NULL AS eligible, skip_reason,
    EXISTS (SELECT 1 FROM dictionary_history h
        WHERE h.feed_name = f.feed_name AND h.ts = f.ts AND h.field_name = f.field_name) AS has_match
FROM (SELECT *, CASE WHEN contains(field_name, 'processing_dttm') THEN 'name'
        WHEN data_type IN ('int', 'double') THEN 'type'
        WHEN regexp_matches(data_type, '^(array|map|struct)<') THEN 'nested' END AS skip_reason
    FROM feed_fields) f
"""


def field_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per column in each feed's latest run."""
    return history.top_terms(ResearchLake(spark, data_dir).history())


FIELD_TOP_TERMS_SQL = """
WITH latest AS (SELECT DISTINCT * FROM dictionary_history QUALIFY ts = max(ts) OVER (PARTITION BY feed_name)),
    terms AS (
        SELECT feed_name, ts, field_name, ontology_uri, preferred_label, sum(frequency)::BIGINT AS frequency,
            count(DISTINCT field_value) AS spellings, min(description) AS description
        FROM latest GROUP BY ALL)
SELECT feed_name, ts, field_name,
    (row_number() OVER (PARTITION BY feed_name, field_name ORDER BY frequency DESC, ontology_uri, preferred_label))::INT
        AS term_rank,
    ontology_uri, preferred_label, frequency, spellings, description
FROM terms QUALIFY term_rank <= 5
"""


def dominance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each column's consecutive runs with the same dominant ontology into periods."""
    return dominance.dominance_periods(
        dominance.dominant_ontologies(ResearchLake(spark, data_dir).history())
    )


DOMINANCE_PERIODS_SQL = f"""
WITH {sql.DOMINANT}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name, field_name ORDER BY ts)
        - row_number() OVER (PARTITION BY feed_name, field_name, ontology_uri ORDER BY ts) AS island
    FROM dominant)
SELECT feed_name, field_name, min(ts) AS from_ts,
    lead(min(ts)) OVER (PARTITION BY feed_name, field_name ORDER BY min(ts)) AS to_ts, ontology_uri,
    count(*) AS run_count
FROM islands GROUP BY feed_name, field_name, ontology_uri, island
"""


def _run_diff_ctes(states_sql: str, key_columns: str) -> str:
    return f"""
    states AS ({states_sql}),
    steps AS (
        SELECT feed_name, ts, lag(ts) OVER (PARTITION BY feed_name ORDER BY ts) AS previous_ts
        FROM states GROUP BY feed_name, ts QUALIFY previous_ts IS NOT NULL),
    later AS (SELECT s.*, {key_columns}, state AS new_state FROM steps s JOIN states USING (feed_name, ts)),
    earlier AS (
        SELECT s.*, {key_columns}, state AS old_state
        FROM steps s JOIN states t ON t.feed_name = s.feed_name AND t.ts = s.previous_ts),
    changes AS (
        SELECT * FROM later FULL JOIN earlier USING (feed_name, ts, previous_ts, {key_columns})
        WHERE old_state IS DISTINCT FROM new_state)"""


def dictionary_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, removed or remapped between consecutive runs of a feed."""
    return drift.dictionary_changes(ResearchLake(spark, data_dir).history())


_VALUE_STATES = """SELECT feed_name, ts, field_name, field_value, min(ontology_uri) AS state
    FROM dictionary_history GROUP BY ALL"""

DICTIONARY_RUN_DIFF_SQL = f"""
WITH {_run_diff_ctes(_VALUE_STATES, "field_name, field_value")}
SELECT feed_name, ts, previous_ts, field_name, field_value,
    CASE WHEN old_state IS NULL THEN 'added' WHEN new_state IS NULL THEN 'removed' ELSE 'remapped' END AS change_kind,
    old_state AS old_uri, new_state AS new_uri
FROM changes
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that were added, dropped or changed type between consecutive runs of a feed."""
    return drift.schema_changes(ResearchLake(spark, data_dir).listing())


SCHEMA_DRIFT_SQL = f"""
WITH {_run_diff_ctes("SELECT feed_name, ts, field_name, data_type AS state FROM feed_fields", "field_name")}
SELECT feed_name, ts, previous_ts, field_name,
    CASE WHEN old_state IS NULL THEN 'added' WHEN new_state IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
    old_state AS old_type, new_state AS new_type
FROM changes
"""


def name_value_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column's name and values map to the same ontology."""
    lake = ResearchLake(spark, data_dir)
    return history.name_value_agreement(
        pin(dominance.dominant_ontologies(lake.history())), lake.classes()
    )


NAME_VALUE_AGREEMENT_SQL = f"""
WITH {sql.DOMINANT}, {sql.LABELS}, {sql.hit_ctes("SELECT field_name FROM dominant")}
SELECT feed_name, ts, field_name, top.ontology_uri AS name_uri, d.ontology_uri AS value_uri,
    CASE WHEN top.txt IS NULL THEN 'unnamed' WHEN own.ontology_rank = 1 THEN 'agree'
        WHEN own.ontology_rank > 1 THEN 'possible' ELSE 'differ' END AS verdict
FROM dominant d LEFT JOIN ranking top ON top.txt = field_name AND top.ontology_rank = 1
    LEFT JOIN ranking own ON own.txt = field_name AND own.ontology_uri = d.ontology_uri
"""


def ontology_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lake-wide usage per ontology, including ontologies that are unused or no longer listed."""
    lake = ResearchLake(spark, data_dir)
    return dominance.ontology_usage(lake.history(), lake.ontologies())


ONTOLOGY_USAGE_SQL = f"""
WITH {sql.DOMINANT}, wins AS (SELECT ontology_uri, count(*) AS won FROM dominant GROUP BY ALL)
SELECT ontology_uri, acronym IS NOT NULL AS listed, acronym, count(DISTINCT feed_name) AS feed_count,
    count(DISTINCT [feed_name, field_name]) FILTER (feed_name IS NOT NULL) AS field_count,
    count(DISTINCT field_value) AS value_count, coalesce(sum(frequency), 0)::BIGINT AS total_frequency,
    coalesce(won, 0) AS dominant_count
FROM ontologies FULL JOIN dictionary_history USING (ontology_uri) LEFT JOIN wins USING (ontology_uri) GROUP BY ALL
"""


def similar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, return up to three columns in other feeds whose term sets have Jaccard similarity >= 0.5."""
    return similarity.similar_fields(ResearchLake(spark, data_dir).history())


SIMILAR_FIELDS_SQL = """
WITH terms AS (
        SELECT *, count(*) OVER (PARTITION BY feed_name, field_name) AS size
        FROM (SELECT DISTINCT feed_name, field_name, lower(preferred_label) AS term FROM dictionary_history)),
    pairs AS (
        SELECT a.feed_name, a.field_name, b.feed_name AS other_feed, b.field_name AS other_field,
            count(*) AS shared_terms,
            count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
        FROM terms a JOIN terms b ON a.term = b.term AND a.feed_name <> b.feed_name GROUP BY ALL)
SELECT feed_name, field_name,
    (row_number() OVER (PARTITION BY feed_name, field_name ORDER BY similarity DESC, other_feed, other_field))::INT
        AS partner_rank,
    other_feed, other_field, shared_terms, similarity
FROM pairs WHERE similarity >= 0.5 QUALIFY partner_rank <= 3
"""
