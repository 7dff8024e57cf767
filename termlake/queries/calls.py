"""Queries over the matching service's call logs: parsed responses, pending lookups and agreement with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import lookups
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources import call_logs


def parse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommender call's outcome and, for a match, the first annotation of its first recommendation."""
    calls_df = call_logs.recommendation_outcomes(
        ResearchLake(spark, data_dir).recommender_log()
    )
    return calls_df.select(
        "request_id", "input_text", "outcome", *call_logs.MATCH_COLUMNS
    ).distinct()


PARSE_RECOMMENDATIONS_SQL = f"""
WITH {sql.ANSWERS}
SELECT request_id, input_text,
    CASE WHEN http_status IS DISTINCT FROM 200 OR coalesce(response_json, '') = '' THEN 'failed'
        WHEN body IS NULL THEN 'malformed' WHEN json_array_length(body) = 0 THEN 'no_match'
        WHEN c.label || c.match_type || c.ontology_uri IS NULL THEN 'incomplete' ELSE 'match' END AS outcome,
    if(outcome = 'match', c.label, NULL) AS matched_text, if(outcome = 'match', c.match_type, NULL) AS match_type,
    if(outcome = 'match', c.class_uri, NULL) AS class_uri, if(outcome = 'match', c.ontology_uri, NULL) AS ontology_uri
FROM calls c
"""


def recommendation_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all annotations from successful calls, including those of lower-ranked recommendations."""
    return call_logs.explode_annotations(
        ResearchLake(spark, data_dir).recommender_log()
    )


RECOMMENDATION_ANNOTATIONS_SQL = f"""
WITH {sql.ANSWERS},
    recommendations AS (
        SELECT request_id, unnest(items) AS r, generate_subscripts(items, 1)::INT AS recommendation_no
        FROM (SELECT request_id, json_extract(body, '$[*]') AS items FROM calls)),
    annotations AS (
        SELECT *, unnest(items) AS a, generate_subscripts(items, 1)::INT AS annotation_no
        FROM (SELECT *, json_extract(r, '$.coverageResult.annotations[*]') AS items FROM recommendations))
SELECT request_id, recommendation_no, annotation_no, (r ->> '$.evaluationScore')::DOUBLE AS score,
    r ->> '$.ontologies[0]."@id"' AS ontology_uri, a ->> '$.text' AS matched_text, a ->> '$.matchType' AS match_type,
    (a ->> '$.from')::INT AS char_from, (a ->> '$.to')::INT AS char_to, a ->> '$.annotatedClass.links.self' AS class_uri
FROM annotations
"""


def parse_class_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, synonyms and description from each class's latest document, with its version count."""
    return call_logs.class_summaries(ResearchLake(spark, data_dir).class_log())


PARSE_CLASS_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS}, printed AS (
    SELECT class_uri, fetched_at, request_id, coalesce(c.pref_label, '') AS pref_label,
        coalesce(list_aggregate(c.synonyms, 'string_agg', ','), '') AS synonyms,
        {sql.description("c.definitions", "c.pref_label")} AS description
    FROM class_calls c)
SELECT * EXCLUDE (request_id),
    count(DISTINCT [pref_label, synonyms, description]) OVER (PARTITION BY class_uri) AS versions
FROM printed QUALIFY row_number() OVER (PARTITION BY class_uri ORDER BY fetched_at DESC, request_id DESC) = 1
"""


def parse_ontology_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ontology's latest acronym and name, with its version count."""
    return call_logs.ontology_documents(ResearchLake(spark, data_dir).ontology_log())


PARSE_ONTOLOGY_DOCUMENTS_SQL = f"""
WITH printed AS (
    SELECT ontology_uri, fetched_at, request_id, coalesce(body ->> '$.acronym', '') AS acronym,
        if(json_type(body, '$.name') IN ('ARRAY', 'OBJECT'), '', coalesce(nullif(body ->> '$.name', '[]'), ''))
            AS ontology_name
    FROM ({sql.select_distinct_calls("ontology_responses", "OBJECT")}) WHERE body IS NOT NULL)
SELECT * EXCLUDE (request_id), count(DISTINCT (acronym, ontology_name)) OVER (PARTITION BY ontology_uri) AS versions
FROM printed QUALIFY row_number() OVER (PARTITION BY ontology_uri ORDER BY fetched_at DESC, request_id DESC) = 1
"""


def lookup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct text values across all feeds that still need a service lookup."""
    lake = ResearchLake(spark, data_dir)
    return lookups.find_pending_lookups(lake.feeds(), lake.recommender_log())


LOOKUP_WORKLIST_SQL = f"""
WITH {sql.ALL_CELLS}, {sql.ANSWERS}, tries AS (SELECT input_text AS asked, count(*) AS tried FROM calls GROUP BY ALL)
SELECT field_value AS input_text, count(*) AS cells, count(DISTINCT [feed_name, field_name])::INT AS field_count,
    coalesce(tried, 0) AS failed_calls
FROM cells LEFT JOIN tries ON asked = field_value WHERE field_value NOT IN (SELECT input_text FROM answers) GROUP BY ALL
"""


def service_catalog_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches from the local catalog with matches from the service."""
    lake = ResearchLake(spark, data_dir)
    return lookups.service_catalog_agreement(lake.recommender_log(), lake.classes())


SERVICE_CATALOG_AGREEMENT_SQL = f"""
WITH {sql.ANSWERS}, {sql.LABELS}, {sql.hit_ctes("SELECT input_text FROM answers")}
SELECT *, texts / sum(texts) OVER (PARTITION BY service_uri) AS text_share
FROM (SELECT coalesce(a.ontology_uri, '') AS service_uri, coalesce(r.ontology_uri, '') AS catalog_uri, count(*) AS texts
    FROM answers a LEFT JOIN ranking r ON txt = input_text AND ontology_rank = 1 GROUP BY ALL)
"""
