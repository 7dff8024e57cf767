"""Parse the matching service's call logs.

A call is *successful* if its status is 200 and its body is well-formed JSON of the expected type: an
array of recommendations, or an object for a class or an ontology. Malformed bodies never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.text import (
    join_with_commas,
    coalesce_or_empty,
    value_description,
)
from termlake.operators.ranking import top_n_per_group

# Response schemas, limited to the fields that are used.
RECOMMENDATIONS_SCHEMA = """array<struct<
    evaluationScore: double,
    ontologies: array<struct<`@id`: string>>,
    coverageResult: struct<annotations: array<struct<
        `from`: int, `to`: int, matchType: string, text: string,
        annotatedClass: struct<links: struct<self: string>>>>>>>"""
CLASS_SCHEMA = """struct<
    prefLabel: string, synonym: array<string>, definition: array<string>, links: struct<ontology: string>>"""
ONTOLOGY_SCHEMA = "struct<acronym: string, name: variant>"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

MATCH_COLUMNS = ("matched_text", "match_type", "class_uri", "ontology_uri")


def with_parsed_body(log_df: DataFrame, schema: str) -> DataFrame:
    """Add ``body``, parsed with ``schema``, and a ``successful`` flag. Fields that do not match the schema are null.

    The body is wrapped in a single-field object so the parser can report it as a corrupt record. The few corrupt
    records are reparsed as variants to distinguish invalid JSON from a schema mismatch.
    """
    start_pattern = r"\[" if schema.startswith("array") else r"\{"
    is_candidate = (F.col("http_status") == 200) & F.col("response_json").rlike(
        rf"^\s*{start_pattern}"
    )
    wrapped_json = F.concat(F.lit('{"body":'), "response_json", F.lit("}"))
    candidate_json = F.when(
        is_candidate & _is_single_json_value("response_json"), wrapped_json
    )
    schema_parse = F.from_json(
        candidate_json, f"struct<body: {schema}, rejected: string>", STRICT_JSON
    )
    variant_parse = F.try_variant_get(
        F.try_parse_json("_first.rejected"), "$.body", schema
    )
    parsed_body = F.when(F.isnull("_first.rejected"), F.col("_first.body")).otherwise(
        variant_parse
    )
    # Exploding a one-element array blocks predicate pushdown, which would otherwise repeat the parse.
    return (
        log_df.withColumn("_first", F.explode(F.array(schema_parse)))
        .withColumn("body", F.explode(F.array(parsed_body)))
        .selectExpr(*log_df.columns, "body", "body IS NOT NULL AS successful")
    )


def _is_single_json_value(json_col: str) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parsers all ignore trailing content.

    The text is wrapped in an array with its own MD5 hash, which must be the second element. The text cannot forge it.
    """
    json_array = F.concat(
        F.lit("["), json_col, F.lit(',"'), F.md5(json_col), F.lit('"]')
    )
    return F.get_json_object(json_array, "$[1]") == F.md5(json_col)


def deduplicate_calls(log_df: DataFrame) -> DataFrame:
    """Deduplicate calls by ``request_id``. Rows with the same ID are exact duplicates."""
    return top_n_per_group(log_df, ["request_id"], ["request_id"])


def latest_calls(calls_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest call per ``key_col`` by ``fetched_at``, breaking ties by ``request_id``."""
    return top_n_per_group(
        calls_df, [key_col], [F.desc("fetched_at"), F.desc("request_id")]
    )


def recommendation_outcomes(log_df: DataFrame) -> DataFrame:
    """Add each call's ``outcome`` and the fields of its first recommendation, with no fallback to later elements.

    The outcome is ``failed``, ``malformed``, ``no_match`` (an empty array), ``incomplete`` or ``match``.
    ``MATCH_COLUMNS`` are populated only for a match; ``service_uri`` is the first ontology even without one.
    """
    parsed_df = with_parsed_body(log_df, RECOMMENDATIONS_SCHEMA).selectExpr(
        "*",
        "get(get(body, 0).coverageResult.annotations, 0) AS annotation",
        "get(get(body, 0).ontologies, 0).`@id` AS service_uri",
    )
    outcome_sql = """CASE
        WHEN http_status IS DISTINCT FROM 200 OR coalesce(response_json, '') = '' THEN 'failed'
        WHEN NOT successful THEN 'malformed'
        WHEN size(body) = 0 THEN 'no_match'
        WHEN annotation.text IS NULL OR annotation.matchType IS NULL OR service_uri IS NULL THEN 'incomplete'
        ELSE 'match' END"""
    sources = (
        "annotation.text",
        "annotation.matchType",
        "annotation.annotatedClass.links.self",
        "service_uri",
    )
    match_exprs = (
        f"if(outcome = 'match', {source}, NULL) AS {name}"
        for source, name in zip(sources, MATCH_COLUMNS)
    )
    return parsed_df.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        *log_df.columns, "successful", "outcome", "service_uri", *match_exprs
    )


def latest_successful_responses(log_df: DataFrame) -> DataFrame:
    """Return the latest successful call for each input text, parsed by :func:`recommendation_outcomes`."""
    return latest_calls(
        recommendation_outcomes(log_df).filter("successful"), "input_text"
    )


def explode_annotations(log_df: DataFrame) -> DataFrame:
    """Return one row per successful call, recommendation and annotation, with 1-based positions."""
    return (
        with_parsed_body(deduplicate_calls(log_df), RECOMMENDATIONS_SCHEMA)
        .filter("successful")
        .selectExpr("request_id", "posexplode(body) AS (r, recommendation)")
        .selectExpr(
            "*",
            "posexplode(recommendation.coverageResult.annotations) AS (a, annotation)",
        )
        .selectExpr(
            "request_id",
            "r + 1 AS recommendation_no",
            "a + 1 AS annotation_no",
            "recommendation.evaluationScore AS score",
            "get(recommendation.ontologies, 0).`@id` AS ontology_uri",
            "annotation.text AS matched_text",
            "annotation.matchType AS match_type",
            "annotation.`from` AS char_from",
            "annotation.`to` AS char_to",
            "annotation.annotatedClass.links.self AS class_uri",
        )
    )


def class_versions(log_df: DataFrame) -> DataFrame:
    """Return all successful class calls, using the catalog's column names."""
    return (
        with_parsed_body(log_df, CLASS_SCHEMA)
        .filter("successful")
        .selectExpr(
            "request_id",
            "fetched_at",
            "class_uri",
            "body.links.ontology AS ontology_uri",
            "body.prefLabel AS pref_label",
            "body.synonym AS synonyms",
            "body.definition AS definitions",
        )
    )


def class_documents(log_df: DataFrame) -> DataFrame:
    """Return each class's document from its latest successful call."""
    return latest_calls(class_versions(log_df), "class_uri")


def class_summaries(log_df: DataFrame) -> DataFrame:
    """Return each class's latest document as dictionary text, with the number of distinct ``versions`` of that text."""
    value_cols = ["pref_label", "synonyms", "description"]
    formatted_df = class_versions(log_df).select(
        "class_uri",
        F.struct("fetched_at", "request_id").alias("call"),
        coalesce_or_empty("pref_label").alias("pref_label"),
        join_with_commas("synonyms").alias("synonyms"),
        value_description("definitions", "pref_label").alias("description"),
    )
    return _latest_with_versions(formatted_df, "class_uri", value_cols)


def ontology_documents(log_df: DataFrame) -> DataFrame:
    """Return each ontology's acronym and name from its latest successful call, with a count of distinct ``versions``.

    Missing values become ``''``, as do names that are arrays, objects or the service's ``[]`` placeholder.
    """
    is_scalar = F.schema_of_variant("body.name").rlike("^(?!ARRAY|OBJECT)")
    name = F.nullif(
        F.when(is_scalar, F.col("body.name").try_cast("string")), F.lit("[]")
    )
    formatted_df = (
        with_parsed_body(log_df, ONTOLOGY_SCHEMA)
        .filter("successful")
        .select(
            "ontology_uri",
            F.struct("fetched_at", "request_id").alias("call"),
            coalesce_or_empty("body.acronym").alias("acronym"),
            coalesce_or_empty(name).alias("ontology_name"),
        )
    )
    return _latest_with_versions(
        formatted_df, "ontology_uri", ["acronym", "ontology_name"]
    )


def _latest_with_versions(
    df: DataFrame, key_col: str, value_cols: list[str]
) -> DataFrame:
    """Return ``value_cols`` from the latest ``call`` per key, with the number of distinct value combinations."""
    return (
        df.groupBy(key_col, *value_cols)
        .agg(F.max("call").alias("call"))
        .groupBy(key_col)
        .agg(
            F.max_by(F.struct("call.fetched_at", *value_cols), "call").alias("latest"),
            F.count("*").alias("versions"),
        )
        .select(key_col, "latest.*", "versions")
    )
