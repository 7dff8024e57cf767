"""Export the lake's data dictionary for other tools as one JSON document per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.operators.dominance import RUN_FIELD_KEY, dominant_ontologies
from termlake.operators.joins import join_lookup
from termlake.operators.matchers import Matcher
from termlake.sources.tables import RUN

DOCUMENT = """
    feed_name string, ts string,
    columns array<struct<
        field_position: int, field_name: string, data_type: string, pref_label: string, description: string,
        dominant_uri: string, values: array<struct<field_value: string, frequency: bigint>>>>"""


def build_feed_documents(
    fields_df: DataFrame, dictionary_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Build a document for each feed's latest listed run: ordered columns with descriptions and values by frequency.

    Each document is a single row, so it must fit in one task's memory. It contains only the distinct matched values
    of one run, and the dictionary is filtered to that run before aggregation.
    """
    latest_runs = measure(fields_df.groupBy("feed_name").agg(F.max("ts").alias("ts")))
    columns_df = pin(join_lookup(fields_df, latest_runs, RUN, "left_semi"))
    entries_df = join_lookup(dictionary_df, latest_runs, RUN, "left_semi")
    sorted_values_expr = (
        "sort_array(collect_list(struct(-frequency AS rarity, field_value, frequency)))"
    )
    values_df = (
        entries_df.groupBy(*RUN_FIELD_KEY, "field_value")
        .agg(F.max("frequency").alias("frequency"))
        .groupBy(*RUN_FIELD_KEY)
        .agg(
            F.expr(
                f"transform({sorted_values_expr}, v -> struct(v.field_value, v.frequency)) AS values"
            )
        )
    )
    descriptions_df = matcher.describe_names(columns_df).select(
        "field_name", "pref_label", "description"
    )
    dominant_df = dominant_ontologies(entries_df).selectExpr(
        *RUN_FIELD_KEY, "ontology_uri AS dominant_uri"
    )
    schema_cols = "field_position", "field_name", "data_type"
    column_struct = F.struct(
        *schema_cols, "pref_label", "description", "dominant_uri", "values"
    )
    return (
        join_lookup(columns_df, descriptions_df, ["field_name"], "left")
        .join(dominant_df, list(RUN_FIELD_KEY), "left")
        .join(values_df, list(RUN_FIELD_KEY), "left")
        .withColumn("values", F.coalesce("values", F.array()))
        .groupBy(*RUN)
        .agg(F.sort_array(F.collect_list(column_struct)).alias("columns"))
    )


def publish(documents_df: DataFrame, folder: str) -> None:
    """Write the documents to a new folder as JSON Lines, keeping nulls distinct from empty strings."""
    documents_df.write.json(folder, ignoreNullFields=False)


def read_published_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published documents and flatten them to one row per feed and column."""
    columns_df = spark.read.json(folder, DOCUMENT, mode="FAILFAST").selectExpr(
        *RUN, "inline(columns)"
    )
    array_exprs = (
        "values.field_value AS field_values",
        "values.frequency AS frequencies",
    )
    return columns_df.selectExpr("* EXCEPT (values)", *array_exprs)
