"""Standalone dictionary stages that map column names and values to ontology terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termlake.checkpoints import new_checkpoint_path
from termlake.operators import dictionary
from termlake.operators.frequencies import CELL_KEY, count_cells, flatten_nested_cells
from termlake.operators.matchers import CatalogMatcher, Matcher, ResponseMatcher
from termlake.operators.terms import annotate_values
from termlake.plans import publishing
from termlake.plans.maintenance import overwrite_small_runs
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.category import Category, build_key_filter
from termlake.sources.lake import list_runs
from termlake.sources.tables import BATCH, DD_INSTANCE, DD_SCHEMA, RUN, Run, Table

_NAME_ENTRY = """feed_name, field_name, coalesce(c.definitions[1], '') AS description, match_type AS preferred_type,
    label AS parsed_label, m.ontology_uri, coalesce(c.pref_label, '') AS pref_label,
    coalesce(list_aggregate(c.synonyms, 'string_agg', ','), '') AS synonyms, ts"""


def _stored(
    df: DataFrame, table: Table, runs: Sequence[Run], category: Category | None
) -> DataFrame:
    """Overwrite the given runs in ``table`` and read back only those runs."""
    category = Category.given(df.sparkSession, category)
    category.replace(table, df, runs)
    return category.read(table).filter(build_key_filter(RUN, runs))


def _write_instance_dictionary(
    lake: ResearchLake, feed_name: str, matcher: Matcher, category: Category | None
) -> DataFrame:
    feeds = {feed_name: lake.feed(feed_name)}
    return _stored(
        dictionary.build_instance_dictionary(feeds, matcher),
        DD_INSTANCE,
        list_runs(feeds),
        category,
    )


def schema_dictionary(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dd_schema`` with the best catalog match for each column name in each feed batch."""
    lake = ResearchLake(spark, data_dir)
    feeds = lake.feeds()
    runs = list_runs(feeds)
    dictionary_df = dictionary.schema_dictionary(
        dictionary.list_run_fields(spark, feeds, runs), CatalogMatcher(lake.classes())
    )
    return _stored(dictionary_df, DD_SCHEMA, runs, category)


_RUN_FIELDS = " UNION ".join(
    f"""SELECT '{feed}' AS feed_name, processing_dttm AS ts,
        unnest((SELECT list(column_name) FROM (DESCRIBE {feed}_valid))) AS field_name
        FROM (SELECT DISTINCT processing_dttm FROM {feed}_valid)"""
    for feed in sql.PROFILED_FIELDS
)

SCHEMA_DICTIONARY_SQL = f"""
WITH fields AS ({_RUN_FIELDS}), {sql.LABELS}, {sql.hit_ctes("SELECT field_name FROM fields")}
SELECT {_NAME_ENTRY}
FROM fields JOIN ranking m ON txt = field_name AND ontology_rank = 1 JOIN ontology_classes c USING (class_uri)
"""


def schema_dictionary_from_responses(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dd_schema`` for every listed column, using logged recommender and class responses."""
    lake = ResearchLake(spark, data_dir)
    matcher = ResponseMatcher(lake.recommender_log(), lake.class_log())
    dictionary_df = dictionary.schema_dictionary(lake.listing(), matcher)
    return overwrite_small_runs(
        Category.given(spark, category), DD_SCHEMA, dictionary_df, lake.listing()
    )


SCHEMA_DICTIONARY_FROM_RESPONSES_SQL = f"""
WITH {sql.ANSWERS}, {sql.DOCUMENTS}
SELECT {_NAME_ENTRY}
FROM feed_fields JOIN usable m ON input_text = replace(field_name, '_', ' ')
    LEFT JOIN class_documents c USING (class_uri)
"""


def instance_dictionary(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dd_instance`` with per-batch counts and term metadata for specimen values that equal a catalog label."""
    lake = ResearchLake(spark, data_dir)
    return _write_instance_dictionary(
        lake, "specimens", lake.catalog_matcher(), category
    )


INSTANCE_DICTIONARY_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.MATCHED}, {sql.dictionary_cte("matched")}
SELECT * FROM dictionary
"""


def instance_dictionary_from_responses(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dd_instance`` by joining each specimen value's logged response to its class and ontology."""
    lake = ResearchLake(spark, data_dir)
    return _write_instance_dictionary(
        lake, "specimens", lake.response_matcher(), category
    )


INSTANCE_DICTIONARY_FROM_RESPONSES_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.RESPONSE_DICTIONARY}
SELECT * FROM dictionary
"""


def instance_dictionary_spans(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dd_instance`` for case notes, matching each value of any length to the best term it contains."""
    lake = ResearchLake(spark, data_dir)
    return _write_instance_dictionary(
        lake, "case_notes", lake.free_text_matcher(), category
    )


INSTANCE_DICTIONARY_SPANS_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("case_notes"))}, {sql.LABELS}, {sql.hit_ctes("SELECT field_value FROM freq")},
    matched AS (SELECT * FROM freq JOIN ranking ON txt = field_value AND ontology_rank = 1),
    {sql.dictionary_cte("matched")}
SELECT * FROM dictionary
"""


def nested_value_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the array and struct columns of ``subjects`` and attach each value's best match, if any."""
    lake = ResearchLake(spark, data_dir)
    annotated_df = annotate_values(
        count_cells(flatten_nested_cells(lake.feed("subjects"))), lake.index(), "left"
    )
    return annotated_df.selectExpr(
        BATCH,
        *CELL_KEY,
        "frequency",
        "match_type AS preferred_type",
        "class_uri",
        "ontology_uri",
    )


NESTED_VALUE_DICTIONARY_SQL = f"""
WITH {sql.LABELS}, cells AS (
    SELECT processing_dttm, 'allergies' AS field_name, unnest(allergies) AS field_value FROM subjects_valid
    UNION ALL SELECT processing_dttm, 'contact.channel', contact.channel FROM subjects_valid
    UNION ALL SELECT processing_dttm, 'contact.opted_out', contact.opted_out::VARCHAR FROM subjects_valid)
SELECT processing_dttm, field_name, field_value, count(*) AS frequency, match_type AS preferred_type, class_uri,
    ontology_uri
FROM cells LEFT JOIN best ON lower(field_value) = match_key WHERE field_value <> '' GROUP BY ALL
"""


def publish_data_dictionary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one JSON document per feed to a new folder and read back the published column metadata."""
    lake = ResearchLake(spark, data_dir)
    folder = new_checkpoint_path(spark, "published") if folder is None else folder
    documents = publishing.build_feed_documents(
        lake.listing(), lake.history(), CatalogMatcher(lake.classes())
    )
    publishing.publish(documents, folder)
    return publishing.read_published_columns(spark, folder)


PUBLISH_DATA_DICTIONARY_SQL = f"""
WITH fields AS (SELECT * FROM feed_fields QUALIFY ts = max(ts) OVER (PARTITION BY feed_name)),
    {sql.LABELS}, {sql.hit_ctes("SELECT field_name FROM fields")}, {sql.DOMINANT},
    meanings AS (
        SELECT txt AS field_name, coalesce(pref_label, '') AS pref_label, coalesce(definitions[1], '') AS description
        FROM ranking JOIN ontology_classes USING (class_uri) WHERE ontology_rank = 1),
    listed AS (
        SELECT feed_name, ts, field_name, list(field_value ORDER BY most DESC, field_value) AS field_values,
            list(most ORDER BY most DESC, field_value) AS frequencies
        FROM (SELECT feed_name, ts, field_name, field_value, max(frequency) AS most
            FROM dictionary_history GROUP BY ALL)
        GROUP BY ALL)
SELECT feed_name, ts, field_position, field_name, data_type, pref_label, description, ontology_uri AS dominant_uri,
    coalesce(field_values, []) AS field_values, coalesce(frequencies, []) AS frequencies
FROM fields LEFT JOIN meanings USING (field_name) LEFT JOIN dominant USING (feed_name, ts, field_name)
    LEFT JOIN listed USING (feed_name, ts, field_name)
"""
