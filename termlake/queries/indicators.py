"""Dominant ontologies and the valid, partial and no-match indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import dominance, indicators
from termlake.operators.dominance import dominant_ontologies
from termlake.operators.indicators import (
    ValidityLookback,
    DominanceScope,
    to_indicator_schema,
)
from termlake.plans.cleaning import write_no_match
from termlake.plans.maintenance import overwrite_small_runs
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.category import Category
from termlake.sources.tables import (
    DOMINANT_ONTOLOGY,
    LAKE_PARTIAL_MATCHES,
    LAKE_VALID_MATCHES,
    Table,
    no_match_table,
)

_INDICATORS = sql.indicator_ctes("dictionary_history")


def _write_matches_by_feed(
    matches_df: DataFrame,
    table: Table,
    history_df: DataFrame,
    category: Category | None,
) -> DataFrame:
    """Write the matches for all runs in ``history_df`` at once and return them without recomputation."""
    return overwrite_small_runs(
        Category.given(matches_df.sparkSession, category),
        table,
        to_indicator_schema(matches_df),
        to_indicator_schema(history_df),
    )


def _get_accepted_rows(history_df: DataFrame) -> DataFrame:
    return indicators.filter_accepted_rows(history_df, dominant_ontologies(history_df))


def dominant_ontology(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write ``dominant_ontology`` with the most frequently matched ontology per column and stored run."""
    history_df = ResearchLake(spark, data_dir).history()
    dominant_df = dominant_ontologies(history_df).select(
        *DOMINANT_ONTOLOGY.columns, "total_sum"
    )
    return overwrite_small_runs(
        Category.given(spark, category), DOMINANT_ONTOLOGY, dominant_df, history_df
    )


DOMINANT_ONTOLOGY_SQL = f"""
WITH {sql.DOMINANT}
SELECT feed_name, field_name, ontology_uri, ts, total_sum FROM dominant
"""


def ontology_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ontology's share of a column's matched rows, showing the dominant ontology's margin."""
    return dominance.weight_breakdown(ResearchLake(spark, data_dir).history())


ONTOLOGY_WEIGHTS_SQL = """
SELECT *, total_sum / nullif(sum(total_sum) OVER (PARTITION BY feed_name, ts, field_name), 0) AS weight_share,
    (row_number() OVER (PARTITION BY feed_name, ts, field_name ORDER BY total_sum DESC, ontology_uri))::INT
        AS weight_rank
FROM (SELECT feed_name, ts, field_name, ontology_uri, sum(frequency)::BIGINT AS total_sum,
        count(DISTINCT field_value) AS value_count
    FROM dictionary_history GROUP BY ALL)
"""


def valid_matches(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write dictionary values that exactly match a preferred label in an accepted ontology, partitioned by feed."""
    history_df = ResearchLake(spark, data_dir).history()
    return _write_matches_by_feed(
        indicators.valid_matches(_get_accepted_rows(history_df)),
        LAKE_VALID_MATCHES,
        history_df,
        category,
    )


VALID_MATCHES_SQL = f"""
WITH {_INDICATORS}
SELECT * FROM valid_rows
"""


def partial_matches(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write dictionary values that were never valid, partitioned by feed, using fallback rows for runs with none."""
    history_df = ResearchLake(spark, data_dir).history()
    partial_df = indicators.partial_matches_with_fallback(
        indicators.classify_matches(history_df, dominant_ontologies(history_df))
    )
    return _write_matches_by_feed(
        partial_df, LAKE_PARTIAL_MATCHES, history_df, category
    )


PARTIAL_MATCHES_SQL = f"""
WITH {_INDICATORS}
SELECT * FROM partial_rows
"""


def partial_matches_within_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial matches, evaluating runs independently and accepting only each field's own dominant ontology."""
    history_df = ResearchLake(spark, data_dir).history()
    classified_df = indicators.classify_matches(
        history_df,
        dominant_ontologies(history_df),
        DominanceScope.OWN_FIELD,
        ValidityLookback.CURRENT_RUN,
    )
    return to_indicator_schema(indicators.partial_matches(classified_df)).drop(
        "fallback"
    )


PARTIAL_MATCHES_WITHIN_RUN_SQL = f"""
WITH {sql.DOMINANT}, valid_rows AS (
    SELECT * FROM dictionary_history SEMI JOIN dominant USING (feed_name, ts, field_name, ontology_uri)
    WHERE preferred_type = 'PREF' AND field_value = preferred_label)
SELECT feed_name, field_name, field_value, frequency, ts AS processing_dttm
FROM dictionary_history ANTI JOIN valid_rows USING (feed_name, ts, field_name, field_value)
"""


def synonym_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dictionary values that match a synonym in an accepted ontology."""
    return to_indicator_schema(
        indicators.synonym_matches(
            _get_accepted_rows(ResearchLake(spark, data_dir).history())
        )
    )


SYNONYM_MATCHES_SQL = f"""
WITH {_INDICATORS}
SELECT feed_name, field_name, field_value, frequency, ts AS processing_dttm FROM accepted WHERE preferred_type = 'SYN'
"""


def strict_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dictionary value using only its own column and run, with a reason for each partial match."""
    history_df = ResearchLake(spark, data_dir).history()
    return indicators.strict_indicators(history_df, dominant_ontologies(history_df))


STRICT_INDICATORS_SQL = f"""
WITH {sql.DOMINANT}, graded AS (
    SELECT feed_name, ts, field_name, field_value, max(frequency) AS frequency,
        max(CASE WHEN h.ontology_uri <> d.ontology_uri THEN 1 WHEN preferred_type <> 'PREF' THEN 2
            WHEN field_value <> preferred_label THEN 3 ELSE 4 END) AS grade
    FROM dictionary_history h JOIN dominant d USING (feed_name, ts, field_name) GROUP BY ALL)
SELECT * EXCLUDE (grade), if(grade = 4, 'valid', 'partial') AS indicator,
    ['other_ontology', 'synonym', 'spelling', 'none'][grade] AS reason
FROM graded
"""


def matched_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's columns with at least one match. These are set to null in its no-match table."""
    return indicators.matched_fields(ResearchLake(spark, data_dir).history())


MATCHED_FIELDS_SQL = """
SELECT DISTINCT feed_name, ts, field_name FROM dictionary_history
"""


def no_match_rows(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write the ``subjects`` no-match table, keeping all rows and nulling out columns that have any match."""
    lake = ResearchLake(spark, data_dir)
    category = Category.given(spark, category)
    subjects_df = lake.feed("subjects")
    write_no_match(category, "subjects", subjects_df, lake.classes())
    return category.read(no_match_table("subjects", subjects_df.schema))


_MASKS = ", ".join(
    f"if(list_contains(masked, '{name}'), NULL, {name}) AS {name}"
    for name in sql.PROFILED_FIELDS["subjects"]
)

NO_MATCH_ROWS_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("subjects"))}, {sql.MATCHED},
    masks AS (SELECT processing_dttm AS batch, list(DISTINCT field_name) AS masked FROM matched GROUP BY ALL)
SELECT s.* REPLACE ({_MASKS}) FROM subjects_valid s LEFT JOIN masks ON batch = processing_dttm
"""
