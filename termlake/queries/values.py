"""Queries that profile feeds before ontology matching: batches, columns and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import drift, frequencies
from termlake.operators.fields import schema_to_rows, with_eligibility
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.lake import read_newest


def newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch of specimens, which the next profiling run would read."""
    return read_newest(ResearchLake(spark, data_dir).feed("specimens"))


NEWEST_BATCH_SQL = """
SELECT * FROM specimens_valid WHERE processing_dttm = (SELECT max(processing_dttm) FROM specimens_valid)
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, profiling eligibility and non-null count of each ``subjects`` column, per batch."""
    subjects_df = ResearchLake(spark, data_dir).feed("subjects")
    return frequencies.count_non_nulls(subjects_df).join(
        with_eligibility(schema_to_rows(subjects_df)), "field_name"
    )


FIELD_PROFILE_SQL = """
WITH listing(field_position, field_name, data_type, skip_reason) AS (VALUES
    (1, 'subject_id', 'bigint', NULL), (2, 'sex', 'string', NULL), (3, 'occupation', 'string', NULL),
    (4, 'primary_diagnosis', 'string', NULL), (5, 'home_district', 'string', NULL), (6, 'birth_date', 'date', NULL),
    (7, 'enrolled_at', 'timestamp', NULL), (8, 'consented', 'boolean', NULL), (9, 'household_size', 'int', 'type'),
    (10, 'height_cm', 'float', NULL), (11, 'weight_kg', 'double', 'type'), (12, 'stipend', 'decimal(9,2)', NULL),
    (13, 'allergies', 'array<string>', 'nested'), (14, 'contact', 'struct<channel:string,opted_out:boolean>', 'nested'),
    (15, 'old_processing_dttm', 'string', 'name'), (16, 'processing_dttm', 'string', 'name')),
    counts AS (SELECT processing_dttm AS batch, count(*) AS row_count, count(COLUMNS(*)) FROM subjects_valid
        GROUP BY 1),
    filled AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (batch, row_count)) INTO NAME field_name VALUE filled_count)
SELECT field_name, batch AS processing_dttm, row_count, filled_count, field_position, data_type,
    skip_reason IS NULL AS eligible, skip_reason
FROM filled JOIN listing USING (field_name)
"""


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each profiled ``specimens`` column, per batch."""
    return frequencies.value_frequencies(
        ResearchLake(spark, data_dir).feed("specimens")
    )


VALUE_FREQUENCIES_SQL = f"""
WITH {sql.SPECIMEN_CELLS}
SELECT * EXCLUDE (feed_name) FROM freq
"""


def value_frequencies_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``subjects`` value frequencies per batch, casting dates, timestamps, booleans and numbers to strings."""
    return frequencies.value_frequencies(ResearchLake(spark, data_dir).feed("subjects"))


VALUE_FREQUENCIES_TYPED_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("subjects"))}
SELECT * EXCLUDE (feed_name) FROM freq
"""


def wide_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty and distinct counts and the mode for each column of the wide ``surveys`` feed, per batch."""
    return frequencies.summarize_columns(ResearchLake(spark, data_dir).feed("surveys"))


WIDE_FEED_PROFILE_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("surveys"))},
    top AS (SELECT * FROM freq
        QUALIFY row_number() OVER (PARTITION BY processing_dttm, field_name ORDER BY frequency DESC, field_value) = 1)
SELECT processing_dttm, field_name, count(*) AS row_count, count(*) - count(v.field_value) AS null_count,
    count(*) FILTER (v.field_value = '') AS empty_count, count(DISTINCT nullif(v.field_value, '')) AS distinct_values,
    top.field_value AS top_value, coalesce(top.frequency, 0) AS top_frequency
FROM vals v LEFT JOIN top USING (processing_dttm, field_name) GROUP BY ALL
"""


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each ``specimens`` column's value distribution between consecutive batches."""
    return drift.value_drift(ResearchLake(spark, data_dir).feed("specimens"))


VALUE_DRIFT_SQL = f"""
WITH {sql.SPECIMEN_CELLS},
    steps AS (
        SELECT processing_dttm, lag(processing_dttm) OVER (ORDER BY processing_dttm) AS previous_dttm
        FROM specimens_valid GROUP BY processing_dttm QUALIFY previous_dttm IS NOT NULL),
    shares AS (SELECT *, frequency / sum(frequency) OVER (PARTITION BY processing_dttm, field_name) AS part FROM freq),
    earlier AS (
        SELECT s.processing_dttm, field_name, field_value, part
        FROM steps s JOIN shares h ON h.processing_dttm = s.previous_dttm),
    moved AS (
        SELECT processing_dttm, field_name, count(*) - count(e.part) AS gained, count(*) - count(n.part) AS lost,
            CASE WHEN count(e.part) > 0 AND count(n.part) > 0
                THEN sum(abs(coalesce(n.part, 0) - coalesce(e.part, 0))) / 2 END AS distance
        FROM shares n FULL JOIN earlier e USING (processing_dttm, field_name, field_value) GROUP BY ALL)
SELECT processing_dttm, previous_dttm, field_name, coalesce(gained, 0) AS new_values, coalesce(lost, 0) AS lost_values,
    distance
FROM (SELECT *, unnest({list(sql.PROFILED_FIELDS["specimens"])}) AS field_name FROM steps)
    LEFT JOIN moved USING (processing_dttm, field_name)
"""
