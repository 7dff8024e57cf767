"""Data quality queries: column and sender scores, standardization, record quarantine and suggested corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import cover, quality, spelling
from termlake.operators.records import BAD_FIELDS
from termlake.plans import cleaning
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import SPECIMEN_TERM_FIELDS, ResearchLake
from termlake.sources.category import Category
from termlake.sources.tables import BATCH

_SITE_CELLS = sql.cell_ctes(sql.values_of("specimens", keep="site_code"))
_CELL_JOIN_CLAUSE = "USING (feed_name, processing_dttm, field_name, field_value)"


def field_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each column per feed and batch by its valid, partial, unmatched and blank row counts."""
    lake = ResearchLake(spark, data_dir)
    return quality.field_scorecard(lake.feeds(), lake.index())


FIELD_QUALITY_SCORECARD_SQL = f"""
WITH {sql.ALL_CELLS}, {sql.VALIDATED}
SELECT feed_name, processing_dttm, field_name, count(*) FILTER (coalesce(field_value, '') = '') AS blank_rows,
    count(*) FILTER (is_valid) AS valid_cells, count(*) FILTER (NOT is_valid) AS partial_cells,
    count(*) FILTER (field_value <> '' AND is_valid IS NULL) AS unmatched_cells,
    count(*) FILTER (is_valid) / nullif(count(*) FILTER (field_value <> ''), 0) AS valid_share
FROM vals LEFT JOIN judged {_CELL_JOIN_CLAUSE} GROUP BY ALL
"""


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sites that send specimens, worst first, by their share of valid terms in each coded column."""
    lake = ResearchLake(spark, data_dir)
    ranked_df = quality.sender_quality(
        lake.feed("specimens"), lake.index(), "site_code"
    )
    return ranked_df.withColumnRenamed("sender_rank", "site_rank")


SITE_QUALITY_SQL = f"""
WITH {_SITE_CELLS}, {sql.VALIDATED}, sites AS (
    SELECT field_name, kept AS site_code, count(*) AS cells, count(*) FILTER (is_valid) AS valid_cells
    FROM cells LEFT JOIN judged {_CELL_JOIN_CLAUSE}
    WHERE field_name IN (SELECT field_name FROM judged WHERE is_valid) GROUP BY ALL)
SELECT *, valid_cells / cells AS valid_share,
    (rank() OVER (PARTITION BY field_name ORDER BY valid_cells / cells))::INT AS site_rank
FROM sites
"""


def misplaced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimen values likely entered in the wrong column, per batch and site."""
    lake = ResearchLake(spark, data_dir)
    return quality.count_misplaced_values(
        lake.feed("specimens"), lake.index(), "site_code"
    )


MISPLACED_VALUES_SQL = f"""
WITH {_SITE_CELLS}, {sql.VALIDATED}, strays AS (
    SELECT j.feed_name, j.processing_dttm, j.field_name, j.field_value, min(w.field_name) AS likely_field
    FROM judged j JOIN winners w
        ON w.processing_dttm = j.processing_dttm AND w.ontology_uri = j.ontology_uri AND w.field_name <> j.field_name
    WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.match_key = j.match_key AND l.ontology_uri = j.dominant_uri)
    GROUP BY ALL)
SELECT processing_dttm, kept AS site_code, field_name, likely_field, count(*) AS cells,
    count(DISTINCT field_value) AS distinct_values
FROM cells JOIN strays {_CELL_JOIN_CLAUSE} GROUP BY ALL
"""


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched specimen values from columns that have at least one match."""
    lake = ResearchLake(spark, data_dir)
    return quality.find_unmatched_values(lake.feed("specimens"), lake.index())


UNMATCHED_VALUES_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.MATCHED}
SELECT processing_dttm, field_name, field_value, frequency
FROM freq SEMI JOIN matched USING (processing_dttm, field_name)
WHERE lower(field_value) NOT IN (SELECT match_key FROM labels)
"""


def record_quality_split(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write each specimen to the clean or quarantine table and return its route and invalid columns."""
    lake = ResearchLake(spark, data_dir)
    category = Category.given(spark, category)
    clean_df, quarantined_df = cleaning.write_quality_split(
        category, "specimens", lake.feed("specimens"), lake.classes()
    )
    return quarantined_df.selectExpr(
        "specimen_id", BATCH, "'quarantine' AS route", f"{BAD_FIELDS} AS bad_fields"
    ).union(clean_df.selectExpr("specimen_id", BATCH, "'clean'", "''"))


_VIOLATION_EXPRS = ", ".join(
    f"""CASE WHEN {name}::VARCHAR <> '' AND (
        SELECT bool_and(v.field_value <> s.{name}::VARCHAR) FROM valid_cells v
        WHERE v.processing_dttm = s.processing_dttm AND v.field_name = '{name}') THEN '{name}' END"""
    for name in sorted(sql.PROFILED_FIELDS["specimens"])
)

RECORD_QUALITY_SPLIT_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.VALIDATED}, valid_cells AS (SELECT * FROM judged WHERE is_valid)
SELECT specimen_id, processing_dttm, if(bad_fields = '', 'clean', 'quarantine') AS route, bad_fields
FROM (SELECT specimen_id, processing_dttm, concat_ws(',', {_VIOLATION_EXPRS}) AS bad_fields FROM specimens_valid s)
"""


def standardize_values(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Write a copy of the specimens in which synonyms and case variants are replaced by preferred labels."""
    lake = ResearchLake(spark, data_dir)
    category = Category.given(spark, category)
    return cleaning.write_standardized(
        category, "specimens", lake.feed("specimens"), lake.classes()
    )


_REPLACEMENTS = ", ".join(
    f"""coalesce((SELECT nullif(c.pref_label, '') FROM chosen c WHERE c.processing_dttm = s.processing_dttm
        AND c.field_name = '{name}' AND c.field_value = s.{name}), {name}) AS {name}"""
    for name in sql.SPECIMEN_TEXT_FIELDS
)

STANDARDIZE_VALUES_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("specimens", sql.SPECIMEN_TEXT_FIELDS))}, {sql.VALIDATED}, chosen AS (
    SELECT processing_dttm, field_name, field_value, c.pref_label
    FROM judged j JOIN labels l USING (match_key) JOIN ontology_classes c ON c.class_uri = l.class_uri
    QUALIFY row_number() OVER (PARTITION BY processing_dttm, field_name, field_value
        ORDER BY l.ontology_uri <> dominant_uri, l.match_type, l.ontology_uri, l.class_uri, l.label) = 1)
SELECT * REPLACE ({_REPLACEMENTS}) FROM specimens_valid s
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest catalog label within an edit distance of 2 for each unmatched specimen term."""
    lake = ResearchLake(spark, data_dir)
    return spelling.spelling_suggestions(
        lake.feed("specimens"), SPECIMEN_TERM_FIELDS, lake.index()
    )


# DuckDB computes edit distance on bytes, so map each pair's characters to ASCII first.
SPELLING_SUGGESTIONS_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("specimens", SPECIMEN_TERM_FIELDS))}, {sql.LABELS},
    typed AS (SELECT DISTINCT lower(field_value) AS typed_key FROM cells EXCEPT SELECT match_key FROM best),
    ascii AS (SELECT string_agg(chr(code::INT), '' ORDER BY code) AS plain FROM range(1, 128) codes(code)),
    pairs AS (
        SELECT *, CASE WHEN strlen(typed_key || match_key) = length(typed_key || match_key) THEN ''
            ELSE array_to_string(list_distinct(string_split(typed_key || match_key, '')), '') END AS letters
        FROM typed JOIN best ON abs(length(typed_key) - length(match_key)) <= 2
            AND levenshtein(typed_key, match_key) <= 8),
    nearest AS (
        SELECT *, levenshtein(translate(typed_key, letters, (SELECT plain FROM ascii)),
            translate(match_key, letters, (SELECT plain FROM ascii)))::INT AS distance
        FROM pairs QUALIFY row_number() OVER (PARTITION BY typed_key ORDER BY distance, {sql.LABEL_ORDER}) = 1)
SELECT field_name, field_value, count(*) AS frequency, label AS suggestion, class_uri, distance
FROM cells JOIN nearest ON typed_key = lower(field_value) WHERE distance <= 2 GROUP BY ALL
"""


def ontology_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ontologies covering all matched values per specimen batch and column, using greedy set cover."""
    lake = ResearchLake(spark, data_dir)
    return cover.greedy_ontology_cover(lake.feed("specimens"), lake.index())


ONTOLOGY_COVER_SQL = f"""
WITH RECURSIVE {sql.SPECIMEN_CELLS}, {sql.LABELS},
    options AS (
        SELECT processing_dttm, field_name, field_value, frequency, list(DISTINCT ontology_uri) AS uris
        FROM freq JOIN labels ON match_key = lower(field_value) GROUP BY ALL),
    picks AS (
        SELECT DISTINCT processing_dttm, field_name, []::VARCHAR[] AS picked, 0::BIGINT AS gain, 0::BIGINT AS covered
        FROM options
        UNION ALL
        SELECT processing_dttm, field_name, list_append(picked, uri), gain, covered + gain FROM (
            SELECT processing_dttm, field_name, picked, covered, uri, sum(frequency)::BIGINT AS gain FROM (
                SELECT processing_dttm, field_name, picked, covered, frequency, unnest(uris) AS uri
                FROM picks JOIN options USING (processing_dttm, field_name) WHERE NOT list_has_any(uris, picked))
            GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY processing_dttm, field_name ORDER BY gain DESC, uri) = 1)
SELECT processing_dttm, field_name, len(picked)::INT AS pick_no, picked[-1] AS ontology_uri, gain AS new_cells,
    covered AS covered_cells
FROM picks WHERE gain > 0
"""
