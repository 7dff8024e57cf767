"""Queries that annotate free text with catalog terms and extract concepts for subjects and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import concepts, spans
from termlake.operators.fields import text_fields
from termlake.operators.frequencies import cells
from termlake.queries import sql_parts as sql
from termlake.queries.inputs import ResearchLake
from termlake.sources.tables import BATCH

_NOTE_HITS = f"{sql.LABELS}, {sql.hit_ctes('SELECT note_text FROM case_notes_valid')}"


def note_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a catalog term in a case note, with one row per span and ontology."""
    lake = ResearchLake(spark, data_dir)
    return spans.annotate_texts(
        lake.feed("case_notes"), "note_text", ["note_id", BATCH], lake.classes()
    )


NOTE_ANNOTATIONS_SQL = f"""
WITH {_NOTE_HITS}, chosen AS (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY id, start_word, word_count, ontology_uri ORDER BY {sql.LABEL_ORDER}) = 1)
SELECT note_id, processing_dttm, start_word, word_count, ontology_uri, class_uri, match_type, label
FROM case_notes_valid JOIN texts ON txt = note_text JOIN chosen USING (id)
"""


def ontology_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ontologies by word coverage for each distinct specimen text."""
    lake = ResearchLake(spark, data_dir)
    specimens_df = lake.feed("specimens")
    texts_df = cells(specimens_df, text_fields(specimens_df)).selectExpr(
        "field_value AS input_text"
    )
    return spans.rank_texts(texts_df, "input_text", lake.classes())


ONTOLOGY_RANKING_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("specimens", sql.SPECIMEN_TEXT_FIELDS))}, {sql.LABELS},
    {sql.hit_ctes("SELECT field_value FROM cells")}
SELECT txt AS input_text, * EXCLUDE (txt) FROM ranking
"""


def subject_concept_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index subjects by the concepts in their coded values, regardless of the label each feed uses."""
    lake = ResearchLake(spark, data_dir)
    feeds = {name: lake.feed(name) for name in ("subjects", "specimens", "surveys")}
    return concepts.subject_concepts(feeds, lake.classes(), "subject_id")


_SUBJECT_CELLS = sql.cell_ctes(
    sql.values_of("subjects", sql.SUBJECT_TEXT_FIELDS, "subject_id"),
    sql.values_of("specimens", sql.SPECIMEN_TEXT_FIELDS, "subject_id"),
    sql.values_of("surveys", sql.ANSWER_FIELDS, "subject_id"),
)

SUBJECT_CONCEPT_INDEX_SQL = f"""
WITH {_SUBJECT_CELLS}, {sql.LABELS}
SELECT kept AS subject_id, class_uri, count(*) AS cells, count(DISTINCT feed_name)::INT AS feed_count,
    min(processing_dttm) AS first_dttm, max(processing_dttm) AS last_dttm
FROM cells JOIN best ON match_key = lower(field_value) WHERE kept IS NOT NULL GROUP BY ALL
"""


def concept_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concept pairs that co-occur in at least five distinct case note texts, with their lift."""
    lake = ResearchLake(spark, data_dir)
    return concepts.cooccurring_concepts(
        lake.feed("case_notes"), "note_text", lake.classes()
    )


CONCEPT_COOCCURRENCE_SQL = f"""
WITH {_NOTE_HITS},
    mentions AS (
        SELECT DISTINCT id, class_uri FROM hits
        QUALIFY row_number() OVER (PARTITION BY id, start_word, word_count ORDER BY {sql.LABEL_ORDER}) = 1),
    counted AS (SELECT *, count(*) OVER (PARTITION BY class_uri) AS text_count FROM mentions)
SELECT a.class_uri AS class_a, b.class_uri AS class_b, count(*) AS both_texts, a.text_count AS a_texts,
    b.text_count AS b_texts, count(*) * (SELECT count(*) FROM texts) / (a.text_count * b.text_count) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.class_uri < b.class_uri
GROUP BY a.class_uri, b.class_uri, a.text_count, b.text_count HAVING count(*) >= 5
"""
