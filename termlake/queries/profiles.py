"""End-to-end profiling queries that run all stages, from a feed to its six result tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.plans.profile import Profiler, Step
from termlake.plans.progress import Stage
from termlake.plans.results import (
    read_indicators_with_labels,
    summarize_stored_fields,
    read_indicators,
    count_stored_rows,
)
from termlake.queries import sql_parts as sql
from termlake.queries.dictionaries import (
    INSTANCE_DICTIONARY_SPANS_SQL,
    SCHEMA_DICTIONARY_SQL,
)
from termlake.queries.inputs import ResearchLake
from termlake.sources.category import Category
from termlake.sources.lake import list_runs
from termlake.sources.tables import BATCH

CATEGORY_FEEDS = {"clinic": ("subjects", "surveys"), "lab": ("specimens",)}

_BOTH_INDICATORS = """
    indicators AS (
        SELECT 'valid' AS indicator, field_name, field_value, frequency, processing_dttm FROM valid_rows
        UNION ALL SELECT 'partial', field_name, field_value, frequency, processing_dttm FROM partial_rows),
    with_dominant AS (
        SELECT i.*, d.ontology_uri AS dominant_uri
        FROM indicators i JOIN dominant d ON d.ts = i.processing_dttm AND d.field_name = i.field_name)"""


def profile_feed_batch(
    spark: SparkSession,
    data_dir: str,
    category: Category | str | None = None,
    feed_name: str = "specimens",
    batch: str | None = None,
) -> DataFrame:
    """Profile one feed batch (the latest by default) and return its stored valid and partial matches."""
    lake = ResearchLake(spark, data_dir)
    profiler = Profiler(Category.given(spark, category), lake.catalog_matcher(), lake)
    if batch is None:
        batch = profiler.profile_newest(feed_name)
    else:
        profiler.profile_batch(feed_name, batch)
    return read_indicators(profiler.category, feed_name).filter(F.col(BATCH) == batch)


PROFILE_FEED_BATCH_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.MATCHED}, {sql.dictionary_cte("matched")},
    newest AS (SELECT * FROM dictionary WHERE ts = (SELECT max(processing_dttm) FROM specimens_valid)),
    {sql.indicator_ctes("newest")}, {_BOTH_INDICATORS}
SELECT * FROM with_dominant
"""


def profile_from_responses(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Profile every specimen batch using logged service responses and count each field's values by indicator."""
    lake = ResearchLake(spark, data_dir)
    profiler = Profiler(Category.given(spark, category), lake.response_matcher(), lake)
    profiler.backfill(["specimens"])
    return (
        read_indicators(profiler.category, "specimens")
        .groupBy(BATCH, "field_name", "dominant_uri")
        .agg(
            F.expr("count(DISTINCT field_value) AS matched_values"),
            F.expr("count_if(indicator = 'valid') AS valid_values"),
            F.expr("count_if(indicator = 'partial') AS partial_values"),
        )
    )


PROFILE_FROM_RESPONSES_SQL = f"""
WITH {sql.SPECIMEN_CELLS}, {sql.RESPONSE_DICTIONARY}, {sql.indicator_ctes("dictionary")}, {_BOTH_INDICATORS}
SELECT processing_dttm, field_name, dominant_uri, count(DISTINCT field_value) AS matched_values,
    count(*) FILTER (indicator = 'valid') AS valid_values, count(*) FILTER (indicator = 'partial') AS partial_values
FROM with_dominant GROUP BY ALL
"""


def profile_backfill(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Backfill all batches of all feeds in one job and return per-run row counts for the six result tables."""
    lake = ResearchLake(spark, data_dir)
    profiler = Profiler(Category.given(spark, category), lake.catalog_matcher(), lake)
    profiler.backfill()
    return count_stored_rows(profiler.category, lake.feed_names())


PROFILE_BACKFILL_SQL = f"""
WITH {sql.ALL_CELLS}, {sql.MATCHED}, {sql.dictionary_cte("matched")}, {sql.indicator_ctes("dictionary")},
    stored AS (
        SELECT feed_name, ts, 'schema' AS kind FROM ({SCHEMA_DICTIONARY_SQL})
        UNION ALL SELECT feed_name, ts, 'instance' FROM dictionary
        UNION ALL SELECT feed_name, ts, 'dominant' FROM dominant
        UNION ALL SELECT feed_name, processing_dttm, 'no_match' FROM vals WHERE field_name = 'subject_id'
        UNION ALL SELECT feed_name, processing_dttm, 'valid' FROM valid_rows
        UNION ALL SELECT feed_name, processing_dttm, 'partial' FROM partial_rows)
SELECT feed_name, ts, count(*) FILTER (kind = 'schema') AS schema_rows,
    count(*) FILTER (kind = 'instance') AS instance_rows,
    count(*) FILTER (kind = 'dominant') AS dominant_rows, count(*) FILTER (kind = 'no_match') AS no_match_rows,
    count(*) FILTER (kind = 'valid') AS valid_rows, count(*) FILTER (kind = 'partial') AS partial_rows
FROM stored GROUP BY ALL
"""


def profile_restart(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Simulate failure recovery on ``surveys``: stop after the last batch's dictionary stage, then restart twice.

    The first restart resumes that batch from the stored tables, and the second is a no-op.
    Returns the stored valid and partial matches, which are identical to those of an uninterrupted run.
    """
    lake = ResearchLake(spark, data_dir)
    category = Category.given(spark, category)
    runs = list_runs({"surveys": lake.feed("surveys")})

    interrupted_profiler = Profiler(category, lake.catalog_matcher(), lake)
    interrupted_profiler.profile(runs[:-1])
    interrupted_profiler.profile(runs[-1:], through=Stage.DICTIONARIES)
    for _ in range(2):
        Profiler(category, lake.catalog_matcher(), lake).backfill(["surveys"])
    return read_indicators(category, "surveys").drop("dominant_uri")


PROFILE_RESTART_SQL = f"""
WITH {sql.cell_ctes(sql.values_of("surveys"))}, {sql.MATCHED}, {sql.dictionary_cte("matched")},
    {sql.indicator_ctes("dictionary")}, {_BOTH_INDICATORS}
SELECT * FROM indicators
"""


def profile_free_text(
    spark: SparkSession, data_dir: str, category: Category | None = None
) -> DataFrame:
    """Profile every batch of case notes using free-text term matching and return the stored matches."""
    lake = ResearchLake(spark, data_dir)
    profiler = Profiler(Category.given(spark, category), lake.free_text_matcher(), lake)
    profiler.backfill(["case_notes"])
    return read_indicators_with_labels(profiler.category, "case_notes")


PROFILE_FREE_TEXT_SQL = f"""
WITH described AS ({INSTANCE_DICTIONARY_SPANS_SQL}), {sql.indicator_ctes("described")}, {_BOTH_INDICATORS}
SELECT indicator, processing_dttm, field_name, field_value, frequency, preferred_type, preferred_label, ontology_uri,
    dominant_uri
FROM with_dominant JOIN (SELECT *, ts AS processing_dttm FROM described)
    USING (processing_dttm, field_name, field_value, frequency)
"""


def stages_into_categories(
    spark: SparkSession, data_dir: str, categories: Mapping[str, Category] | None = None
) -> DataFrame:
    """Run each step separately for the ``clinic`` and ``lab`` categories and summarize stored results by column."""
    lake = ResearchLake(spark, data_dir)
    if categories is None:
        categories = {name: Category.scratch(spark, name) for name in CATEGORY_FEEDS}
    for step in Step:
        for name, feed_names in CATEGORY_FEEDS.items():
            Profiler(categories[name], lake.catalog_matcher(), lake).run_step(
                step, feed_names
            )
    reports = (
        summarize_stored_fields(categories[name], feed_names).select(
            F.lit(name).alias("category"), "*"
        )
        for name, feed_names in CATEGORY_FEEDS.items()
    )
    return reduce(DataFrame.union, reports).drop("data_type", "row_count")


STAGES_INTO_CATEGORIES_SQL = " UNION ALL ".join(
    f"""(
WITH {sql.cell_ctes(*map(sql.values_of, feed_names))}, {sql.MATCHED}, {sql.dictionary_cte("matched")},
    {sql.indicator_ctes("dictionary")}, named AS ({SCHEMA_DICTIONARY_SQL})
SELECT '{name}' AS category, feed_name, ts, field_name, named.ontology_uri AS name_uri,
    dominant.ontology_uri AS dominant_uri, {sql.field_row_count_sql("dictionary", "ts")} AS instance_rows,
    {sql.field_row_count_sql("valid_rows")} AS valid_rows, {sql.field_row_count_sql("partial_rows")} AS partial_rows,
    if(dominant.ontology_uri IS NULL, held, 0) AS kept_values
FROM ({" UNION ALL ".join(map(sql.filled_of, feed_names))}) filled
    LEFT JOIN named USING (feed_name, ts, field_name) LEFT JOIN dominant USING (feed_name, ts, field_name))"""
    for name, feed_names in CATEGORY_FEEDS.items()
)
