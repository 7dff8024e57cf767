"""Data quality reports based on matching a feed's values against the catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.functions.text import match_key
from termlake.operators.dominance import dominant_ontologies
from termlake.operators.frequencies import (
    union_across_feeds,
    cells,
    count_cells,
    field_values,
)
from termlake.operators.joins import BloomFilter, join_lookup
from termlake.operators.terms import (
    annotate_values,
    matched_frequencies,
    with_match_key,
)
from termlake.sources.tables import BATCH


def classify_values(
    matched: DataFrame,
    batch_cols: Sequence[str] = (BATCH,),
    dominant: DataFrame | None = None,
) -> DataFrame:
    """Classify counted and annotated values within each batch.

    Adds ``dominant_uri`` (the field's dominant ontology), ``home_field`` (the first field in the batch where
    the value's ontology is dominant, if any) and ``is_valid`` (the value exactly equals a preferred label of
    such an ontology). If ``dominant`` is not provided, it is computed from ``matched``.
    """
    field_key = [*batch_cols, "field_name"]
    if dominant is None:
        matched = pin(matched)
        dominant = dominant_ontologies(
            matched.filter("ontology_uri IS NOT NULL"), field_key
        )
    dominant_lookup = measure(dominant.select(*field_key, "ontology_uri"))
    home_fields = dominant_lookup.rows.groupBy(*batch_cols, "ontology_uri").agg(
        F.min("field_name").alias("home_field")
    )
    enriched = join_lookup(
        matched, dominant_lookup.renamed(ontology_uri="dominant_uri"), field_key, "left"
    )
    enriched = join_lookup(
        enriched,
        dominant_lookup.narrowed(home_fields),
        [*batch_cols, "ontology_uri"],
        "left",
    )
    is_valid = F.expr(
        "home_field IS NOT NULL AND match_type = 'PREF' AND field_value = label"
    )
    return enriched.withColumn("is_valid", is_valid)


def _count_and_classify_values(
    values: DataFrame, index: DataFrame, batch_cols: Sequence[str]
) -> DataFrame:
    """Count and classify all values in one scan. Values that cannot match are grouped under null."""
    flagged = BloomFilter(index, "match_key").flag(
        values, "may_match", match_key("field_value")
    )
    masked = flagged.withColumn(
        "field_value", F.expr("if(may_match, field_value, NULL)")
    ).drop("may_match")
    return classify_values(
        annotate_values(count_cells(masked), index, "left").drop(
            "match_key", "class_uri"
        ),
        batch_cols,
    )


def field_scorecard(feeds: Mapping[str, DataFrame], index: DataFrame) -> DataFrame:
    """Count blank, valid, partially matched and unmatched rows per feed, batch and profiled field."""
    values = union_across_feeds(feeds, field_values).withColumn(
        "blank", F.expr("coalesce(field_value, '') = ''")
    )
    return (
        _count_and_classify_values(values, index, ["feed_name", BATCH])
        .groupBy("feed_name", BATCH, "field_name")
        .agg(
            F.expr("sum(if(blank, frequency, 0)) AS blank_rows"),
            F.expr("sum(if(is_valid, frequency, 0)) AS valid_cells"),
            F.expr(
                "sum(if(label IS NOT NULL AND NOT is_valid, frequency, 0)) AS partial_cells"
            ),
            F.expr(
                "sum(if(label IS NULL AND NOT blank, frequency, 0)) AS unmatched_cells"
            ),
        )
        .withColumn(
            "valid_share",
            F.expr(
                "try_divide(valid_cells, valid_cells + partial_cells + unmatched_cells)"
            ),
        )
    )


def sender_quality(feed: DataFrame, index: DataFrame, sender_col: str) -> DataFrame:
    """Compute the share of valid cells and the ``sender_rank`` (worst first) per coded field and sender.

    A field is coded if it has at least one valid cell. Ranking runs after aggregation, on one row per sender.
    """
    field_window = Window.partitionBy("field_name")
    return (
        _count_and_classify_values(
            cells(feed, keep=[BATCH, sender_col]), index, [BATCH]
        )
        .groupBy("field_name", sender_col)
        .agg(
            F.expr("sum(frequency) AS cells"),
            F.expr("sum(if(is_valid, frequency, 0)) AS valid_cells"),
        )
        .withColumn("coded", F.max("valid_cells").over(field_window) > 0)
        .filter("coded")
        .withColumn("valid_share", F.expr("valid_cells / cells"))
        .withColumn("sender_rank", F.rank().over(field_window.orderBy("valid_share")))
        .drop("coded")
    )


def count_misplaced_values(
    feed: DataFrame, index: DataFrame, sender_col: str
) -> DataFrame:
    """Count the cells that appear to belong in another field (``likely_field``), per batch and sender.

    A cell is misplaced if it has no label in its own field's dominant ontology and its best label comes
    from the other field's dominant ontology.
    """
    candidates = classify_values(
        matched_frequencies(feed, index, per=[BATCH, sender_col]).drop("class_uri")
    ).filter("home_field IS NOT NULL AND ontology_uri <> dominant_uri")
    ontology_labels = index.selectExpr("match_key", "ontology_uri AS dominant_uri")
    return (
        candidates.join(ontology_labels, ["match_key", "dominant_uri"], "left_anti")
        .groupBy(
            BATCH, sender_col, "field_name", F.col("home_field").alias("likely_field")
        )
        .agg(F.sum("frequency").alias("cells"), F.count("*").alias("distinct_values"))
    )


def find_unmatched_values(feed: DataFrame, index: DataFrame) -> DataFrame:
    """Return the unmatched values in fields with at least one match. No indicator reports these values.

    Matched fields are identified first, so the values of key-like fields are never shuffled.
    """
    matched_fields = (
        matched_frequencies(feed, index).select(BATCH, "field_name").distinct()
    )
    matched_field_cells = join_lookup(
        cells(feed), matched_fields, [BATCH, "field_name"], "left_semi"
    )
    return (
        with_match_key(count_cells(matched_field_cells))
        .join(index, "match_key", "left_anti")
        .drop("match_key")
    )
