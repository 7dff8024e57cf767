"""Match whole values against the labels in a catalog of ontology classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from termlake.functions.text import match_key
from termlake.operators.frequencies import cells, count_cells
from termlake.operators.joins import BloomFilter
from termlake.operators.ranking import top_n_per_group
from termlake.sources.tables import BATCH

# Tie-break order for labels that match equally well. PREF sorts before SYN.
LABEL_ORDER = ("match_type", "ontology_uri", "class_uri", "label")


def term_index(classes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode each class into one row per preferred label (PREF) and distinct synonym (SYN), without a shuffle.

    Columns: ``match_key``, ``label``, ``match_type``, ``class_uri``, ``ontology_uri`` and the class
    columns in ``carry``. Null and empty labels are dropped.
    """
    class_cols = ["class_uri", "ontology_uri", *carry]
    labels_expr = (
        "concat(array(pref_label), coalesce(array_distinct(synonyms), array()))"
    )
    return (
        classes.selectExpr(
            *class_cols, f"posexplode({labels_expr}) AS (label_no, label)"
        )
        .filter("label <> ''")
        .selectExpr(
            "label", "if(label_no = 0, 'PREF', 'SYN') AS match_type", *class_cols
        )
        .select(match_key("label").alias("match_key"), "*")
    )


def best_labels(index: DataFrame, per: Sequence[str] = ("match_key",)) -> DataFrame:
    """Return the top-ranked label for each key, according to ``LABEL_ORDER``."""
    return top_n_per_group(index, per, LABEL_ORDER)


def with_match_key(values: DataFrame) -> DataFrame:
    return values.withColumn("match_key", match_key("field_value"))


def prefilter_values(values: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all values that match no label, using a map-side Bloom filter.

    IDs, dates and free text make up most of a feed's distinct values; this keeps them out of the shuffle.
    """
    return BloomFilter(index, "match_key").keep(values, match_key("field_value"))


def annotate_values(
    frequencies: DataFrame, index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each counted ``field_value`` to its best label. With ``how="left"``, unmatched values are kept.

    Values must be counted first to avoid skew: a value that fills a third of the feed is then one row per group.
    """
    return with_match_key(frequencies).join(best_labels(index), "match_key", how)


def matched_frequencies(
    feed: DataFrame,
    index: DataFrame,
    fields: Sequence[str] | None = None,
    per: Sequence[str] = (BATCH,),
) -> DataFrame:
    """Return the feed's distinct cells that match a label, each with its ``frequency`` and best label."""
    return annotate_values(
        count_cells(prefilter_values(cells(feed, fields, per), index)), index
    )
