"""Validate the ontology class catalog and refresh it from the service's class documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import pin
from termlake.operators.frequencies import CELL_KEY, cells, count_cells
from termlake.operators.joins import join_lookup
from termlake.operators.terms import (
    LABEL_ORDER,
    best_labels,
    prefilter_values,
    term_index,
    with_match_key,
)
from termlake.sources.tables import BATCH

# Row-level validation checks. They expect a ``labels`` column with the class's non-empty labels, including synonyms.
ROW_ERROR_CONDITIONS = {
    "no_pref_label": "coalesce(pref_label, '') = ''",
    "blank_synonym": "exists(synonyms, synonym -> coalesce(synonym, '') = '')",
    "padded_label": "exists(labels, label -> startswith(label, ' ') OR endswith(label, ' '))",
    "repeated_label": "size(array_distinct(transform(labels, label -> lower(label)))) < size(labels)",
    "own_parent": "array_contains(parent_uris, class_uri)",
}


def find_catalog_errors(classes: DataFrame, ontologies: DataFrame) -> DataFrame:
    """Return one row per class and error: ``ROW_ERROR_CONDITIONS``, ``unknown_ontology`` and ``unknown_parent``."""
    checks = ", ".join(
        f"if({condition}, '{error}', NULL)"
        for error, condition in ROW_ERROR_CONDITIONS.items()
    )
    labels = F.expr(
        "filter(concat(array(pref_label), coalesce(synonyms, array())), label -> label <> '')"
    )
    row_errors = classes.withColumn("labels", labels).withColumn(
        "fault", F.expr(f"explode(array({checks}))")
    )

    parents = classes.selectExpr(
        "class_uri", "ontology_uri", "explode(parent_uris) AS parent_uri"
    ).dropna()
    orphans = join_lookup(
        parents,
        classes.selectExpr("class_uri AS parent_uri"),
        ["parent_uri"],
        "left_anti",
    )
    unknown_ontology_rows = join_lookup(
        classes, ontologies.select("ontology_uri"), ["ontology_uri"], "left_anti"
    )
    return (
        row_errors.filter("fault IS NOT NULL")
        .select("class_uri", "fault", "ontology_uri")
        .union(
            unknown_ontology_rows.selectExpr(
                "class_uri", "'unknown_ontology'", "ontology_uri"
            )
        )
        .union(
            orphans.selectExpr(
                "class_uri", "'unknown_parent'", "ontology_uri"
            ).distinct()
        )
    )


def find_ambiguous_labels(classes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return labels shared by multiple classes, with the class each resolves to and its stored frequency."""
    ambiguous = (
        term_index(classes)
        .groupBy("match_key")
        .agg(
            F.count_distinct("class_uri").alias("class_count"),
            F.size(F.collect_set("ontology_uri")).cast("long").alias("ontology_count"),
            F.expr("count_if(match_type = 'PREF') AS pref_count"),
            F.min_by("class_uri", F.struct(*LABEL_ORDER)).alias("chosen_class_uri"),
        )
        .filter("class_count > 1")
    )
    frequencies = (
        with_match_key(dictionary)
        .groupBy("match_key")
        .agg(F.sum("frequency").alias("stored_frequency"))
    )
    return ambiguous.join(frequencies, "match_key", "left").fillna(
        {"stored_frequency": 0}
    )


def ontologies_by_label(index: DataFrame) -> DataFrame:
    """Return each ``match_key`` with a sorted array of the ``ontologies`` that contain it."""
    return index.groupBy("match_key").agg(
        F.sort_array(F.collect_set("ontology_uri")).alias("ontologies")
    )


def ontology_overlap(classes: DataFrame) -> DataFrame:
    """Compute the shared label count and Jaccard similarity for each pair of ontologies with a label in common.

    Labels are pre-aggregated by the set of ontologies that contain them, so a pair is generated once per
    distinct set rather than once per label or class.
    """
    ontology_sets = pin(
        ontologies_by_label(term_index(classes))
        .groupBy("ontologies")
        .agg(F.count("*").alias("labels"))
    )
    members = ontology_sets.selectExpr(
        "*", "posexplode(ontologies) AS (place, ontology_a)"
    )
    label_counts = members.groupBy("ontology_a").agg(F.sum("labels").alias("a_labels"))
    return (
        members.withColumn(
            "ontology_b",
            F.expr("explode(slice(ontologies, place + 2, size(ontologies)))"),
        )
        .groupBy("ontology_a", "ontology_b")
        .agg(F.sum("labels").alias("shared_labels"))
        .join(label_counts, "ontology_a")
        .join(label_counts.toDF("ontology_b", "b_labels"), "ontology_b")
        .selectExpr(
            "ontology_a",
            "ontology_b",
            "shared_labels",
            "a_labels",
            "b_labels",
            "shared_labels / (a_labels + b_labels - shared_labels) AS similarity",
        )
    )


def upsert_class_documents(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the catalog with class documents upserted and a ``change_kind`` of ``inserted``, ``updated`` or ``kept``.

    Documents without an ontology are ignored. Existing parents are preserved, null synonym and definition
    arrays become empty, and no class is deleted.
    """
    content_sql = """struct(ontology_uri, pref_label, coalesce(synonyms, array()) AS synonyms,
                        coalesce(definitions, array()) AS definitions)"""
    existing = classes.selectExpr(
        "class_uri", f"{content_sql} AS stored", "parent_uris"
    )
    updates = documents.filter("ontology_uri IS NOT NULL").selectExpr(
        "class_uri", f"{content_sql} AS fetched"
    )
    change_sql = "CASE WHEN stored IS NULL THEN 'inserted' WHEN fetched <> stored THEN 'updated' ELSE 'kept' END"
    return (
        existing.join(updates, "class_uri", "full")
        .selectExpr(
            "class_uri",
            "coalesce(fetched, stored) AS merged",
            "parent_uris",
            f"{change_sql} AS change_kind",
        )
        .select("class_uri", "merged.*", "parent_uris", "change_kind")
    )


def refresh_impact(
    feed: DataFrame, old_classes: DataFrame, new_classes: DataFrame
) -> DataFrame:
    """Return feed values whose best label changes class or match type in the new catalog; null means unmatched.

    The two catalogs are compared first, so only cells with an affected label are counted.
    """

    def get_best_matches(classes: DataFrame, prefix: str) -> DataFrame:
        best_matches = best_labels(term_index(classes))
        return best_matches.selectExpr(
            "match_key",
            f"class_uri AS {prefix}_class_uri",
            f"match_type AS {prefix}_type",
        )

    match_cols = ["old_class_uri", "old_type", "new_class_uri", "new_type"]
    changed_labels = pin(
        get_best_matches(old_classes, "old")
        .join(get_best_matches(new_classes, "new"), "match_key", "full")
        .filter(
            "old_class_uri IS DISTINCT FROM new_class_uri OR old_type IS DISTINCT FROM new_type"
        )
    )
    return (
        with_match_key(count_cells(prefilter_values(cells(feed), changed_labels)))
        .join(changed_labels, "match_key")
        .groupBy(*CELL_KEY, *match_cols)
        .agg(
            F.sum("frequency").alias("frequency"),
            F.count("*").alias("batch_count"),
            F.min(BATCH).alias("first_dttm"),
        )
    )
