"""Join value-level match results back to a feed's rows.

A cell's result depends on its value and on its batch's dominant ontologies. These are joined separately,
so the larger lookup has one row per field and value regardless of the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure, pin
from termlake.functions.text import fingerprint
from termlake.functions.values import cast_to_string, quoted_column, quoted
from termlake.operators.dominance import dominant_ontologies
from termlake.operators.fields import text_fields
from termlake.operators.frequencies import CELL_KEY, cells
from termlake.operators.joins import fits_broadcast, join_lookup
from termlake.operators.quality import classify_values
from termlake.operators.terms import best_labels, matched_frequencies, term_index
from termlake.sources.tables import BATCH

# Columns added by routing, prefixed to avoid collisions with feed columns.
ROUTE = "termlake_route"
BAD_FIELDS = "termlake_bad_fields"

JOINS_PER_METHOD = 6
ALL_PARTITIONS = 2**31 - 1


def route_records(feed: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``BAD_FIELDS`` and ``ROUTE`` (``clean`` or ``quarantine``) to every row.

    A field is coded in a batch if it has a valid cell in that batch. ``BAD_FIELDS`` is a sorted, comma-separated
    list of the coded fields that are invalid in the row. Nulls and empty strings are never flagged.
    """
    if conflicting_cols := {ROUTE, BAD_FIELDS}.intersection(
        map(str.lower, feed.columns)
    ):
        raise ValueError(
            f"the feed has been routed already: it has {sorted(conflicting_cols)}"
        )
    valid = classify_values(
        matched_frequencies(feed, index).drop("match_key", "class_uri")
    ).filter("is_valid")
    valid = pin(valid.select(BATCH, *CELL_KEY, "ontology_uri"))
    ontology_id = _ontology_number(valid)
    enriched, ontology_ids = join_cell_findings(
        feed, valid.select(*CELL_KEY, ontology_id.alias("finding")).distinct()
    )
    coded_fields = valid.groupBy(BATCH, "field_name").agg(
        F.collect_set(ontology_id).alias("finding")
    )
    enriched, accepted_ids = join_batch_findings(
        enriched, coded_fields, list(ontology_ids)
    )

    def flag_invalid_field(field: str) -> Column:
        """Return the field name if its cell is invalid. The check is null, so flags nothing, for uncoded fields."""
        is_invalid = ~F.array_contains(
            accepted_ids[field], F.coalesce(ontology_ids[field], F.lit(0))
        )
        return F.when(is_invalid & (cast_to_string(feed.schema[field]) != ""), field)

    invalid_fields = map(flag_invalid_field, ontology_ids)
    routed = enriched.select(
        *map(quoted, feed.columns), F.concat_ws(",", *invalid_fields).alias(BAD_FIELDS)
    )
    return routed.withColumn(
        ROUTE, F.expr(f"if({BAD_FIELDS} = '', 'clean', 'quarantine')")
    )


def standardize_values(
    feed: DataFrame, classes: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace each matched value in the string columns with its class's preferred label.

    The class comes from the field's dominant ontology if the value has a label there, otherwise from the
    value's best label. The value is left unchanged if the class has no preferred label.
    """
    index = term_index(classes, carry=["pref_label"])
    field_key = [BATCH, "field_name"]
    matched = matched_frequencies(
        feed, index, text_fields(feed) if fields is None else fields
    )
    matched = pin(matched.drop("label", "match_type", "class_uri"))
    dominant = measure(dominant_ontologies(matched, field_key).drop("total_sum"))
    ontology_id = _ontology_number(dominant.rows)
    ontology_labels = best_labels(index, ["match_key", "ontology_uri"]).selectExpr(
        "match_key", "ontology_uri", "coalesce(pref_label, '') AS dominant_label"
    )
    label_lookup = (
        join_lookup(matched.drop("ontology_uri"), dominant, field_key)
        .join(ontology_labels, ["match_key", "ontology_uri"], "left")
        .withColumn("label", F.coalesce("dominant_label", "pref_label"))
        .filter("label NOT IN ('', field_value)")
        .groupBy(*CELL_KEY)
        .agg(
            F.map_from_entries(F.collect_set(F.struct(ontology_id, "label"))).alias(
                "finding"
            )
        )
    )
    enriched, labels = join_cell_findings(feed, label_lookup)
    enriched, ontology_ids = join_batch_findings(
        enriched, dominant.rows.withColumn("finding", ontology_id), list(labels)
    )
    replacements = {
        name: F.coalesce(
            F.try_element_at(labels[name], ontology_ids[name]), quoted_column(name)
        )
        for name in labels
    }
    return enriched.select(
        *(
            replacements.get(name, quoted_column(name)).alias(name)
            for name in feed.columns
        )
    )


def join_cell_findings(
    feed: DataFrame, findings: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Join each cell's ``finding``, keyed by ``field_name`` and ``field_value``, to its row in the feed.

    Returns the joined feed and a mapping from each field with findings to its finding column, sorted by name.
    A small lookup is broadcast to avoid shuffling the feed; otherwise the feed is shuffled once, regardless
    of the number of fields.
    """
    lookup = measure(findings, fields=F.collect_set("field_name"))
    slots = {
        field: f"_finding_{i}"
        for i, field in enumerate(sorted(lookup.figures["fields"]))
    }
    if slots:
        join_fn = _join_each_field if fits_broadcast(lookup) else _join_by_row_hash
        feed = join_fn(feed, lookup, slots)
    return feed, {field: F.col(col_name) for field, col_name in slots.items()}


def join_batch_findings(
    feed: DataFrame, findings: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Like :func:`join_cell_findings`, but for findings keyed by batch and ``field_name``."""
    slots = {field: f"_batch_finding_{i}" for i, field in enumerate(fields)}
    if slots:
        feed = join_lookup(
            feed, _pivot_findings(findings, BATCH, slots), [BATCH], "left"
        )
    return feed, {field: F.col(col_name) for field, col_name in slots.items()}


def _ontology_number(df: DataFrame) -> Column:
    """Encode each ``ontology_uri`` in ``df`` as a compact 1-based ID for use in lookups."""
    uris = df.agg(F.sort_array(F.collect_set("ontology_uri"))).first()[0]
    return F.array_position(F.lit(uris).cast("array<string>"), F.col("ontology_uri"))


def _join_each_field(
    feed: DataFrame, lookup: MaterializedFrame, slots: dict[str, str]
) -> DataFrame:
    """Add the findings with one broadcast join per field.

    Whole-stage codegen compiles a chain of joins into one method, which the JIT skips if it is too long.
    A no-op ``coalesce`` starts a new method without a shuffle.
    """
    schema = feed.schema
    for i, (field, col_name) in enumerate(slots.items(), 1):
        if i % JOINS_PER_METHOD == 0:
            feed = feed.coalesce(ALL_PARTITIONS)
        field_lookup = lookup.rows.filter(F.col("field_name") == field)
        field_lookup = field_lookup.selectExpr(
            f"field_value AS {col_name}_value", f"finding AS {col_name}"
        )
        feed = feed.join(
            F.broadcast(field_lookup),
            cast_to_string(schema[field]) == F.col(f"{col_name}_value"),
            "left",
        )
    return feed


def _join_by_row_hash(
    feed: DataFrame, lookup: MaterializedFrame, slots: dict[str, str]
) -> DataFrame:
    """Join findings on a hash of each row's cells. Rows have no primary key, but equal cells have equal findings."""
    row_json = F.to_json(
        F.array(*(cast_to_string(feed.schema[name]) for name in slots))
    )
    keyed = feed.withColumn("_content", fingerprint(row_json))
    findings = join_lookup(cells(keyed, list(slots), ["_content"]), lookup, CELL_KEY)
    return join_lookup(
        keyed, _pivot_findings(findings, "_content", slots), ["_content"], "left"
    )


def _pivot_findings(findings: DataFrame, key: str, slots: dict[str, str]) -> DataFrame:
    """Pivot findings to one row per ``key``. ``slots`` maps each field to its output column name."""
    finding_exprs = {
        col_name: F.when(F.col("field_name") == field, F.col("finding"))
        for field, col_name in slots.items()
    }
    agg_exprs = (
        F.first(expr, ignorenulls=True).alias(col_name)
        for col_name, expr in finding_exprs.items()
    )
    return findings.groupBy(key).agg(*agg_exprs)
