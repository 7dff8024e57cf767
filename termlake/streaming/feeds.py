"""Streaming jobs that process feed rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termlake.checkpoints import measure
from termlake.operators.dictionary import candidate_frequencies
from termlake.operators.dominance import RUN_FIELD_KEY, dominant_ontologies
from termlake.operators.fields import text_fields
from termlake.operators.frequencies import CELL_KEY, cells
from termlake.operators.matchers import Matcher
from termlake.operators.quality import classify_values
from termlake.operators.terms import term_index, with_match_key
from termlake.sources.category import Category, build_key_filter
from termlake.sources.tables import (
    BATCH,
    DD_INSTANCE,
    DOMINANT_ONTOLOGY,
    LONG,
    RUN,
    TEXT,
    Table,
    build_schema,
)
from termlake.streaming.increments import (
    EPOCH,
    deduplicate_stream,
    for_each_micro_batch,
)


def maintain_profile(
    feed_name: str, stream_df: DataFrame, matcher: Matcher, category: Category
) -> DataStreamWriter:
    """Maintain the feed's rows in ``dd_instance`` and ``dominant_ontology``. A feed batch may span micro-batches.

    Streaming state holds the counts of candidate values. Each micro-batch emits cumulative counts for the
    values it changed, and only the partitions of the affected feed batches are overwritten.
    """
    for table in (DD_INSTANCE, DOMINANT_ONTOLOGY):
        category.create(table)

    def process_batch(counts_df: DataFrame, epoch_id: int) -> None:
        updates = measure(
            matcher.describe_values(counts_df), runs=F.collect_set(F.struct(*RUN))
        )
        partition_filter = build_key_filter(RUN, updates.figures["runs"])
        existing_df = category.read(DD_INSTANCE).filter(partition_filter)
        unchanged_df = existing_df.join(
            updates.rows, [*RUN_FIELD_KEY, "field_value"], "left_anti"
        )
        category.overwrite(DD_INSTANCE, unchanged_df.unionByName(updates.rows))
        category.overwrite(
            DOMINANT_ONTOLOGY,
            dominant_ontologies(category.read(DD_INSTANCE).filter(partition_filter)),
        )

    return for_each_micro_batch(
        candidate_frequencies({feed_name: stream_df}, matcher), process_batch
    )


def current_profile(category: Category, feed_name: str) -> DataFrame:
    """Return the feed's stored values, each classified as ``valid`` or ``partial`` within its batch."""
    feed_filter = F.col("feed_name") == feed_name
    values_df = category.read(DD_INSTANCE).filter(feed_filter)
    label_exprs = ("preferred_type AS match_type", "preferred_label AS label")
    values_df = values_df.selectExpr(
        "ts", *CELL_KEY, "frequency", "ontology_uri", *label_exprs
    )
    indicator_expr = "if(is_valid, 'valid', 'partial') AS indicator"
    return classify_values(
        values_df, ["ts"], category.read(DOMINANT_ONTOLOGY).filter(feed_filter)
    ).selectExpr(
        f"ts AS {BATCH}",
        *CELL_KEY,
        "frequency",
        "ontology_uri",
        "dominant_uri",
        indicator_expr,
    )


def unknown_values_table(feed_name: str) -> Table:
    return Table(
        f"{feed_name}_unknown_values",
        build_schema(field_name=TEXT, match_key=TEXT, epoch=LONG),
        (EPOCH,),
    )


def queue_unknown_values(
    feed_name: str, stream_df: DataFrame, classes_df: DataFrame, category: Category
) -> DataStreamWriter:
    """Queue string values missing from the ontology catalog for review, once per field, on first occurrence."""
    queue_table = unknown_values_table(feed_name)
    category.create(queue_table)

    def process_batch(new_values_df: DataFrame, epoch_id: int) -> None:
        unmatched_df = new_values_df.join(
            term_index(classes_df), "match_key", "left_anti"
        )
        category.overwrite(queue_table, unmatched_df.withColumn(EPOCH, F.lit(epoch_id)))

    keys_df = with_match_key(cells(stream_df, text_fields(stream_df))).select(
        "field_name", "match_key"
    )
    return for_each_micro_batch(deduplicate_stream(keys_df), process_batch)
