"""Streaming job that maintains each column's all-time dominant ontology from the value dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termlake.functions.text import fingerprint
from termlake.operators.dominance import FEED_FIELD_KEY
from termlake.sources.category import Category
from termlake.sources.keyed import KeyedTable
from termlake.sources.tables import DD_INSTANCE, LONG, TEXT, build_schema
from termlake.streaming.increments import (
    update_running_totals,
    deduplicate_stream,
    for_each_micro_batch,
)

RUNNING_WEIGHTS = KeyedTable(
    "running_ontology_weights",
    build_schema(
        feed_name=TEXT,
        field_name=TEXT,
        ontology_uri=TEXT,
        total_sum=LONG,
        last_ts=TEXT,
        epoch=LONG,
    ),
    (*FEED_FIELD_KEY, "ontology_uri"),
)

RUNNING_DOMINANCE = KeyedTable(
    "running_dominance",
    build_schema(
        feed_name=TEXT,
        field_name=TEXT,
        ontology_uri=TEXT,
        total_sum=LONG,
        field_sum=LONG,
        last_ts=TEXT,
    ),
    FEED_FIELD_KEY,
)


def keep_running_dominance(
    dictionary: DataFrame, category: Category
) -> DataStreamWriter:
    """Maintain ``running_dominance``. Exact duplicate rows are counted once, so replaying a run has no effect."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        delta_df = batch_df.groupBy(*RUNNING_WEIGHTS.key).agg(
            F.sum("frequency").alias("total_sum"), F.max("ts").alias("last_ts")
        )
        update_running_totals(
            category,
            RUNNING_WEIGHTS,
            delta_df,
            epoch_id,
            total_sum="sum",
            last_ts="max",
        )
        dominant_df = (
            RUNNING_WEIGHTS.look_up(category, batch_df.select(*FEED_FIELD_KEY))
            .groupBy(*FEED_FIELD_KEY)
            .agg(
                F.expr(
                    "min_by(ontology_uri, struct(-total_sum, ontology_uri)) AS ontology_uri"
                ),
                F.max("total_sum").alias("total_sum"),
                F.sum("total_sum").alias("field_sum"),
                F.max("last_ts").alias("last_ts"),
            )
        )
        RUNNING_DOMINANCE.upsert(category, dominant_df)

    row_hash = fingerprint(F.to_json(F.struct(*DD_INSTANCE.columns))).alias("whole_row")
    deduplicated_df = deduplicate_stream(
        dictionary.select(*RUNNING_WEIGHTS.key, "ts", "frequency", row_hash)
    )
    return for_each_micro_batch(deduplicated_df, process_batch)
