"""Shared micro-batch utilities for the streaming jobs.

Each job takes a streaming DataFrame and a category and returns a writer; the caller sets a checkpoint
location and a trigger, or uses :func:`run_available_now`. Late data is always accepted, so there are no
watermarks. After a failure, Spark replays the last micro-batch with the same epoch ID, so every write is
designed to be idempotent. A checkpoint and the tables written with it must be managed together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termlake.checkpoints import measure, pin
from termlake.sources.category import Category
from termlake.sources.keyed import KeyedTable

EPOCH = "epoch"


def for_each_micro_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with the new or updated rows and the epoch ID of each non-empty micro-batch.

    The rows are materialized first, so streaming state is updated only once however often they are read.
    """

    def process_if_nonempty(batch_df: DataFrame, epoch_id: int) -> None:
        micro_batch = measure(batch_df)
        if not micro_batch.is_empty:
            process_batch(micro_batch.rows, epoch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_if_nonempty)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would cause skew by sending every copy of a frequent row to one task, whereas an aggregation
    combines duplicates before the shuffle. Relies on ``current_timestamp`` being constant within a micro-batch.
    """
    return (
        stream_df.withColumn("_arrival", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(_arrival) = max(_arrival) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def update_running_totals(
    category: Category,
    totals_table: KeyedTable,
    delta_df: DataFrame,
    epoch_id: int,
    **agg_funcs: str,
) -> None:
    """Merge a micro-batch's aggregates into running totals. ``agg_funcs`` maps columns to aggregate function names.

    Each stored row records the last epoch applied to it, so replaying a micro-batch does not double count.
    """
    key_cols = list(totals_table.key)
    existing_df = pin(totals_table.look_up(category, delta_df.select(key_cols)))
    unapplied_df = delta_df.join(
        existing_df.filter(F.col(EPOCH) >= epoch_id), key_cols, "left_anti"
    )
    agg_exprs = (
        F.expr(f"{function}({name}) AS {name}")
        for name, function in {**agg_funcs, EPOCH: "max"}.items()
    )
    totals_table.upsert(
        category,
        existing_df.unionByName(unapplied_df.withColumn(EPOCH, F.lit(epoch_id)))
        .groupBy(key_cols)
        .agg(*agg_exprs),
    )
