"""Find each column's dominant ontology, the one with the highest total match frequency.

Every operator here first sums frequencies per ontology, so downstream window partitions hold one row per
ontology (or per run), regardless of the column's cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.operators.ranking import position, top_n_per_group

RUN_FIELD_KEY = ("feed_name", "ts", "field_name")
FEED_FIELD_KEY = ("feed_name", "field_name")


def dominance_order() -> list[Column]:
    """Return the sort order for ranking ontologies: ``total_sum`` descending, then URI ascending."""
    return [F.desc("total_sum"), F.asc("ontology_uri")]


def ontology_weights(
    dictionary: DataFrame, group_cols: Sequence[str] = RUN_FIELD_KEY
) -> DataFrame:
    """Sum the frequencies of each ontology in each group as ``total_sum``."""
    return dictionary.groupBy(*group_cols, "ontology_uri").agg(
        F.sum("frequency").alias("total_sum")
    )


def dominant_ontologies(
    dictionary: DataFrame, group_cols: Sequence[str] = RUN_FIELD_KEY
) -> DataFrame:
    """Return the top-ranked ontology in each group, with its ``total_sum``."""
    return top_n_per_group(
        ontology_weights(dictionary, group_cols), group_cols, dominance_order()
    )


def dominant_by_run(dictionary: DataFrame) -> DataFrame:
    """Return :func:`dominant_ontologies` per run and field, with each run's few rows in a single partition."""
    return top_n_per_group(
        ontology_weights(dictionary).repartition("feed_name", "ts"),
        RUN_FIELD_KEY,
        dominance_order(),
    )


def weight_breakdown(dictionary: DataFrame) -> DataFrame:
    """Return each ontology's distinct value count, weight share and rank per run and field."""
    return (
        dictionary.groupBy(*RUN_FIELD_KEY, "ontology_uri")
        .agg(
            F.sum("frequency").alias("total_sum"),
            F.count_distinct("field_value").alias("value_count"),
        )
        .withColumn(
            "weight_share",
            F.try_divide(
                "total_sum", F.sum("total_sum").over(Window.partitionBy(*RUN_FIELD_KEY))
            ),
        )
        .withColumn("weight_rank", position(RUN_FIELD_KEY, dominance_order()))
    )


def dominance_periods(dominant: DataFrame) -> DataFrame:
    """Collapse each field's consecutive runs with the same dominant ontology into a period.

    A period runs from ``from_ts`` until ``to_ts``, the start of the next one. The last has a null ``to_ts``.
    """
    field_window = Window.partitionBy(*FEED_FIELD_KEY)
    time_window = field_window.orderBy("ts")
    period_starts = dominant.withColumns(
        {
            "run_no": F.row_number().over(time_window),
            "previous_uri": F.lag("ontology_uri").over(time_window),
            "end_no": F.count("*").over(field_window) + 1,
        }
    ).filter("previous_uri IS DISTINCT FROM ontology_uri")
    return period_starts.select(
        *FEED_FIELD_KEY,
        F.col("ts").alias("from_ts"),
        F.lead("ts").over(time_window).alias("to_ts"),
        "ontology_uri",
        (
            F.coalesce(F.lead("run_no").over(time_window), "end_no") - F.col("run_no")
        ).alias("run_count"),
    )


def ontology_usage(dictionary: DataFrame, ontologies: DataFrame) -> DataFrame:
    """Compute lake-wide usage metrics for each ontology, including unused ones and ones no longer listed."""
    usage = (
        ontology_weights(dictionary)
        .withColumn("weight_rank", position(RUN_FIELD_KEY, dominance_order()))
        .groupBy("ontology_uri")
        .agg(
            F.count_distinct("feed_name").alias("feed_count"),
            F.count_distinct(*FEED_FIELD_KEY).alias("field_count"),
            F.sum("total_sum").alias("total_frequency"),
            F.expr("count_if(weight_rank = 1) AS dominant_count"),
        )
    )
    value_counts = dictionary.groupBy("ontology_uri").agg(
        F.count_distinct("field_value").alias("value_count")
    )
    metric_cols = [
        "feed_count",
        "field_count",
        "value_count",
        "total_frequency",
        "dominant_count",
    ]
    return (
        ontologies.withColumn("listed", F.lit(True))
        .join(usage.join(value_counts, "ontology_uri"), "ontology_uri", "full")
        .select("ontology_uri", "listed", "acronym", *metric_cols)
        .fillna({"listed": False, **dict.fromkeys(metric_cols, 0)})
    )
