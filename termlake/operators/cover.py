"""Find a small set of ontologies that covers all of a column's matched values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.catalog import ontologies_by_label
from termlake.operators.frequencies import cells, count_cells
from termlake.operators.terms import prefilter_values, with_match_key
from termlake.sources.tables import BATCH


def greedy_ontology_cover(feed: DataFrame, index: DataFrame) -> DataFrame:
    """Run greedy set cover per batch and field, repeatedly selecting the ontology that covers the most new cells.

    Ties go to the smallest URI. Spark pre-aggregates cell counts by the set of ontologies that covers them, so
    each pandas group has one row per set and its size is bounded by the catalog rather than by the feed.
    """

    def select_ontologies(
        group_key: tuple, ontology_sets: pd.DataFrame
    ) -> pd.DataFrame:
        uncovered = (
            ontology_sets[["ontologies", "cells"]]
            .reset_index(drop=True)
            .explode("ontologies")
        )
        selected, covered_cells = [], 0
        while len(uncovered):
            gains = uncovered.groupby("ontologies", sort=True)["cells"].sum()
            best_uri = gains.idxmax()
            covered_cells += gains[best_uri]
            selected.append(
                (
                    *group_key,
                    len(selected) + 1,
                    best_uri,
                    gains[best_uri],
                    covered_cells,
                )
            )
            uncovered = uncovered.drop(
                uncovered.index[uncovered["ontologies"] == best_uri]
            )
        return pd.DataFrame(selected)

    match_keys = with_match_key(prefilter_values(cells(feed), index)).drop(
        "field_value"
    )
    return (
        count_cells(match_keys)
        .join(ontologies_by_label(index), "match_key")
        .groupBy(F.col(BATCH).cast("string").alias(BATCH), "field_name", "ontologies")
        .agg(F.sum("frequency").alias("cells"))
        .groupBy(BATCH, "field_name")
        .applyInPandas(
            select_ontologies,
            f"{BATCH} string, field_name string, pick_no int, ontology_uri string, new_cells long, covered_cells long",
        )
    )
