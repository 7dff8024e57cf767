"""Relationships between catalog classes: ancestors, rollups and clusters of classes that share labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure, pin
from termlake.operators.dominance import FEED_FIELD_KEY
from termlake.operators.graphs import (
    connected_components,
    find_reachable_nodes,
    shortest_paths,
)
from termlake.operators.joins import join_lookup
from termlake.operators.ranking import top_n_per_group
from termlake.operators.terms import (
    best_labels,
    matched_frequencies,
    term_index,
    with_match_key,
)
from termlake.session import run_concurrently


class Hierarchy:
    """The catalog's class graph: ``nodes`` maps classes to numeric IDs and ``links`` holds child-to-parent edges.

    Traversal uses the IDs because they are much smaller than URIs. Parents missing from the catalog are
    ignored, and a class in a cycle is not its own ancestor.
    """

    def __init__(self, classes: DataFrame):
        self.nodes = measure(
            classes.select("class_uri", F.monotonically_increasing_id().alias("node"))
        )
        edges = classes.selectExpr(
            "class_uri", "explode(array_distinct(parent_uris)) AS parent_uri"
        )
        self.links = measure(
            self.numbered(
                self.numbered(edges, "class_uri", "source"), "parent_uri", "target"
            )
        )

    def numbered(
        self, df: DataFrame, uri_col: str = "class_uri", node_col: str = "node"
    ) -> DataFrame:
        """Replace the class URIs in ``uri_col`` with node IDs in ``node_col``, dropping rows with an unknown class."""
        return join_lookup(
            df, self.nodes.renamed(class_uri=uri_col, node=node_col), [uri_col]
        ).drop(uri_col)

    def spelled(
        self, df: DataFrame, node_col: str = "node", uri_col: str = "class_uri"
    ) -> DataFrame:
        """Replace the node IDs in ``node_col`` with class URIs in ``uri_col``."""
        return join_lookup(
            df, self.nodes.renamed(class_uri=uri_col, node=node_col), [node_col], "left"
        ).drop(node_col)

    def ancestors(self, df: DataFrame) -> DataFrame:
        """Pair each ``node`` in ``df`` with every ancestor (``target``), without traversing the rest of the catalog."""
        return find_reachable_nodes(
            df.selectExpr("node AS source"), self.links
        ).withColumnRenamed("source", "node")

    def roll_up(self, counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Roll up the ``direct`` count of each group and ``class_uri``, adding it to each ancestor exactly once.

        The result identifies each class by its ``node`` ID and includes its ``direct`` and ``total`` counts.
        """
        direct_counts = self.numbered(counts)
        ancestor_counts = join_lookup(
            direct_counts, self.ancestors(direct_counts), ["node"]
        )
        return (
            direct_counts.withColumn("total", F.col("direct"))
            .unionByName(
                ancestor_counts.selectExpr(
                    *group_cols, "target AS node", "0 AS direct", "direct AS total"
                )
            )
            .groupBy(*group_cols, "node")
            .agg(F.sum("direct").alias("direct"), F.sum("total").alias("total"))
        )


def class_ancestors(classes: DataFrame) -> DataFrame:
    """Return every ancestor (``ancestor_uri``) of each class, with its shortest-path ``distance``."""
    hierarchy = Hierarchy(classes)
    paths = shortest_paths(hierarchy.links.rows).rows
    paths = hierarchy.spelled(
        hierarchy.spelled(paths, "source"), "target", "ancestor_uri"
    )
    return paths.select("class_uri", "ancestor_uri", "distance")


def _with_hierarchy(
    counts: DataFrame, classes: DataFrame
) -> tuple[DataFrame, Hierarchy]:
    """Materialize the counts and build the hierarchy concurrently, since they are independent."""
    return tuple(
        run_concurrently(
            classes.sparkSession, [lambda: pin(counts), lambda: Hierarchy(classes)]
        )
    )


def concept_rollup(feed: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the matching cells per field and class, both directly and including the class's descendants."""
    matched = matched_frequencies(feed, term_index(classes), per=[])
    counts = matched.groupBy("field_name", "class_uri").agg(
        F.sum("frequency").alias("direct")
    )
    counts, hierarchy = _with_hierarchy(counts, classes)
    totals = hierarchy.spelled(hierarchy.roll_up(counts, ["field_name"]))
    return totals.selectExpr(
        "field_name", "class_uri", "direct AS direct_cells", "total AS total_cells"
    )


def field_concept_types(dictionary: DataFrame, classes: DataFrame) -> DataFrame:
    """For each field in the lake, find the most specific class covering over half of its matched values, if any.

    The most specific class is the one with the most ancestors. Ties are broken by the smallest URI.
    """
    values = with_match_key(
        dictionary.select(*FEED_FIELD_KEY, "field_value").distinct()
    )
    class_lookup = best_labels(term_index(classes)).select("match_key", "class_uri")
    classified = join_lookup(values, class_lookup, ["match_key"], "left")
    counts = classified.groupBy(*FEED_FIELD_KEY, "class_uri").agg(
        F.count("class_uri").alias("direct")
    )
    counts, hierarchy = _with_hierarchy(counts, classes)

    field_counts = measure(
        counts.groupBy(*FEED_FIELD_KEY).agg(F.sum("direct").alias("matched_values"))
    )
    totals = join_lookup(
        hierarchy.roll_up(counts, FEED_FIELD_KEY), field_counts, FEED_FIELD_KEY
    )
    candidates = pin(totals.filter("2 * total > matched_values"))
    ancestor_counts = (
        hierarchy.ancestors(candidates)
        .groupBy("node")
        .agg(F.count("*").alias("ancestors"))
    )
    candidates = hierarchy.spelled(
        join_lookup(candidates, ancestor_counts, ["node"], "left")
    )
    most_specific = top_n_per_group(
        candidates, FEED_FIELD_KEY, [F.desc_nulls_last("ancestors"), "class_uri"]
    )
    most_specific = most_specific.selectExpr(
        *FEED_FIELD_KEY, "class_uri", "total AS covered_values"
    )
    return field_counts.rows.join(most_specific, list(FEED_FIELD_KEY), "left")


def synonym_clusters(classes: DataFrame) -> DataFrame:
    """Cluster classes transitively connected by shared labels. A cluster is identified by its smallest class URI.

    Classes that share a label are linked to a single hub class rather than pairwise, so even a very
    common label adds only one edge per class.
    """
    class_labels = term_index(classes).selectExpr("match_key", "class_uri AS source")
    hubs = class_labels.groupBy("match_key").agg(
        F.min("source").alias("target"), F.count("*").alias("holders")
    )
    edges = join_lookup(
        class_labels, hubs.filter("holders > 1").drop("holders"), ["match_key"]
    )
    components = connected_components(edges).withColumnRenamed("node", "class_uri")
    members = (
        classes.select("class_uri", "ontology_uri")
        .join(components, "class_uri", "left")
        .withColumn("component", F.coalesce("component", "class_uri"))
    )
    clusters = members.groupBy("component").agg(
        F.min("class_uri").alias("cluster_uri"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("ontology_uri").alias("ontology_count"),
    )
    clustered = join_lookup(members, clusters, ["component"])
    return clustered.select(
        "class_uri", "cluster_uri", "cluster_size", "ontology_count"
    )
