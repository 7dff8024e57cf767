"""Reachability and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure
from termlake.operators.joins import join_lookup
from termlake.scratch import ScratchDirectory

PASSES_PER_HASH = 4
STEPS_PER_PASS = 6


def shortest_paths(edges: DataFrame) -> MaterializedFrame:
    """Compute the shortest ``distance``, in hops, from each ``source`` to every other reachable ``target``.

    ``edges`` must be unique on (``source``, ``target``); cycles are allowed. Each iteration doubles the search
    depth: a shortest path beyond the current depth is a path of exactly that length followed by a known path.
    """
    direct_paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS distance"
    )
    with ScratchDirectory(edges.sparkSession) as scratch:
        paths, depth = measure(direct_paths, longest=F.max("distance")), 1
        while paths.figures["longest"] == depth:
            frontier = paths.rows.filter(f"distance = {depth}").selectExpr(
                "source", "target AS via"
            )
            extended = (
                join_lookup(frontier, paths.renamed(source="via"), ["via"])
                .filter("source <> target")
                .selectExpr("source", "target", f"distance + {depth}")
            )
            shortest = (
                paths.rows.union(extended)
                .groupBy("source", "target")
                .agg(F.min("distance").alias("distance"))
            )
            paths, depth = (
                measure(shortest, scratch.table, longest=F.max("distance")),
                2 * depth,
            )
        return paths.narrowed(scratch.result(paths.rows))


def find_reachable_nodes(sources: DataFrame, edges: MaterializedFrame) -> DataFrame:
    """Pair each ``source`` in ``sources`` with every other reachable ``target``, traversing only from those nodes.

    Uses breadth-first search. Each iteration expands the frontier by several hops; the next frontier is the
    pairs first discovered on the final hop.
    """
    frontier = sources.selectExpr("source", "source AS target").distinct()
    visited = frontier.filter("false")
    hop_cols = [f"step_{i}" for i in range(STEPS_PER_PASS)]
    with ScratchDirectory(sources.sparkSession) as scratch:
        while True:
            paths = frontier
            for from_col, to_col in zip(["target", *hop_cols], hop_cols):
                hop_edges = edges.narrowed(
                    edges.rows.select("source", "target").toDF(from_col, to_col)
                )
                paths = join_lookup(paths, hop_edges, [from_col], "left", costly=True)
            reached = (
                paths.select(
                    "source", F.posexplode(F.array(*hop_cols)).alias("step", "target")
                )
                .filter("source <> target")
                .groupBy("source", "target")
                .agg((F.min("step") == STEPS_PER_PASS - 1).alias("is_far"))
            )
            unvisited = reached.join(visited, ["source", "target"], "left_anti")
            new_pairs = measure(unvisited, scratch.table, far=F.count_if("is_far"))
            visited, frontier = visited.union(
                new_pairs.rows.drop("is_far")
            ), new_pairs.rows.filter("is_far").drop("is_far")
            if not new_pairs.figures["far"]:
                return scratch.result(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration maps every node to the node
    with the smallest hash among itself and its neighbours, which shrinks any graph, including long chains,
    by a constant factor. A hash seed is reused for several iterations because its second iteration contracts
    an entire star. The mappings are then composed in reverse order, starting from the last and smallest.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        remaining_edges = measure(
            edges.filter("source <> target").select("source", "target")
        )
        mappings = []
        while not remaining_edges.is_empty:
            mappings.append(
                measure(
                    _min_hash_neighbours(
                        remaining_edges.rows, seed=len(mappings) // PASSES_PER_HASH
                    )
                )
            )
            remaining_edges = measure(
                _contract_edges(remaining_edges.rows, mappings[-1]), scratch.table
            )

        if not mappings:
            return remaining_edges.rows.toDF("node", "component")
        components = mappings.pop()
        for mapping in reversed(mappings):
            next_mapping = components.narrowed(
                components.rows.toDF("component", "later")
            )
            composed = join_lookup(mapping.rows, next_mapping, ["component"], "left")
            components = measure(
                composed.selectExpr("node", "coalesce(later, component) AS component")
            )
        return scratch.result(components.rows)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_sql = "explode(array(source, target))"
    return (
        edges.selectExpr("*", f"{endpoints_sql} AS node")
        .selectExpr("node", f"{endpoints_sql} AS choice")
        .groupBy("node")
        .agg(
            F.min_by(
                "choice", F.struct(F.xxhash64(F.lit(seed), "choice"), "choice")
            ).alias("component")
        )
    )


def _contract_edges(edges: DataFrame, mapping: MaterializedFrame) -> DataFrame:
    edges = join_lookup(
        edges, mapping.renamed(node="source", component="a"), ["source"]
    )
    edges = join_lookup(
        edges, mapping.renamed(node="target", component="b"), ["target"]
    )
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        .distinct()
    )
