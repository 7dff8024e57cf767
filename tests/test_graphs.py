"""Tests for reachability and connected components, checked against a reference breadth-first search."""

import random

from termlake.checkpoints import measure
from termlake.operators.graphs import (
    connected_components,
    find_reachable_nodes,
    shortest_paths,
)
from termlake.operators.hierarchy import (
    class_ancestors,
    concept_rollup,
    synonym_clusters,
)
from tests.support import catalog, create_df, collect_sorted_rows

EDGE_SCHEMA = "source int, target int"


def compute_shortest_distances(start, edges):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            target for source, target in edges if source in frontier
        } - set(distances), depth + 1
    return distances


def find_connected_components(assignments):
    components = {}
    for node, component_id in assignments:
        components.setdefault(component_id, set()).add(node)
    return set(map(frozenset, components.values()))


def test_shortest_paths_through_chains_cycles_and_shortcuts(spark, either_join):
    rng = random.Random(3)
    edges = {(n, n + 1) for n in range(100, 134)} | {
        (rng.randrange(25), rng.randrange(25)) for _ in range(35)
    }
    expected = sorted(
        (source, target, distance)
        for source in {source for source, _ in edges}
        for target, distance in compute_shortest_distances(source, edges).items()
        if distance
    )
    assert (
        collect_sorted_rows(shortest_paths(create_df(spark, EDGE_SCHEMA, *edges)).rows)
        == expected
    )

    sources_df = create_df(spark, "source int", (3,), (3,), (8,), (121,), (500,))
    reachable_df = find_reachable_nodes(
        sources_df, measure(create_df(spark, EDGE_SCHEMA, *edges))
    )
    assert collect_sorted_rows(reachable_df) == [
        path[:2] for path in expected if path[0] in (3, 8, 121)
    ]


def test_connected_components_of_sparse_random_graph(spark, either_join):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(36)] + [(99, 99)]
    undirected_edges = {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}
    expected = {
        frozenset(compute_shortest_distances(node, undirected_edges))
        for node, _ in undirected_edges
    }
    assert (
        find_connected_components(
            collect_sorted_rows(
                connected_components(create_df(spark, EDGE_SCHEMA, *edges))
            )
        )
        == expected
    )


def test_large_path_and_star_graphs_each_form_one_component(spark):
    edges_df = spark.range(6000).selectExpr(
        "id AS source", "if(id < 3000, id - 1, 9999) AS target"
    )
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert collect_sorted_rows(sizes_df, "count") == [(3001,), (3001,)]


def test_ancestors_exclude_unknown_parents_and_self_references(spark):
    parents = {"a": ["b", "b", "a", "ghost", None], "b": ["a"], "c": None}
    classes_df = catalog(
        spark,
        *(
            (uri, "O", uri, None, None, parent_uris)
            for uri, parent_uris in parents.items()
        )
    )
    assert collect_sorted_rows(class_ancestors(classes_df)) == [
        ("a", "b", 1),
        ("b", "a", 1),
    ]


def test_rollup_does_not_double_count_cells_across_multiple_paths(spark):
    parents = {
        "leaf": ["left", "right"],
        "left": ["root"],
        "right": ["root"],
        "root": [],
    }
    classes_df = catalog(
        spark,
        *(
            (uri, "O", uri, None, None, parent_uris)
            for uri, parent_uris in parents.items()
        )
    )
    feed_df = create_df(
        spark,
        "v string, processing_dttm string",
        ("leaf", "1"),
        ("LEAF", "2"),
        ("root", "1"),
    )
    assert collect_sorted_rows(
        concept_rollup(feed_df, classes_df), "class_uri", "direct_cells", "total_cells"
    ) == [
        ("leaf", 2, 2),
        ("left", 0, 2),
        ("right", 0, 2),
        ("root", 1, 3),
    ]


def test_classes_without_shared_labels_form_singleton_clusters(spark):
    classes_df = catalog(spark, ("a", "O", "x", ["x", ""]), ("b", "O", "", [None]))
    assert collect_sorted_rows(synonym_clusters(classes_df)) == [
        ("a", "a", 1, 1),
        ("b", "b", 1, 1),
    ]
