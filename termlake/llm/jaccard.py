"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

All functions drop rows with a null ``doc_id``. Rows with the same id are treated as one document, using the text with
the most shingles. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import measure
from termlake.llm.documents import with_row_key, select_unique_rows, whole_row
from termlake.llm.jaccard_candidates import Candidates, find_candidates
from termlake.llm.shingles import JaccardSimilarity
from termlake.operators.graphs import connected_components
from termlake.operators.joins import join_lookup
from termlake.scratch import ScratchDirectory

# Documents with the same bucket and set size are split into tiles of roughly this many for the join.
TILE_DOCUMENTS = 256


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their representatives.

    The first result has the ids ``source`` < ``target`` of two representatives and their ``jaccard`` similarity. The
    second has each ``doc_id``, its ``n_shingles`` and its ``representative``, the smallest id with the same set.
    The number of pairs is quadratic in group size; :func:`find_near_duplicate_groups` avoids enumerating them.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        candidates = find_candidates(docs, similarity, scratch)
        entries = candidates.entries.withColumn("component", F.col("doc_id"))
        edges = _verified(
            _join_across_components(entries, entries, similarity, scratch),
            candidates,
            similarity,
        )
        members = candidates.members.selectExpr(
            "doc_id", "size AS n_shingles", "representative"
        )
        return scratch.result(edges), scratch.result(members)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The components match those of the full similarity graph, but few of its edges are computed. Each bucket's documents
    are first compared with its most central one, which connects most near duplicates. After that, only pairs still in
    different components are compared. A document with no words forms a singleton group.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        members = _assign_component_ids(
            find_candidates(docs, similarity, scratch), similarity, scratch
        )
        return scratch.result(
            members.selectExpr("doc_id", "size AS n_shingles", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each group from :func:`find_near_duplicate_groups`."""
    rows = with_row_key(docs.filter(F.col("doc_id").isNotNull()), whole_row())
    with ScratchDirectory(docs.sparkSession) as scratch:
        candidates = find_candidates(docs, similarity, scratch)
        members = _assign_component_ids(candidates, similarity, scratch)
        selected_keys = members.filter("doc_id = component_id").withColumnRenamed(
            "doc_id", "row_id"
        )
        return select_unique_rows(
            rows, candidates.row_keys, selected_keys, scratch.result
        ).select("document.*")


def _assign_component_ids(
    candidates: Candidates, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``component_id`` to the members. It is always a representative's id, so only those are aggregated."""
    components = _find_components(candidates, similarity, scratch)
    component_ids = measure(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        scratch.table,
    )
    id_mapping = join_lookup(components, component_ids, ["component"]).filter(
        "node <> component_id"
    )
    id_mapping = measure(
        id_mapping.selectExpr("node AS representative", "component_id"), scratch.table
    )
    members = join_lookup(candidates.members, id_mapping, ["representative"], "left")
    return members.withColumn(
        "component_id", F.coalesce("component_id", "representative")
    )


def _find_components(
    candidates: Candidates, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``node`` and ``component`` for each representative with at least one edge."""
    centre_pairs = scratch.table(
        _pair_with_bucket_centres(candidates.entries, similarity, scratch)
    )
    edges = scratch.table(_verified(centre_pairs, candidates, similarity))
    components = connected_components(edges)

    remaining_pairs = _find_unconnected_pairs(
        _with_component(candidates.entries, components), similarity, scratch
    )
    unchecked_pairs = remaining_pairs.subtract(
        centre_pairs.select(F.least("source", "target"), F.greatest("source", "target"))
    )
    new_edges = measure(
        _verified(unchecked_pairs, candidates, similarity), scratch.table
    )
    return (
        components
        if new_edges.is_empty
        else connected_components(
            new_edges.rows.select("source", "target").union(components)
        )
    )


def _with_component(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Add each entry's ``component``, defaulting to its ``doc_id`` if the document has no edges."""
    joined = entries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {name: f"other_{name}" for name in entries.columns if name != "bucket"}
    )


def _can_reach_threshold(similarity: JaccardSimilarity) -> Column:
    return similarity.is_reached(
        F.least("room", "other_room"), F.col("size"), F.col("other_size")
    )


def _pair_with_bucket_centres(
    entries: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Pair each document (``source``) with its buckets' centres, the entries with the highest ``room / size``."""
    centrality = F.struct(F.expr("-room / size AS rank"), "doc_id", "size", "room")
    centres = (
        entries.groupBy("bucket")
        .agg(F.min(centrality).alias("centre"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        entries.join(
            _with_other_prefix(scratch.table(centres.select("bucket", "centre.*"))),
            "bucket",
        )
        .filter(
            (F.col("doc_id") != F.col("other_doc_id"))
            & _can_reach_threshold(similarity)
        )
        .selectExpr("doc_id AS source", "other_doc_id AS target")
        .distinct()
    )


def _find_unconnected_pairs(
    labelled: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Find candidate pairs that span two components.

    Every such pair has a document outside its bucket's largest component, so only those documents probe the join.
    """
    labelled = scratch.table(labelled)
    mixed_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).component.alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    entries = scratch.table(
        labelled.join(scratch.table(mixed_buckets.drop("n")), "bucket")
    )
    return _join_across_components(
        entries.filter("component <> largest"), entries, similarity, scratch
    )


def _join_across_components(
    probe_entries: DataFrame,
    entries: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return distinct (probe, entry) pairs from different components that share a bucket and can reach the threshold.

    Probes are first matched to compatible set sizes, which avoids joining them to large groups that cannot match.
    """
    tile_count = F.ceil(F.count("*") / TILE_DOCUMENTS).alias("tiles")
    size_stats = scratch.table(
        entries.groupBy("bucket", "size").agg(F.max("room").alias("room"), tile_count)
    )
    probes = (
        _with_other_prefix(probe_entries)
        .join(size_stats, "bucket")
        .filter(_can_reach_threshold(similarity))
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .drop("room", "tiles")
    )
    tiled = entries.join(size_stats.drop("room"), ["bucket", "size"])
    join_key = F.xxhash64("bucket", "size", "tile")
    return (
        tiled.withColumn("tile", F.expr("pmod(xxhash64(doc_id), tiles)"))
        .withColumn("place", join_key)
        .join(
            probes.withColumn("place", join_key).drop("bucket", "size", "tile"), "place"
        )
        .filter(
            (F.col("component") != F.col("other_component"))
            & _can_reach_threshold(similarity)
        )
        .selectExpr(
            "least(doc_id, other_doc_id) AS source",
            "greatest(doc_id, other_doc_id) AS target",
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, candidates: Candidates, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the pairs that meet the threshold. The target is joined last so Spark can detect and split its skew."""
    overlap = F.col("shared")
    source_size = F.size("own")
    target_size = F.size("other")
    return (
        pairs.join(candidates.sets.toDF("source", "own"), "source")
        .join(candidates.sets.toDF("target", "other"), "target")
        .withColumn("shared", F.size(F.array_intersect("own", "other")))
        .filter(similarity.is_reached(overlap, source_size, target_size))
        .select(
            "source",
            "target",
            (overlap / (source_size + target_size - overlap)).alias("jaccard"),
        )
    )
