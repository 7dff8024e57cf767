"""Candidate generation for the Jaccard join: bucket documents so that every similar pair shares a bucket."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.checkpoints import MaterializedFrame, measure
from termlake.llm.arrays import to_list_array, to_struct_array
from termlake.llm.documents import ROW_KEY, with_row_key, select_unique_rows
from termlake.llm.partenum import PartEnum
from termlake.llm.repeated_keys import Records, records_with_repeated_key
from termlake.llm.shingles import JaccardSimilarity
from termlake.llm.texts import TextArray, apply_text_kernel
from termlake.operators.joins import join_lookup
from termlake.scratch import ScratchDirectory

# Signatures shared by more than this many documents are hot keys, and their documents are rebucketed.
MAX_SIGNATURE_DOCUMENTS = 24

SIGNATURE_FIELDS = {
    "key": np.int64,
    "doc_id": np.int64,
    "band": np.int8,
    "part": np.int32,
}


@dataclass(frozen=True)
class Candidates:
    """Similarity join candidates. Documents with identical shingle sets are represented by their smallest id.

    - ``row_keys``: the ``ROW_KEY`` of each row with a non-null id, including duplicates
    - ``members``: each ``doc_id``, the ``row_variant`` of its text, the ``size`` of its set, and its ``representative``
    - ``entries``: a representative's ``doc_id`` and ``size`` per ``bucket``. Every similar pair shares a bucket in
      which both ``room`` values are upper bounds on their overlap.
    - ``sets``: the ``shingles`` of each ``doc_id`` that has an entry
    """

    row_keys: DataFrame
    members: DataFrame
    entries: DataFrame
    sets: DataFrame


def find_candidates(
    docs: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> Candidates:
    """Bucket documents by shared PartEnum signatures. Only the texts that remain after pruning are shuffled."""
    rows = with_row_key(docs.filter(F.col("doc_id").isNotNull()), "text")
    scheme = PartEnum(similarity.percent)
    summarize = partial(_summarize_shingle_sets, similarity=similarity, scheme=scheme)
    summary = apply_text_kernel(
        summarize, "size long, fingerprint binary, signatures long", "text"
    ).alias("summary")
    summaries = scratch.table(
        rows.select(*ROW_KEY, summary).select(*ROW_KEY, "summary.*")
    )
    members = _assign_representatives(summaries, scratch)
    representatives = members.rows.filter("doc_id = representative").withColumn(
        "row_id", F.col("doc_id")
    )

    shared_signatures = records_with_repeated_key(
        select_unique_rows(rows, summaries, representatives, scratch.table),
        partial(_compute_signatures, similarity=similarity, scheme=scheme),
        SIGNATURE_FIELDS,
        members.figures["signatures"] or 0,
    )
    selected_signatures = _select_rarest_signatures(
        shared_signatures, representatives, scheme, scratch
    )

    candidate_keys = (
        selected_signatures.select("doc_id", "is_crowded")
        .distinct()
        .join(representatives, "doc_id")
    )
    candidate_keys = measure(
        candidate_keys.select(*ROW_KEY, "is_crowded"), scratch.table
    )
    shingles = apply_text_kernel(
        partial(_shingle_lists, similarity=similarity), "array<long>", "text"
    ).alias("shingles")
    texts = join_lookup(rows, candidate_keys, ROW_KEY).dropDuplicates(ROW_KEY)
    shingle_sets = scratch.table(
        texts.select(F.col("row_id").alias("doc_id"), "is_crowded", shingles)
    )

    entries = scratch.table(
        _small_bucket_entries(selected_signatures).union(
            _rebucket_by_rarest_shingles(
                shingle_sets.filter("is_crowded"), similarity, scratch
            )
        )
    )
    return Candidates(
        summaries.select(ROW_KEY),
        members.rows.drop("signatures"),
        entries,
        shingle_sets.drop("is_crowded"),
    )


def _assign_representatives(
    summaries: DataFrame, scratch: ScratchDirectory
) -> MaterializedFrame:
    """Keep the largest shingle set per id and assign its representative, the smallest id with an identical set."""
    largest = F.max(F.struct("size", "fingerprint", "row_variant", "signatures")).alias(
        "largest"
    )
    documents = (
        summaries.groupBy(F.col("row_id").alias("doc_id"))
        .agg(largest)
        .select("doc_id", "largest.*")
    )
    by_fingerprint = documents.filter("size > 0").groupBy("fingerprint")
    min_ids = by_fingerprint.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    members = join_lookup(
        documents,
        measure(min_ids.filter("n > 1").drop("n"), scratch.table),
        ["fingerprint"],
        "left",
    )
    members = members.withColumn("representative", F.coalesce("first", "doc_id")).drop(
        "fingerprint", "first"
    )
    return measure(members, scratch.table, signatures=F.sum("signatures"))


def _select_rarest_signatures(
    shared_signatures: DataFrame,
    representatives: DataFrame,
    scheme: PartEnum,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Keep only the shared signatures needed to find every similar pair. Most documents need none.

    A document is flagged ``is_crowded`` if it must keep a high-frequency signature.
    """
    candidate_signatures = scratch.table(
        shared_signatures.join(representatives.select("doc_id", "size"), "doc_id")
        .withColumn("spare", scheme.spare(F.col("size"), F.col("band")))
        .withColumn("held", F.count("*").over(Window.partitionBy("doc_id", "band")))
        .filter("held > spare")
        .drop("held")
    )
    frequencies = scratch.table(
        candidate_signatures.groupBy("key")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    selected_signatures = scheme.without_commonest(
        candidate_signatures.join(frequencies, "key")
    )
    has_hot_key = (
        F.max("frequency").over(Window.partitionBy("doc_id")) > MAX_SIGNATURE_DOCUMENTS
    )
    return scratch.table(
        selected_signatures.select(
            "key", "doc_id", "size", "frequency", has_hot_key.alias("is_crowded")
        )
    )


def _small_bucket_entries(kept: DataFrame) -> DataFrame:
    """Return entries for low-frequency signatures, skipping buckets whose documents are all rebucketed by shingle."""
    bucket_window = Window.partitionBy("key")
    return (
        kept.filter(F.col("frequency") <= MAX_SIGNATURE_DOCUMENTS)
        .withColumn(
            "is_needed",
            (F.count("*").over(bucket_window) > 1)
            & ~F.bool_and("is_crowded").over(bucket_window),
        )
        .filter("is_needed")
        .selectExpr("key AS bucket", "doc_id", "size", "size AS room")
    )


def _rebucket_by_rarest_shingles(
    shingle_sets: DataFrame, similarity: JaccardSimilarity, scratch: ScratchDirectory
) -> DataFrame:
    """Rebucket documents with high-frequency signatures by their rarest shingles (prefix filtering).

    Signatures cannot distinguish pairs just below the threshold from those just above it, and large near-duplicate
    groups contain many of the former. The rank of the rarest shared shingle gives an upper bound on a pair's overlap.
    """
    shingles = shingle_sets.selectExpr(
        "explode(shingles) AS bucket", "doc_id", "bigint(size(shingles)) AS size"
    )
    frequencies = scratch.table(shingles.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    return (
        shingles.join(frequencies, "bucket")
        .select(
            "bucket",
            "doc_id",
            "size",
            F.row_number().over(frequency_window).cast("long").alias("room"),
        )
        .filter(similarity.is_reached(F.col("room"), F.col("size"), F.col("room")))
    )


def _summarize_shingle_sets(
    texts: TextArray, similarity: JaccardSimilarity, scheme: PartEnum
) -> pa.Array:
    sets = similarity.sets(texts)
    fingerprints = pa.array(
        map(xxhash.xxh3_128_digest, np.split(sets.elements, sets.offsets[1:-1])),
        pa.binary(),
    )
    return to_struct_array(
        size=sets.sizes,
        fingerprint=fingerprints,
        signatures=scheme.signature_counts(sets.sizes),
    )


def _compute_signatures(
    batch: pa.RecordBatch, similarity: JaccardSimilarity, scheme: PartEnum
) -> Records:
    keys, rows, bands, parts = scheme.signatures(
        similarity.sets(TextArray.of(batch["text"]))
    )
    return {
        "key": keys,
        "doc_id": batch["row_id"].to_numpy()[rows],
        "band": bands,
        "part": parts,
    }


def _shingle_lists(texts: TextArray, similarity: JaccardSimilarity) -> pa.Array:
    sets = similarity.sets(texts)
    return to_list_array(sets.elements.view(np.int64), sets.offsets)
