"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

Identical windows always fall in segments with the same key, so no corpus-wide suffix array is needed. Spark groups
the segments by key, and each group gets its own suffix array, in which identical windows are adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termlake.checkpoints import measure
from termlake.llm.arrays import (
    to_list_array,
    sliding_uint64,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    runs,
    to_struct_array,
    merge_spans,
)
from termlake.llm.documents import ROW_KEY, with_row_key
from termlake.llm.repeated_keys import Records, records_with_repeated_key
from termlake.llm.segments import Segmenter
from termlake.llm.suffix_groups import build_suffix_arrays
from termlake.llm.texts import CHUNK_BYTES, TextArray, split_batches
from termlake.operators.joins import join_lookup
from termlake.scratch import ScratchDirectory

# Keys with more than MAX_GROUP_SEGMENTS distinct segments are skewed and get split SPLIT_WAYS ways into longer keys.
MAX_GROUP_SEGMENTS = 32
SPLIT_WAYS = 12
SORT_BYTES = 1 << 19

SEGMENT = ["key", "fingerprint"]
CUT_FIELDS = dict.fromkeys([*SEGMENT, *ROW_KEY], np.int64) | dict.fromkeys(
    ["start", "length", "anchor"], np.int32
)
FETCHED = "key long, fingerprint long, anchor int, copies long, is_crowded boolean, text binary"
RESULT = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including the first. Spans are maximal, sorted and
    end-exclusive. They may split a multi-byte character, which is why ``kept`` is binary.

    Null text is treated as empty. Every row counts as a document, whether or not its id is unique, so duplicate
    rows lose all their text if it is at least ``window`` bytes long.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    segmenter = Segmenter(window)
    keyed_docs = with_row_key(docs, "doc_id", "text")
    texts = keyed_docs.drop("doc_id")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segment_batch = partial(_segment_batch, segmenter=segmenter)
    with ScratchDirectory(docs.sparkSession) as scratch:
        segment_refs = records_with_repeated_key(
            texts,
            segment_batch,
            CUT_FIELDS,
            2 * corpus_bytes // segmenter.anchor_places,
        )
        segment_refs = scratch.table(segment_refs.withColumn("copies", F.lit(1)))
        spans = _find_repeated_spans(
            texts, segment_refs, window, segmenter.anchor_places, scratch
        )
        # Duplicate rows share a row key and report the same spans, so collect_list would grow with every duplicate.
        spans = scratch.result(
            spans.groupBy(ROW_KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    schema = StructType([keyed_docs.schema["doc_id"], *StructType.fromDDL(RESULT)])
    return keyed_docs.join(spans, ROW_KEY, "left").mapInArrow(_without_spans, schema)


def _find_repeated_spans(
    texts: DataFrame,
    segment_refs: DataFrame,
    window: int,
    n_positions: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``start`` and ``end`` for each run of repeated windows in the segments of ``texts`` in ``segment_refs``.

    Only one copy of each segment is fetched and sorted. A key's anchor can be at up to ``n_positions`` positions in
    a window. Skewed keys are split recursively by anchor position; at a single position, all segments are identical.
    """
    source = F.min(F.struct(*ROW_KEY, "start", "length", "anchor")).alias("source")
    distinct_refs = segment_refs.groupBy(SEGMENT).agg(
        F.sum("copies").alias("copies"), source
    )
    distinct_refs = scratch.table(distinct_refs.select(*SEGMENT, "copies", "source.*"))
    skewed_keys = distinct_refs.groupBy("key").agg(
        (F.count("*") > MAX_GROUP_SEGMENTS).alias("is_crowded")
    )
    skewed_keys = measure(
        skewed_keys.filter(F.col("is_crowded") & F.lit(n_positions > 1)), scratch.table
    )
    refs_by_row = (
        join_lookup(distinct_refs, skewed_keys, ["key"], "left")
        .fillna({"is_crowded": False})
        .groupBy(ROW_KEY)
        .agg(
            F.collect_list(
                F.struct(*SEGMENT, "anchor", "copies", "is_crowded", "start", "length")
            ).alias("wanted")
        )
    )
    segments = scratch.table(
        texts.join(refs_by_row, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .mapInArrow(_extract_segment_texts, FETCHED)
    )

    spans = _group_and_compare_segments(segments.filter("NOT is_crowded"), window)
    if not skewed_keys.is_empty:
        skewed_segments = segments.filter("is_crowded").withColumnsRenamed(
            dict(zip(SEGMENT, ROW_KEY))
        )
        positions_per_split = math.ceil(n_positions / SPLIT_WAYS)
        split_refs = scratch.table(
            _split_segments(skewed_segments, window, positions_per_split)
        )
        spans = spans.union(
            _find_repeated_spans(
                skewed_segments.select(*ROW_KEY, "text"),
                split_refs,
                window,
                positions_per_split,
                scratch,
            )
        )
    row_spans = segment_refs.withColumnRenamed("start", "shift").join(spans, SEGMENT)
    return row_spans.selectExpr(
        *ROW_KEY, "shift + start AS start", "shift + end AS end"
    )


def _split_segments(segments: DataFrame, window: int, n_positions: int) -> DataFrame:
    """Return sub-segment references, grouping windows by anchor position in blocks of ``n_positions``.

    Each sub-segment is keyed by the hash of the substring its windows share, which is much longer than the anchor.
    """
    last_window = f"(length(text) - {window})"
    blocks = f"sequence((anchor - {last_window}) DIV {n_positions}, anchor DIV {n_positions})"
    return (
        segments.selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"int(anchor - block * {n_positions}) AS core")
        .selectExpr("*", f"greatest(core - {n_positions - 1}, 0) AS start")
        .selectExpr("*", f"least(core, {last_window}) + {window} - start AS length")
        .selectExpr(
            f"xxhash64(block, substring(text, core + 1, {window - n_positions + 1})) AS key",
            "xxhash64(substring(text, start + 1, length)) AS fingerprint",
            *ROW_KEY,
            "start",
            "length",
            "anchor - start AS anchor",
            "copies",
        )
    )


def _group_and_compare_segments(segments: DataFrame, window: int) -> DataFrame:
    return (
        segments.repartition("key")
        .groupBy("key")
        .agg(
            F.expr("collect_list(struct(fingerprint, copies, text)) AS segments"),
            F.expr("sum(copies) AS copies"),
        )
        .filter("copies > 1")
        .sortWithinPartitions(F.size("segments"))
        .mapInArrow(
            partial(_compare_groups, window=window),
            "key long, fingerprint long, start long, end long",
        )
    )


def _segment_batch(batch: pa.RecordBatch, segmenter: Segmenter) -> Records:
    texts = TextArray.of(batch["text"])
    rows, starts, lengths, anchors, keys = segmenter.cut(texts)
    data = texts.data.tobytes()
    contents = (
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return {
        "key": keys,
        "fingerprint": np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(keys)
        ),
        **{name: batch[name].to_numpy()[rows] for name in ROW_KEY},
        "start": starts - texts.offsets[rows],
        "length": lengths,
        "anchor": anchors,
    }


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = TextArray.of(batch["text"])
        segment_refs = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            np.repeat(texts.offsets[:-1], batch["wanted"].value_lengths())
            + segment_refs["start"].to_numpy()
        )
        lengths = segment_refs["length"].to_numpy()
        for chunk in chunk_slices(lengths, CHUNK_BYTES):
            contents = (
                texts.excerpts(starts[chunk], lengths[chunk]).arrow().cast(pa.binary())
            )
            yield segment_refs[chunk].drop_columns(["start", "length"]).append_column(
                "text", contents
            )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that match a neighbour in their group's suffix array or belong to a duplicated segment."""
    for batch in batches:
        for chunk in chunk_slices(
            _segment_and_group_texts(batch["segments"])[1].sizes, SORT_BYTES
        ):
            segment_lists = batch["segments"][chunk]
            fingerprints, copies, _ = segment_lists.flatten().flatten()
            segments, groups = _segment_and_group_texts(segment_lists)

            weights = np.zeros(len(segments.data), np.int64)
            window_counts = segments.sizes - window + 1
            weights[concat_ranges(segments.offsets[:-1], window_counts)] = np.repeat(
                copies.to_numpy(), window_counts
            )
            suffixes = build_suffix_arrays(groups)
            windows = suffixes[weights[suffixes] > 0]
            run_starts, run_lengths = runs(
                _differs_from_previous(segments.data, windows, window)
            )
            repeated = np.sort(
                windows[
                    np.repeat(
                        np.add.reduceat(weights[windows], run_starts) > 1, run_lengths
                    )
                ]
            )

            segment_ids = segments.holding(repeated)
            run_starts, run_lengths = runs(
                np.diff(repeated + segment_ids, prepend=-2) > 1
            )
            segment_ids, starts = (
                segment_ids[run_starts],
                repeated[run_starts] - segments.offsets[segment_ids[run_starts]],
            )
            keys = batch["key"][chunk].take(groups.holding(repeated[run_starts]))
            ends = starts + run_lengths + window - 1
            yield pa.record_batch(
                {
                    "key": keys,
                    "fingerprint": fingerprints.take(segment_ids),
                    "start": starts,
                    "end": ends,
                }
            )


def _segment_and_group_texts(
    segment_lists: pa.ListArray,
) -> tuple[TextArray, TextArray]:
    """Return two views of the same buffer: one split by segment, the other by group."""
    segments = TextArray.of(segment_lists.flatten().field("text"))
    return segments, TextArray(
        segments.data,
        segments.offsets[sizes_to_offsets(segment_lists.value_lengths().to_numpy())],
    )


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that differ from the previous one, comparing each pair eight bytes at a time until a mismatch."""
    words = sliding_uint64(data)
    matching = np.arange(1, len(starts))
    for offset in range(0, window, 8):
        difference = (
            words[starts[matching] + offset] ^ words[starts[matching - 1] + offset]
        )
        excess_bits = 8 * max(0, offset + 8 - window)
        matching = matching[(difference << excess_bits) == 0]
    differs = np.ones(len(starts), bool)
    differs[matching] = False
    return differs


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = TextArray.of(batch["text"])
        rows = parent_indices(batch["spans"].value_lengths().fill_null(0).to_numpy())
        bounds = batch["spans"].flatten().flatten()
        starts, ends = merge_spans(
            *((rows << 32) | bound.to_numpy() for bound in bounds)
        )
        rows, starts, ends = starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        edges = np.column_stack((starts, ends)) + texts.offsets[rows, None]
        run_lengths = np.diff(edges.ravel(), prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        deduplicated = TextArray(
            texts.data[keep_mask],
            texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": to_list_array(
                    to_struct_array(start=starts, end=ends), span_offsets
                ),
                "kept": deduplicated.arrow().cast(pa.binary()),
            }
        )
