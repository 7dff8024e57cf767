"""Find the few records with duplicate 64-bit keys in a very large set of small records.

A corpus has about as many signatures and anchors as words, and nearly all are unique. Shuffling them as rows would
cost several times their size, so they are bucketed by key and shuffled as packed columnar blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from termlake.llm.arrays import run_start_mask, concat_ranges, runs
from termlake.llm.documents import ROW_KEY
from termlake.llm.texts import TextArray, split_batches
from termlake.session import shuffle_partitions

Records = Mapping[str, np.ndarray]
FieldTypes = Mapping[str, type]

RECORDS_AT_ONCE = 1 << 19
BUCKETS_PER_TASK = 4
# Cap each task's fan-out to keep blocks large. Higher bucket counts require additional shuffle stages.
MAX_ROUTES = 16_384


def records_with_repeated_key(
    rows: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Records],
    fields: FieldTypes,
    expected: int,
) -> DataFrame:
    """Apply ``extract_records`` to ``rows`` and return the records whose hash ``key`` occurs more than once.

    ``rows`` must have the ``ROW_KEY`` and ``text`` columns. ``fields`` maps field names to NumPy dtypes. The
    ``expected`` record count determines the number of buckets, so that each bucket fits in memory at any scale.

    Duplicate keys are salted to avoid hot-key skew: when a task sees a key more than once, it flags those records as
    repeated, sends one to the key's own bucket and spreads the rest round-robin across buckets. Rows are sorted
    first so that bucket assignment is deterministic across task retries.
    """
    n_buckets = max(
        BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession),
        math.ceil(expected / RECORDS_AT_ONCE),
    )
    packed_fields = {**fields, "is_repeated": bool, "bucket": np.int32}
    block_schema = "route int, " + ", ".join(f"{name} binary" for name in packed_fields)
    record_schema = from_arrow_schema(
        pa.schema({name: pa.from_numpy_dtype(dtype) for name, dtype in fields.items()})
    )

    def build_blocks(
        batches: Iterator[pa.RecordBatch], buckets_per_route: int
    ) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            map(extract_records, split_batches(batches)), fields
        ):
            rank, is_repeated = _rank_duplicates(records["key"])
            bucket_ids = ((records["key"] % n_buckets + rank) % n_buckets).astype(
                np.int32
            )
            yield _pack_records(
                {**records, "is_repeated": is_repeated, "bucket": bucket_ids},
                buckets_per_route,
            )

    def repack_blocks(
        batches: Iterator[pa.RecordBatch], buckets_per_route: int
    ) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(
            (_unpack_records(pa.table(batch), packed_fields) for batch in batches),
            packed_fields,
        ):
            yield _pack_records(records, buckets_per_route)

    def select_duplicates(bucket_blocks: pa.Table) -> pa.Table:
        records = _unpack_records(bucket_blocks, packed_fields)
        is_repeated = records["is_repeated"] | _duplicate_mask(records["key"])
        return pa.table({name: records[name][is_repeated] for name in fields})

    route_size = math.ceil(n_buckets / MAX_ROUTES)
    blocks_df = rows.sortWithinPartitions(ROW_KEY).mapInArrow(
        partial(build_blocks, buckets_per_route=route_size), block_schema
    )
    while route_size > 1:
        route_size = math.ceil(route_size / MAX_ROUTES)
        blocks_df = blocks_df.repartition("route").mapInArrow(
            partial(repack_blocks, buckets_per_route=route_size), block_schema
        )
    return blocks_df.groupBy("route").applyInArrow(select_duplicates, record_schema)


def _rebatch_records(
    chunks: Iterator[Records], fields: FieldTypes
) -> Iterator[Records]:
    """Combine chunks into batches of at least ``RECORDS_AT_ONCE`` records. The last may be smaller, but never empty."""
    buffer, count = [], 0

    def concat_buffer() -> Records:
        return {
            name: np.concatenate([chunk[name].astype(dtype) for chunk in buffer])
            for name, dtype in fields.items()
        }

    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk["key"])
        if count >= RECORDS_AT_ONCE:
            yield concat_buffer()
            buffer, count = [], 0
    if count:
        yield concat_buffer()


def _pack_records(records: Records, buckets_per_route: int) -> pa.RecordBatch:
    """Pack records into one row per route, preserving their order so that each document's fields compress well."""
    routes = (records["bucket"] // buckets_per_route).astype(np.int64)
    routes, order = np.divmod(np.sort((routes << 32) | np.arange(len(routes))), 1 << 32)
    offsets = np.append(np.flatnonzero(run_start_mask(routes)), len(order))
    columns = {
        name: TextArray(values[order].view(np.uint8), offsets * values.itemsize)
        .arrow()
        .cast(pa.binary())
        for name, values in records.items()
    }
    return pa.record_batch({"route": routes[offsets[:-1]].astype(np.int32), **columns})


def _unpack_records(blocks: pa.Table, fields: FieldTypes) -> Records:
    return {
        name: TextArray.of(blocks[name].combine_chunks()).data.view(dtype)
        for name, dtype in fields.items()
    }


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[~(is_run_start & np.append(is_run_start[1:], True))]] = True
    return is_duplicate


def _rank_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's zero-based occurrence index and a mask of the keys that occur more than once."""
    is_duplicate = _duplicate_mask(keys)
    duplicate_indices = np.flatnonzero(is_duplicate)
    duplicate_indices = duplicate_indices[
        np.argsort(keys[duplicate_indices], kind="stable")
    ]
    _, run_lengths = runs(run_start_mask(keys[duplicate_indices]))
    rank = np.zeros(len(keys), np.int64)
    rank[duplicate_indices] = concat_ranges(np.zeros_like(run_lengths), run_lengths)
    return rank, is_duplicate
