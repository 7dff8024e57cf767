"""Store a tokenized corpus in compressed shards with random access to individual documents.

A folder contains shards in the Zstandard seekable format and a ``manifest.json`` that lists them in order. Each frame
holds one document's token ids as little-endian unsigned integers, and the shard's metadata lists each frame's
``doc_id`` in ascending order. Executors open the files through PyArrow, so the folder must be on a shared file system
that PyArrow can access.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm.arrays import run_start_mask, sizes_to_offsets, chunk_slices, runs
from termlake.llm.seekable import FrameReader, FrameWriter
from termlake.llm.texts import TextArray, split_batches
from termlake.llm.tokenizing import Encoder
from termlake.scratch import ScratchDirectory
from termlake.sources import files

MANIFEST_FILENAME = "manifest.json"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

READ_BYTES = 2 << 20

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Shard(NamedTuple):
    """A manifest entry. ``start`` is the total number of tokens in the preceding shards."""

    name: str
    first_id: int
    last_id: int
    n_documents: int
    n_tokens: int
    start: int


class TokenShards(NamedTuple):
    """A committed folder of shards, as described by its manifest."""

    folder: str
    id_type: str
    shards: tuple[Shard, ...]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
    max_shards: int = 1 << 16,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and write the results to a new folder in ascending ``doc_id`` order.

    Token ids use two bytes if the vocabulary fits, otherwise four. Each shard covers about ``shard_bytes`` of text,
    or more if needed to stay within ``max_shards``. This keeps the manifest, which every reader loads, small.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all stored, sorted by text. Rows
    with a null id are dropped because they cannot be looked up. An empty corpus produces no shards.

    Each task attempt writes its own file. The manifest is written last, atomically, and lists only files from
    successful attempts, so a lost executor leaves at most an orphaned file that is never read.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds token shards")
    files.make_folder(spark, folder)

    definition = Path(tokenizer_file).read_text("utf-8")
    id_type = (
        "<u2" if max(Encoder(definition).id_count - 1, end_id) < 1 << 16 else "<u4"
    )
    write_partition = partial(
        _write_shard,
        folder=folder,
        definition=definition,
        end_id=end_id,
        id_type=id_type,
    )
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    entries = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(min(1 + text_bytes // shard_bytes, max_shards), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            write_partition,
            "name string, first_id long, last_id long, n_documents long, n_tokens long",
        )
    )
    # The scratch context passes small batches to Python and releases the shuffle data on exit.
    with ScratchDirectory(spark) as scratch:
        sorted_entries = sorted(
            scratch.table(entries).collect(), key=lambda entry: entry.first_id
        )
    starts = accumulate((entry.n_tokens for entry in sorted_entries), initial=0)
    shards = [
        Shard(*entry, start)._asdict() for entry, start in zip(sorted_entries, starts)
    ]
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "id_type": id_type,
        "end_id": end_id,
        "shards": shards,
    }
    files.write_text(
        spark, f"{folder}/{MANIFEST_FILENAME}", json.dumps(manifest, indent=1)
    )
    return open_token_shards(spark, folder)


def open_token_shards(spark: SparkSession, folder: str) -> TokenShards:
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILENAME}"))
    return TokenShards(
        folder,
        manifest["id_type"],
        tuple(Shard(**shard) for shard in manifest["shards"]),
    )


def read_all_tokens(spark: SparkSession, dataset: TokenShards) -> DataFrame:
    """Read every document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of their width on disk.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(dataset, dataset.shards[shard_index], None)

    return spark.range(
        0, len(dataset.shards), numPartitions=len(dataset.shards) or 1
    ).mapInArrow(read_partition, DOCUMENT_SCHEMA)


def read_tokens(dataset: TokenShards, requested_ids: DataFrame) -> DataFrame:
    """Return the rows of :func:`read_all_tokens` whose ``doc_id`` is in ``requested_ids``, reading only their frames."""
    last_ids = np.array([shard.last_id for shard in dataset.shards], np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for shard_index in np.setdiff1d(
                np.searchsorted(last_ids, doc_ids), len(last_ids)
            ):
                yield from _read_shard(dataset, dataset.shards[shard_index], doc_ids)

    return (
        requested_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .orderBy("doc_id")
        .mapInArrow(read_partition, DOCUMENT_SCHEMA)
    )


def _read_shard(
    dataset: TokenShards, shard: Shard, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = fs.FileSystem.from_uri(
        arrow_uri(f"{dataset.folder}/{shard.name}")
    )
    with file_system.open_input_file(path) as source:
        reader = FrameReader(source)
        doc_ids = np.frombuffer(reader.note, "<i8")
        lengths = reader.content_sizes // np.dtype(dataset.id_type).itemsize
        starts = shard.start + sizes_to_offsets(lengths)
        selected_frames = (
            np.arange(len(doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(doc_ids, requested_ids))
        )
        for chunk in chunk_slices(reader.content_sizes[selected_frames], READ_BYTES):
            frames = selected_frames[chunk]
            run_starts, run_lengths = runs(
                run_start_mask(frames - np.arange(len(frames)))
            )
            contents = chain.from_iterable(
                map(reader.read, frames[run_starts], frames[run_starts] + run_lengths)
            )
            token_ids = [
                np.frombuffer(content, dataset.id_type).astype("<u4").tobytes()
                for content in contents
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[frames],
                    "start": starts[frames],
                    "n_tokens": lengths[frames],
                    "ids": token_ids,
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    text_batches = split_batches(batches)
    if (first_batch := next(text_batches, None)) is None:
        return
    name = f"tokens-{first_batch['doc_id'][0].as_py():019d}-{uuid.uuid4().hex[:12]}.zst"
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # each Spark task has only one core
    encoder = Encoder(definition)
    doc_ids = []
    n_tokens = 0
    end_token_bytes = np.array(end_id, id_type).tobytes()
    file_system, path = fs.FileSystem.from_uri(arrow_uri(f"{folder}/{name}"))
    with file_system.open_output_stream(
        path, compression=None, buffer_size=READ_BYTES
    ) as sink:
        writer = FrameWriter(sink)
        for batch in chain([first_batch], text_batches):
            encoded = encoder.encode(TextArray.of(batch["text"]))
            for token_ids in np.split(
                encoded.values.to_numpy().astype(id_type),
                encoded.offsets.to_numpy()[1:-1],
            ):
                writer.add(token_ids.tobytes() + end_token_bytes)
                n_tokens += len(token_ids) + 1
            doc_ids += batch["doc_id"].to_pylist()
        writer.finish(np.array(doc_ids, "<i8").tobytes())
    entry = dict(
        name=name,
        first_id=doc_ids[0],
        last_id=doc_ids[-1],
        n_documents=len(doc_ids),
        n_tokens=n_tokens,
    )
    yield pa.RecordBatch.from_pylist([entry])


def arrow_uri(path: str) -> str:
    """Convert an absolute, unescaped Hadoop path to a percent-encoded PyArrow URI."""
    scheme, _, location = path.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
