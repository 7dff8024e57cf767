"""Flat array representations of texts and words, and helpers for running vectorized kernels on Spark text columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from termlake.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    mix64,
)

# Approximate bytes of text per kernel call, so that kernel memory use is independent of Spark's batch size.
CHUNK_BYTES = 1 << 20


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean mask of which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_WHITESPACE_MASK = byte_class(rb"[^\x20\x09-\x0D]")
# Every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC_MASK = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextArray:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextArray:
        """Return a copy with ASCII letters lowercased."""
        return TextArray(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given positions in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> TextArray:
        """Extract the slices of ``data`` with the given starts and sizes."""
        return TextArray(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string, hashing each distinct value only once."""
        encoded = self.arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def words(self, byte_mask: np.ndarray) -> WordArray:
        """Split each text into words: maximal runs of bytes matching a :func:`byte_class` mask."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(byte_mask.tobytes()), bool
        )
        prev_in_word = np.append(False, in_word)
        prev_in_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
        ends = (
            np.flatnonzero(in_word & ~(prev_in_word & np.append(in_word, False))[1:])
            + 1
        )
        return WordArray(
            TextArray(self.data[in_word], sizes_to_offsets(ends - starts)),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordArray:
    """The words of multiple texts. Text ``i`` has the words at indices ``[offsets[i], offsets[i + 1])``."""

    spellings: TextArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``width`` words."""
    count = max(0, len(word_hashes) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN + word_hashes[offset : offset + count]
    return mix64(hashes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(_byte_lengths(batch["text"]), target_bytes):
            yield batch[chunk]


def apply_text_kernel(
    kernel: Callable[[TextArray], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, producing one value per row without a shuffle."""

    def apply(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(TextArray.of(array[chunk]))
                for chunk in chunk_slices(_byte_lengths(array), CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply, result_type)(text)


def _byte_lengths(array: pa.Array) -> np.ndarray:
    return pc.binary_length(array).fill_null(0).to_numpy()
