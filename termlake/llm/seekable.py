"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file. Custom metadata
(``note``) is stored in another skippable frame just before the table.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from termlake.llm.arrays import sizes_to_offsets

# Magic numbers, checksum flag and little-endian layouts from the format specification.
NOTE_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"  # magic, payload size
ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class CorruptFile(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    """Streams frames to ``sink``, keeping only their seek table entries in memory."""

    def __init__(self, sink: pa.NativeFile, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, note: bytes) -> None:
        self._append(
            _pack_skippable_frame(
                NOTE_MAGIC, zstandard.ZstdCompressor(write_checksum=True).compress(note)
            ),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Loads the seek table and metadata from the end of ``source``, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, content_sizes, self._checksums = self._read_table().T
        self._offsets = sizes_to_offsets(compressed_sizes)
        self.content_sizes = content_sizes[:-1]
        note_frame = self._stored(len(self.content_sizes), len(compressed_sizes))
        self.note = self._decompressed(
            note_frame[struct.calcsize(SKIPPABLE_HEADER_FORMAT) :]
        )

    def read(self, first: int, stop: int) -> list[bytes]:
        """Fetch frames ``[first, stop)`` in one request, decompress them and verify their checksums."""
        compressed = memoryview(self._stored(first, stop))
        offsets = self._offsets[first : stop + 1] - self._offsets[first]
        contents = [
            self._decompressed(compressed[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        if [_checksum(content) for content in contents] != self._checksums[
            first:stop
        ].tolist():
            raise CorruptFile(
                f"a checksum of the frames {first} to {stop - 1} is wrong"
            )
        return contents

    def _read_table(self) -> np.ndarray:
        footer_offset = self._source.size() - struct.calcsize(FOOTER_FORMAT)
        if footer_offset >= 0:
            n_frames, flags, magic = struct.unpack(
                FOOTER_FORMAT,
                self._source.read_at(struct.calcsize(FOOTER_FORMAT), footer_offset),
            )
            size = n_frames * struct.calcsize(ENTRY_FORMAT)
            if (flags, magic) == (
                CHECKSUM_FLAG,
                FOOTER_MAGIC,
            ) and 0 < size <= footer_offset:
                table = np.frombuffer(
                    self._source.read_at(size, footer_offset - size), "<u4"
                ).astype(np.int64)
                if (
                    table[::3].sum() + struct.calcsize(SKIPPABLE_HEADER_FORMAT) + size
                    == footer_offset
                ):
                    return table.reshape(n_frames, 3)
        raise CorruptFile("the file does not end in a seek table that describes it")

    def _stored(self, first: int, stop: int) -> bytes:
        return self._source.read_at(
            self._offsets[stop] - self._offsets[first], self._offsets[first]
        )

    def _decompressed(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(str(error)) from error


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
