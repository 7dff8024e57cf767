"""Detect benchmark contamination in training documents using approximate substring matching.

By the pigeonhole principle, an item split into k + 1 pieces has at least one unchanged piece after k edits. Edit
distance therefore only needs to be computed around exact piece matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termlake.checkpoints import measure, pin
from termlake.llm.arrays import (
    GOLDEN,
    run_start_mask,
    sliding_uint64,
    chunk_slices,
    concat_ranges,
    runs,
    merge_spans,
)
from termlake.llm.documents import ROW_KEY, with_row_key, whole_row
from termlake.llm.edit_distance import batch_min_edit_distances, distances_by_end
from termlake.llm.texts import ALPHANUMERIC_MASK, TextArray, split_batches
from termlake.operators.joins import join_lookup

SPACE = ord(" ")
SEPARATOR_TO_SPACE_TABLE = (
    np.where(ALPHANUMERIC_MASK, np.arange(256), SPACE).astype(np.uint8).tobytes()
)

PIECES_PER_SECTION = 4
# A section fits in one machine word. Its bytes map to an alphabet of the same size, which can only lower a distance.
WORD_BITS = 64
PREFILTER_BITS = 20
HIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching a benchmark item in a document.

    Texts are compared as UTF-8 bytes after lowercasing and collapsing each run of ASCII punctuation and whitespace
    to one space. A document is contaminated if the edit distance between one of its substrings and the whole item is
    at most ``max_edit_percent`` of the item's byte length. Items shorter than ``min_item_bytes`` are skipped because
    they match by chance.

    ``block_bytes`` is the approximate amount of benchmark data held by each task. A larger benchmark requires
    multiple passes over the documents, which does not affect the result.
    """

    max_edit_percent: int = 10
    min_item_bytes: int = 20
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_percent <= 50
            or min(self.min_item_bytes, self.block_bytes) < 1
        ):
            raise ValueError("edits must be 0 to 50 percent, and sizes positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``leaks``, an array of matched ``item_id`` and minimum ``edits``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts on either side never match. Items
    with the same id, including null, are reported as one. Documents with null or duplicate ids are each searched.
    """
    best_matches = (
        _matches(docs, benchmark, rule)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.min("edits").alias("edits"))
    )
    leaks = best_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias("leaks")
    )
    joined = join_lookup(with_row_key(docs, "doc_id"), leaks, ROW_KEY, "left")
    return joined.select("doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_keys = _matches(docs, benchmark, rule).select(ROW_KEY).distinct()
    return join_lookup(
        with_row_key(docs, whole_row()), contaminated_keys, ROW_KEY, "left_anti"
    ).select("document.*")


def _matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Search for one block of benchmark items at a time, without shuffling the documents."""
    text = F.make_valid_utf8("text").alias("text")
    items = measure(benchmark.select("item_id", text).distinct())
    block_count = max(1, math.ceil(items.size / rule.block_bytes))
    schema = StructType.fromDDL("row_id long, row_variant long, edits long").add(
        items.rows.schema["item_id"]
    )
    block_matches = []
    for block_id in range(block_count):
        block = items.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), block_count) == block_id
        ).toArrow()
        index = PieceIndex(normalize_texts(block["text"].combine_chunks()), rule)
        search = partial(
            _search_batches, index=index, item_ids=block["item_id"].combine_chunks()
        )
        block_matches.append(pin(with_row_key(docs, text).mapInArrow(search, schema)))
    return reduce(DataFrame.union, block_matches)


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: PieceIndex, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, items, edits = (
            np.array(list(index.search(normalize_texts(batch["text"]))), np.int64)
            .reshape(-1, 3)
            .T
        )
        contaminated_keys = batch.select(ROW_KEY).take(rows)
        yield contaminated_keys.append_column("edits", pa.array(edits)).append_column(
            "item_id", item_ids.take(items)
        )


def normalize_texts(strings: pa.Array) -> TextArray:
    """Lowercase texts, collapse runs of punctuation and whitespace to one space, and strip leading separators."""
    texts = TextArray.of(pc.utf8_lower(strings))
    data = np.frombuffer(
        texts.data.tobytes().translate(SEPARATOR_TO_SPACE_TABLE), np.uint8
    )
    follows_word = np.append(False, data != SPACE)
    follows_word[texts.offsets] = False
    is_redundant = (data == SPACE) & ~follows_word[:-1]
    return TextArray(
        data[~is_redundant],
        texts.offsets - np.searchsorted(np.flatnonzero(is_redundant), texts.offsets),
    )


class PieceIndex:
    """Index of benchmark item pieces, looked up by prefix and suffix.

    Short pieces produce false positives, so each hit is first verified against its section, a few adjacent pieces.
    The pigeonhole principle applies twice: some section has fewer edits than pieces, so one of its pieces is unchanged.
    """

    def __init__(self, items: TextArray, rule: ContaminationRule):
        self._items = [item.rstrip() for item in items.arrow().to_pylist()]
        self._max_edits = [
            len(item) * rule.max_edit_percent // 100 for item in self._items
        ]
        sections, pieces = [], []
        for item_index, (item, max_edits) in enumerate(
            zip(self._items, self._max_edits)
        ):
            if len(item) >= rule.min_item_bytes:
                for bounds in _piece_boundaries_by_section(len(item), max_edits + 1):
                    pieces += [
                        (len(sections), start, end - start)
                        for start, end in zip(bounds, bounds[1:])
                    ]
                    sections.append(
                        (
                            item_index,
                            bounds[0],
                            min(bounds[-1] - bounds[0], WORD_BITS),
                            len(bounds) - 2,
                        )
                    )
        self._sections = np.array(
            sections, [(name, int) for name in ("item", "start", "length", "max_edits")]
        )
        self._pieces = np.array(
            pieces, [(name, int) for name in ("section", "start", "length")]
        )

        item_starts = items.offsets[self._sections["item"]]
        self._masks = _symbol_masks(
            items.excerpts(
                item_starts + self._sections["start"], self._sections["length"]
            )
        )
        starts = item_starts[self._pieces["section"]] + self._pieces["start"]
        lengths = self._pieces["length"]
        widths = np.minimum(lengths, 8)
        item_windows = sliding_uint64(items.data)
        self._tables = [
            _PieceTable(
                item_windows, np.flatnonzero(widths == width), starts, lengths, width
            )
            for width in np.unique(widths).tolist()
        ]

    def search(self, texts: TextArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum edit distance) for each match."""
        text_windows = sliding_uint64(texts.data)
        candidates = [
            self._within_section(texts, *hits)
            for table in self._tables
            for hits in table.hits(text_windows)
        ]
        rows, items, starts = np.unique(
            np.hstack([np.empty((3, 0), int), *candidates]), axis=1
        )
        for first, count in zip(*runs(run_start_mask(rows) | run_start_mask(items))):
            row, item = rows[first], items[first]
            pattern, max_edits, positions = (
                self._items[item],
                self._max_edits[item],
                starts[first : first + count],
            )
            text = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            spans = zip(
                *merge_spans(
                    np.maximum(positions - max_edits, 0),
                    positions + len(pattern) + max_edits,
                )
            )
            edits = min(
                min(distances_by_end(pattern, text[start:end].tobytes()))
                for start, end in spans
            )
            if edits <= max_edits:
                yield row, item, edits

    def _within_section(
        self, texts: TextArray, positions: np.ndarray, piece_indices: np.ndarray
    ) -> np.ndarray:
        """Return the text index, item index and estimated item start of hits whose section approximately matches."""
        pieces = self._pieces[piece_indices]
        sections = self._sections[pieces["section"]]
        item_starts = positions - pieces["start"]
        scan_starts = item_starts + sections["start"] - sections["max_edits"]
        scan_length = np.max(sections["length"] + 2 * sections["max_edits"], initial=0)
        mask_offsets = pieces["section"] * WORD_BITS
        match_masks = (
            self._masks[
                mask_offsets
                + (texts.data.take(scan_starts + step, mode="clip") & (WORD_BITS - 1))
            ]
            for step in range(scan_length)
        )
        is_match = (
            batch_min_edit_distances(match_masks, sections["length"])
            <= sections["max_edits"]
        )
        rows = texts.holding(positions[is_match])
        return np.stack(
            (
                rows,
                sections["item"][is_match],
                item_starts[is_match] - texts.offsets[rows],
            )
        )


class _PieceTable:
    """Lookup table of pieces sorted by ``width``-byte prefix, with a bitmap prefilter that rejects most positions."""

    def __init__(
        self,
        item_windows: np.ndarray,
        piece_indices: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
    ):
        self._mask = np.uint64(256**width - 1)
        self._numbers = piece_indices[
            np.argsort(item_windows[starts[piece_indices]] & self._mask)
        ]
        self._tail_shifts = lengths[self._numbers] - width
        self._tails = (
            item_windows[starts[self._numbers] + self._tail_shifts] & self._mask
        )
        prefixes = item_windows[starts[self._numbers]] & self._mask
        self._heads, self._firsts, self._counts = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[self._slots(self._heads)] = True

    def hits(self, text_windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (text positions, piece indices) where both prefix and suffix match."""
        prefixes = text_windows & self._mask
        candidates = np.flatnonzero(self._sieve[self._slots(prefixes)])
        prefix_indices = np.searchsorted(self._heads, prefixes[candidates]) % len(
            self._heads
        )
        counts = np.where(
            self._heads[prefix_indices] == prefixes[candidates],
            self._counts[prefix_indices],
            0,
        )
        for chunk in chunk_slices(counts, HIT_BATCH_SIZE):
            positions = np.repeat(candidates[chunk], counts[chunk])
            entries = concat_ranges(self._firsts[prefix_indices[chunk]], counts[chunk])
            suffix_matches = (
                prefixes.take(positions + self._tail_shifts[entries], mode="clip")
                == self._tails[entries]
            )
            yield positions[suffix_matches], self._numbers[entries[suffix_matches]]

    @staticmethod
    def _slots(prefixes: np.ndarray) -> np.ndarray:
        return ((prefixes * GOLDEN) >> (64 - PREFILTER_BITS)).view(np.int64)


def _piece_boundaries_by_section(length: int, piece_count: int) -> Iterator[list[int]]:
    """Yield each section's piece start offsets followed by its end offset. Pieces and sections are evenly sized."""
    per_section = max(
        1, min(PIECES_PER_SECTION, WORD_BITS // math.ceil(length / piece_count))
    )
    section_count = math.ceil(piece_count / per_section)
    for section in range(section_count):
        first, last = (
            piece_count * section // section_count,
            piece_count * (section + 1) // section_count,
        )
        yield [length * piece // piece_count for piece in range(first, last + 1)]


def _symbol_masks(sections: TextArray) -> np.ndarray:
    """Build a bitmask of each symbol's positions within each section."""
    section_ids = sections.holding(np.arange(len(sections.data)))
    positions = (np.arange(len(section_ids)) - sections.offsets[section_ids]).astype(
        np.uint64
    )
    masks = np.zeros(len(sections) * WORD_BITS, np.uint64)
    np.add.at(
        masks,
        section_ids * WORD_BITS + (sections.data & (WORD_BITS - 1)),
        np.uint64(1) << positions,
    )
    return masks
