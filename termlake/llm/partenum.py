"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets in the same size band share a signature.

Similar sets of a given size have a bounded Hamming distance. The domain is partitioned into more parts than half
that bound, so at least one part differs by at most one element. Each part is split into cells, and the set's elements
in each leave-one-out subset of cells form a signature. Both sets share the signature that omits the differing cell.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from termlake.llm.shingles import ShingleSets

CELLS = 3
FIRST_BAND_TOP = 16
BAND_GROWTH = 1.5
MAX_SET_SIZE = 2**31
# Multiplier on the required number of parts, so that a set's most frequent signatures can be pruned.
SLACK = 1.2


class Signatures(NamedTuple):
    """Parallel arrays of signature hashes and their set, band and part indices."""

    keys: np.ndarray
    rows: np.ndarray
    bands: np.ndarray
    parts: np.ndarray


class PartEnum:
    """Signature scheme for a Jaccard threshold of ``percent``. Pairs are matched in the larger set's size band."""

    def __init__(self, percent: int):
        self._percent = percent
        band_count = math.ceil(math.log(MAX_SET_SIZE / FIRST_BAND_TOP, BAND_GROWTH)) + 1
        self._tops = np.ceil(
            FIRST_BAND_TOP * BAND_GROWTH ** np.arange(band_count)
        ).astype(np.int64)
        max_distances = 2 * self._tops * (100 - percent) // (100 + percent)
        self._parts = np.ceil(SLACK * (max_distances + 1) / 2).astype(np.int64) + 1

    def signature_counts(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of signatures generated for each set size."""
        first_bands, band_counts = self._bands(sizes)
        part_offsets = sizes_to_offsets(self._parts)
        return CELLS * (
            part_offsets[first_bands + band_counts] - part_offsets[first_bands]
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Generate each set's signatures for its own band and every band that could hold a larger similar set."""
        first_bands, band_counts = self._bands(sets.sizes)
        set_ids = parent_indices(band_counts)
        bands = concat_ranges(first_bands, band_counts)
        sizes = sets.sizes[set_ids]
        part_counts = self._parts[bands]
        cell_offsets = CELLS * sizes_to_offsets(part_counts)

        elements = sets.elements[concat_ranges(sets.offsets[set_ids], sizes)]
        cell_ids = (
            (elements >> 34).view(np.int64) * np.repeat(CELLS * part_counts, sizes)
        ) >> 30
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_sums, np.repeat(cell_offsets[:-1], sizes) + cell_ids, elements)
        part_sums = sum(cell_sums[cell::CELLS] for cell in range(CELLS))

        subset_ids = concat_ranges(np.zeros_like(set_ids), CELLS * part_counts)
        set_ids = np.repeat(set_ids, CELLS * part_counts)
        bands = np.repeat(bands, CELLS * part_counts)
        keys = mix64(
            np.repeat(part_sums, CELLS)
            - cell_sums
            + ((subset_ids << 8) | bands).view(np.uint64) * GOLDEN
        )
        return Signatures(keys, set_ids, bands, subset_ids // CELLS)

    def spare(self, size: Column, band: Column) -> Column:
        """Return the pruning budget a set can use in a band without missing a similar pair.

        Changing every signature of a part takes two differing elements, so changing all parts takes ``2 * parts``.
        The budget is the excess of that total over the maximum Hamming distance to a similar set plus one.
        """
        band_max, num_parts = (
            F.get(F.lit(values).cast("array<long>"), band)
            for values in (self._tops, self._parts)
        )
        max_match_size = F.least(band_max, F.floor(100 * size / self._percent))
        max_distance = F.floor(
            (size + max_match_size) * (100 - self._percent) / (100 + self._percent)
        )
        return 2 * num_parts - max_distance - 1

    @staticmethod
    def without_commonest(signatures_df: DataFrame) -> DataFrame:
        """Prune each set's signatures in descending ``frequency`` order, up to its ``spare`` budget.

        The most frequent signatures are empty or come from boilerplate. Pruning a part's first or last signature
        lowers the tolerated distance by one. All sets prune in the same order, so similar sets retain their rarest
        shared signature.
        """
        frequency_order = F.desc("frequency"), "key"
        part_window = Window.partitionBy("doc_id", "band", "part").orderBy(
            *frequency_order
        )
        band_window = Window.partitionBy("doc_id", "band").orderBy(*frequency_order)
        return (
            signatures_df.repartition("doc_id")
            .withColumn(
                "cost", F.dense_rank().over(part_window).isin(1, CELLS).cast("int")
            )
            .withColumn("spent", F.sum("cost").over(band_window))
            .filter("spent > spare")
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band and the number of bands, starting there, that may hold a match (0 for empty sets)."""
        first_bands = np.searchsorted(self._tops, sizes)
        last_bands = np.searchsorted(self._tops[:-1], 100 * sizes // self._percent)
        return first_bands, np.where(sizes > 0, last_bands - first_bands + 1, 0)
