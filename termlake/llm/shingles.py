"""Build word shingle sets from documents and compare them by Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from termlake.llm.arrays import run_start_mask, sizes_to_offsets, concat_ranges
from termlake.llm.texts import NON_WHITESPACE_MASK, TextArray, ngram_hashes


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes, each sorted in ascending order. Set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle size
    produces a single shingle. A text with no words never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and up to 100 percent"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets of the given sizes with ``overlap`` common elements meet the threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )

    def sets(self, texts: TextArray) -> ShingleSets:
        words = texts.lower().words(NON_WHITESPACE_MASK)
        padding = np.where(
            words.counts > 0, np.maximum(self.words - words.counts, 0), 0
        )
        padded = np.insert(
            words.spellings.hashes(), np.repeat(words.offsets[1:], padding), 0
        )
        sizes = np.maximum(words.counts + padding - self.words + 1, 0)
        shingles = ngram_hashes(padded, self.words)[
            concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], sizes)
        ]

        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return ShingleSets(
            shingles[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )
