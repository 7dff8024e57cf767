"""Edit distance from a pattern to its closest substring, using bit-parallel dynamic programming (Myers, 1999)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple, TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


class Occurrence(NamedTuple):
    start: int
    end: int
    edits: int


def distances_by_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Iterator[int]:
    """For each position in ``text``, yield the minimum edit distance from ``pattern`` to a substring ending there."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | (1 << position)
    last_bit = len(pattern) - 1
    pattern_mask = (1 << len(pattern)) - 1
    v_pos = pattern_mask
    v_neg = 0
    distance = len(pattern)
    for symbol in text:
        v_pos, v_neg, h_pos, h_neg = _next_column(
            v_pos, v_neg, symbol_masks.get(symbol, 0)
        )
        v_pos = v_pos & pattern_mask
        v_neg = v_neg & pattern_mask
        distance += ((h_pos >> last_bit) & 1) - ((h_neg >> last_bit) & 1)
        yield distance


def find_occurrences(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[Occurrence]:
    """Yield matches within ``max_edits`` of ``pattern``, keeping the best of each run of consecutive end positions."""
    end_distances = enumerate(distances_by_end(pattern, text), 1)
    for is_match, run in groupby(end_distances, key=lambda pair: pair[1] <= max_edits):
        if is_match:
            end, edits = min(run, key=lambda pair: pair[1])
            window = text[max(0, end - len(pattern) - edits) : end]
            length = (
                list(distances_by_end(pattern[::-1], window[::-1])).index(edits) + 1
            )
            yield Occurrence(end - length, end, edits)


def batch_min_edit_distances(
    match_masks: Iterator[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Compute minimum edit distances for a vectorized batch of searches, with patterns of up to 64 symbols.

    For each text position, ``match_masks`` yields one bitmask per search, marking where the current text symbol
    occurs in the pattern.
    """
    distance = lengths.astype(np.uint64)
    last_bit, min_distance = distance - 1, distance
    v_pos = ~np.zeros_like(distance)
    v_neg = np.zeros_like(distance)
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _next_column(v_pos, v_neg, match_mask)
        distance = distance + ((h_pos >> last_bit) & 1) - ((h_neg >> last_bit) & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance.astype(np.int64)


def _next_column(
    v_pos: Bits, v_neg: Bits, match_mask: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the dynamic programming table by one text symbol.

    A column is encoded as bit vectors of its +1 and -1 vertical deltas. Returns the new vertical deltas, followed by
    the +1 and -1 horizontal deltas relative to the previous column.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    return (
        (h_neg << 1) | ~(diag_zero | (h_pos << 1)),
        (h_pos << 1) & diag_zero,
        h_pos,
        h_neg,
    )
