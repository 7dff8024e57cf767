"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

Phase 1 groups suffixes by Lyndon prefix, which is the text up to the next smaller suffix. It processes the groups in
descending order, appending each group's prefix to the prefixes of the suffixes that its previous-smaller pointers
reference. Phase 2 processes the groups in ascending order and sorts each by the suffix that follows the prefix, whose
rank is already known.

Groups must be processed sequentially, so the algorithm is vectorized across texts: each step processes one group from
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termlake.llm.arrays import run_start_mask, concat_ranges, runs
from termlake.llm.texts import TextArray


class _FinishedGroups(NamedTuple):
    """Groups finalized in one step. Each member is ``repeats`` copies of its prefix plus the suffix at ``after``."""

    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray
    bottoms: np.ndarray
    sizes: np.ndarray


class _SuffixGroups:
    """Groups of suffixes, each occupying the suffix array range ``[bottom, top)``.

    A group's id is the offset of its member list in ``pool``. A suffix that changes group leaves a stale entry there.
    """

    def __init__(self, keys: np.ndarray):
        count = len(keys)
        self.pool, self.listed, self.bottom, self.top = np.empty(
            (4, 2 * count), np.intp
        )
        self.of_suffix, self.ending_at = np.empty((2, count + 1), np.intp)
        self._used = 0
        ordered = np.sort((keys << 32) | np.arange(count))
        self._add(ordered & 0xFFFFFFFF, ordered >> 32, np.arange(count))

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        sizes = self.listed[group_ids]
        suffixes = self.pool[concat_ranges(group_ids, sizes)]
        return suffixes[self.of_suffix[suffixes] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their old group's range, ordered by ascending ``repeats``."""
        keys = (self.top[self.of_suffix[suffixes]] << 32) | repeats
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_starts, n_moved = runs(run_start_mask(keys >> 32))
        old_group_ids = self.of_suffix[suffixes[run_starts]]
        self.top[old_group_ids] = new_tops = self.top[old_group_ids] - n_moved
        is_nonempty = new_tops > self.bottom[old_group_ids]
        self.ending_at[new_tops[is_nonempty]] = old_group_ids[is_nonempty]
        self._add(suffixes, keys, concat_ranges(new_tops, n_moved))

    def _add(self, suffixes: np.ndarray, keys: np.ndarray, ranks: np.ndarray) -> None:
        run_starts, sizes = runs(run_start_mask(keys))
        group_ids = self._used + run_starts
        bottoms = ranks[run_starts]
        self.pool[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)
        self.of_suffix[suffixes] = group_ids.repeat(sizes)
        self.listed[group_ids], self.bottom[group_ids], self.top[group_ids] = (
            sizes,
            bottoms,
            bottoms + sizes,
        )
        self.ending_at[bottoms + sizes] = group_ids


def build_suffix_arrays(texts: TextArray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.data``."""
    symbols = np.insert(texts.data.astype(np.intp) + 1, texts.offsets, 0)
    sentinels = texts.offsets + np.arange(len(texts) + 1)
    sentinel_counts = np.cumsum(symbols == 0)
    steps = list(
        _iter_lyndon_groups(_SuffixGroups((sentinel_counts << 9) | symbols), sentinels)
    )

    ranks = np.zeros(len(symbols), np.intp)
    for members, repeats, successors, bottoms, sizes in reversed(steps):
        keys = ((bottoms.repeat(sizes) + repeats) << 32) | ranks[successors]
        ranks[members[keys.argsort(kind="stable")]] = concat_ranges(bottoms, sizes)

    suffixes = np.empty(len(texts.data), np.intp)
    suffixes[(ranks - sentinel_counts)[symbols != 0]] = np.arange(len(suffixes))
    return suffixes


def _iter_lyndon_groups(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> Iterator[_FinishedGroups]:
    """Finalize and yield each text's highest remaining group per step. ``sentinels`` holds the text boundaries.

    Unprocessed suffixes form a doubly linked list in text order. All finalized suffixes are larger, so the back
    pointer from a run of adjacent members is their previous-smaller pointer.
    """
    prev_ptr = np.arange(-1, sentinels[-1])
    next_ptr = np.arange(1, sentinels[-1] + 2)
    lower_bounds = sentinels[:-1] + 1
    tops = sentinels[1:]
    while (is_active := tops > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        tops = tops[is_active]
        group_ids = groups.ending_at[tops]
        members = groups.members(group_ids)
        bottoms = groups.bottom[group_ids]

        predecessors = prev_ptr[members]
        run_starts, run_lengths = runs(
            np.concatenate(([True], predecessors[1:] != members[:-1]))
        )
        prev_smaller = predecessors[run_starts]
        successors = next_ptr[members[run_starts + run_lengths - 1]]
        next_ptr[prev_smaller], prev_ptr[successors] = successors, prev_smaller
        groups.promote(prev_smaller, run_lengths)

        repeats = (run_starts + run_lengths).repeat(run_lengths) - np.arange(
            len(members)
        )
        yield _FinishedGroups(
            members, repeats, successors.repeat(run_lengths), bottoms, tops - bottoms
        )
        tops = bottoms
