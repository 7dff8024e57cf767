"""Split texts into overlapping segments so that identical windows fall in segments with the same key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. It depends only on the window's
contents and is shared by many consecutive windows. Each such run of windows forms a segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from termlake.llm.arrays import GOLDEN, run_start_mask, sliding_uint64, mix64
from termlake.llm.texts import TextArray

# Sized so that a batch's hashes fit in the CPU cache.
WINDOW_BATCH_SIZE = 15_000


class Segments(NamedTuple):
    """Each segment's text index, start and length in the data buffer, relative anchor offset, and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments using a sliding window of ``window`` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: a power of two up to ``window / 3``. Shorter ones repeat by chance; longer ones change often."""
        return 1 << max(0, (self.window // 3).bit_length() - 1)

    @property
    def anchor_places(self) -> int:
        """Number of possible anchor positions in a window. A segment has about half as many windows."""
        return self.window - self.anchor_bytes + 1

    def cut(self, texts: TextArray) -> Segments:
        """Segment ``texts`` so that every window contained in a single text belongs to exactly one segment."""
        run_starts, anchors, keys = self._anchor_changes(texts.data)
        window_start_limits = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        bounds = np.union1d(
            run_starts, np.append(texts.offsets[:-1], window_start_limits)
        )
        rows = texts.holding(bounds[:-1])
        in_bounds = bounds[:-1] < window_start_limits[rows]
        starts = bounds[:-1][in_bounds]
        run_indices = np.searchsorted(run_starts, starts, "right") - 1
        lengths = np.diff(bounds)[in_bounds] + self.window - 1
        return Segments(
            rows[in_bounds],
            starts,
            lengths,
            anchors[run_indices] - starts,
            keys[run_indices],
        )

    def _anchor_changes(self, data: np.ndarray) -> np.ndarray:
        """Return the start, anchor position and key of each window whose anchor differs from the previous one."""
        blocks = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(data) - self.window + 1, WINDOW_BATCH_SIZE):
            hashes = _rolling_hashes(
                data[offset : offset + WINDOW_BATCH_SIZE + self.window - 1],
                self.anchor_bytes,
            )
            anchors = _sliding_argmin(hashes, self.anchor_places)
            run_starts = np.flatnonzero(run_start_mask(anchors))
            blocks.append(
                np.stack(
                    (
                        offset + run_starts,
                        offset + anchors[run_starts],
                        hashes[anchors[run_starts]],
                    )
                )
            )
        changes = np.hstack(blocks)
        return changes[:, run_start_mask(changes[1])]


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by combining the hashes of its halves. ``width`` must be a power of two."""
    span, factor = min(width, 8), np.array([GOLDEN])
    hashes = mix64(sliding_uint64(data)[: len(data) - span + 1] << (64 - 8 * span))
    while span < width:
        hashes = hashes[:-span] * factor + hashes[span:]
        span, factor = 2 * span, factor * factor
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~0xFFFFFFFF) | np.arange(len(hashes))
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & 0xFFFFFFFF
