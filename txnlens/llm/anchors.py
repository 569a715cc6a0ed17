"""Content-defined sampling (minimizers), so that identical spans are sampled identically.

A *window* is a fixed number of consecutive units (words or bytes). Each window has an *anchor*, a
shorter span determined only by the window's content, so identical windows have identical anchors.
Adjacent windows usually share an anchor; a run of such windows forms a *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa

from txnlens.llm import arrays

_WINDOWS_PER_BATCH = 1 << 16


class Units(Protocol):
    """Texts concatenated into one word or byte sequence, indexed from the first text's start."""

    offsets: np.ndarray

    def anchor_positions(self, start: int, stop: int) -> np.ndarray:
        """Return the anchor position of each window that starts in ``[start, stop)``."""

    def fingerprints(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` units at each position."""

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the content of the given spans of units."""


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, the first on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    packed_mins = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        covered_width += step
    return (packed_mins & index_mask).view(np.int64)


class AnchorSegments(NamedTuple):
    """Runs of windows sharing an anchor: text index, start, window count and anchor position."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Self:
        return type(self)(*(column[indexer] for column in self))

    def joined(self, start_indices: np.ndarray) -> Self:
        """Merge consecutive segments, starting a new merged segment at each given index."""
        window_counts = arrays.segment_sums(
            self.windows, np.append(start_indices, len(self.row))
        )
        return self.take(start_indices)._replace(windows=window_counts)


def iter_window_batches(num_windows: int) -> Iterator[slice]:
    """Yield batches of windows whose arrays fit in the CPU cache, regardless of text length."""
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        yield slice(start, min(start + _WINDOWS_PER_BATCH, num_windows))


def split_by_anchor(units: Units, window_size: int) -> AnchorSegments:
    """Group the windows of every text into segments that share an anchor."""
    offsets = units.offsets
    # A segment also ends at the last window of its text.
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([offsets, start_limits]))
    num_windows = max(int(offsets[-1]) - window_size + 1, 0)
    segment_batches = [np.empty((2, 0), np.int64)]
    for batch in iter_window_batches(num_windows):
        anchors = units.anchor_positions(batch.start, batch.stop)
        is_start = arrays.run_starts(anchors)
        is_start[
            boundaries[slice(*boundaries.searchsorted([batch.start, batch.stop]))]
            - batch.start
        ] = True
        start_indices = np.flatnonzero(is_start)
        segment_batches.append(
            np.stack([start_indices + batch.start, anchors[start_indices]])
        )
    start, anchor_at = np.concatenate(segment_batches, axis=1)
    row = offsets.searchsorted(start, "right") - 1
    return AnchorSegments(
        row, start, np.diff(start, append=num_windows), anchor_at
    ).take(start < start_limits[row])
