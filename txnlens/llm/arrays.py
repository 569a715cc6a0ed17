"""Vectorized array helpers for processing a batch of texts within a task.

Texts are concatenated in one flat array; ``offsets`` holds each start and the final end position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing constant: 2**64 divided by the golden ratio (odd, with well-mixed bits).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit dtype. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by ``factorize``."""
    return np.flatnonzero(run_starts(np.maximum.accumulate(codes)))


def group_minimum(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value for each group code."""
    minimums = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, codes, values)
    return minimums


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more value."""
    mixed = (hashes ^ values) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed * HASH_MULTIPLIER


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for step in range(width):
        hashes = combine_hashes(hashes, values[step : step + num_windows])
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and start position of each sliding window that fits within a list."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return parent_indices(counts), concat_ranges(offsets[:-1], counts)


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per group. All inputs must be below 2**31."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + start)
    stops = np.sort(base + stop)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_binary(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_length(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total length of at most ``limit``. Oversized items get their own."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def span_lists(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group spans into one list per row. The spans must already be sorted by row."""
    return as_lists(
        lengths_to_offsets(np.bincount(row, minlength=num_rows)),
        as_struct(start=start, stop=stop),
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.BinaryArray:
    """Remove byte spans from texts. Spans must be sorted and must not cross text boundaries."""
    boundaries = np.concatenate(
        [[0], np.column_stack([start, stop]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(stop - start)[np.searchsorted(start, offsets)]
    return as_binary(offsets - removed_before, data[keep_mask])
