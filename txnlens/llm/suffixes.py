"""Cross-document exact substring deduplication using suffix arrays.

Equal byte strings are adjacent in a suffix array. A single array would be many times the size of
the corpus, so ``repeats`` partitions the candidate suffixes into buckets by their content, and
each bucket is sorted by bucket-pointer refinement (Schürmann and Stoye, 2007).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnlens.functions.columns import unique_column_name
from txnlens.llm import arrays
from txnlens.llm.anchors import sliding_argmin
from txnlens.llm.frames import with_text_results
from txnlens.llm.repeats import maximal_spans, with_repeats

# Length of the q-grams used for initial bucketing: the number of bytes in a 64-bit integer.
_Q_GRAM_SIZE = 8
# Number of suffixes refined per chunk; later chunks benefit from the updated pointers.
_CHUNK_SIZE = 1 << 14

_RESULT_SCHEMA = """n_bytes long, n_removed long, removed array<struct<start long, stop long>>,
    kept_bytes binary"""


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every run of ``min_bytes`` or more bytes also found in a document with a lower id.

    Texts are compared as UTF-8, always against the other document's original text. Adds
    ``n_bytes``, ``n_removed``, ``removed`` (the maximal repeats, as byte ranges ``[start, stop)``)
    and ``kept_bytes``, which is binary because a removal may split a multi-byte character.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    neither modified nor matched against. Null text is treated as empty. Returns one row per input
    row.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    matcher = SuffixMatcher(min_bytes)
    repeats_col = unique_column_name(docs, "repeats")
    annotated = with_repeats(docs, matcher, repeats_col)
    return with_text_results(
        annotated, matcher.cut, _RESULT_SCHEMA, col(repeats_col)
    ).drop(repeats_col)


def _q_grams(data: np.ndarray) -> np.ndarray:
    """Return a strided view of the eight bytes at each position as order-preserving integers."""
    padded = np.concatenate([data, np.zeros(_Q_GRAM_SIZE, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``; ties on the first ``depth`` bytes may be in any order.

    Suffixes are bucketed by their first q bytes, and each has a pointer to the start of its bucket.
    A bucket whose members match up to some offset is sorted by the pointers of the suffixes at that
    offset, then split into smaller buckets that match on q more bytes. Pointers are updated
    immediately, so each sort benefits from all previous refinements.
    """
    grams = _q_grams(data).astype(np.uint64)
    suffixes = np.argsort(grams)
    # Pointers past the end of the data are negative, so shorter suffixes sort first.
    pointers = np.concatenate(
        [np.empty(len(data), np.int64), -1 - np.arange(depth + _Q_GRAM_SIZE)]
    )

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket per run of equal keys and return the slots of non-singleton buckets."""
        is_run_start = arrays.run_starts(keys)
        pointers[suffixes[slots]] = np.maximum.accumulate(slots * is_run_start)
        return slots[~(is_run_start & np.roll(is_run_start, -1))]

    def refine_buckets(slots: np.ndarray) -> None:
        for offset in range(_Q_GRAM_SIZE, depth + _Q_GRAM_SIZE, _Q_GRAM_SIZE):
            members = suffixes[slots]
            keys = (pointers[members] << 32) + pointers[members + offset]
            order = np.argsort(keys)
            suffixes[slots] = members[order]
            slots = split_buckets(slots, keys[order])
            if not len(slots):
                return

    unsorted = split_buckets(np.arange(len(data)), grams[suffixes])
    chunk_starts = np.unique(pointers[suffixes[unsorted[_CHUNK_SIZE::_CHUNK_SIZE]]])
    for chunk in np.split(unsorted, unsorted.searchsorted(chunk_starts)):
        refine_buckets(chunk)
    return suffixes


class _ByteUnits:
    def __init__(self, texts: pa.Array, window: int, anchor_width: int):
        self.data, self.offsets = arrays.to_byte_buffer(texts)
        self.grams = _q_grams(self.data)
        self.window = window
        self.anchor_width = anchor_width

    def _prefixes(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        return self.grams[positions] >> np.uint64(8 * max(_Q_GRAM_SIZE - width, 0))

    def anchor_positions(self, start: int, stop: int) -> np.ndarray:
        """Select long, sparse anchors using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

        The anchor's offset is that of the window's short gram with the smallest hash, modulo the
        number of candidate anchor positions.
        """
        num_candidates = self.window - self.anchor_width + 1
        gram_size = max(self.anchor_width - num_candidates, 1)
        hashes = (
            self._prefixes(slice(start, stop + self.window - gram_size), gram_size)
            * arrays.HASH_MULTIPLIER
        )
        window_idx = np.arange(stop - start)
        min_offsets = sliding_argmin(hashes, self.window - gram_size + 1) - window_idx
        return (start + np.arange(self.window) % num_candidates)[
            min_offsets
        ] + window_idx

    def fingerprints(self, positions: np.ndarray, width: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for step in range(0, width, _Q_GRAM_SIZE):
            hashes = arrays.combine_hashes(
                hashes, self._prefixes(positions + step, width - step)
            )
        return hashes

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        selected_bytes = self.data[arrays.concat_ranges(starts, lengths)]
        return arrays.as_binary(arrays.lengths_to_offsets(lengths), selected_bytes)


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds repeats of ``window`` bytes by comparing adjacent suffix array entries."""

    window: int

    @property
    def anchor_width(self) -> int:
        return min((self.window + _Q_GRAM_SIZE) // 2, self.window)

    def units(self, texts: pa.Array) -> _ByteUnits:
        return _ByteUnits(texts, self.window, self.anchor_width)

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index and offset of each window also found in an earlier document.

        Content is dictionary-encoded, so the suffixes of identical pieces are sorted only once.
        """
        encoded = pieces["content"].dictionary_encode()
        code = encoded.indices.to_numpy()
        doc_id = pieces["doc_id"].to_numpy()
        data, offsets = arrays.to_byte_buffer(encoded.dictionary)
        min_doc_ids = self._earliest_holders(
            data, offsets, arrays.group_minimum(code, doc_id)
        )

        counts = np.diff(offsets)[code] - self.window + 1
        piece = arrays.parent_indices(counts)
        positions = arrays.concat_ranges(offsets[code], counts)
        is_repeated = min_doc_ids[positions] < doc_id[piece]
        return piece[is_repeated], (positions - offsets[code[piece]])[is_repeated]

    def _earliest_holders(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the lowest id of a document containing each window, indexed by window position."""
        text_idx, positions = arrays.window_starts(offsets, self.window)
        is_window = np.zeros(len(data), bool)
        min_doc_ids = np.zeros(len(data), np.int64)
        is_window[positions], min_doc_ids[positions] = True, doc_ids[text_idx]

        suffixes = sort_suffixes(data, self.window)
        suffixes = suffixes[is_window[suffixes]]
        windows = np.ndarray(
            len(data) - self.window + 1, f"S{self.window}", data, strides=1
        )
        run_id = np.cumsum(arrays.run_starts(windows[suffixes])) - 1
        min_doc_ids[suffixes] = arrays.group_minimum(run_id, min_doc_ids[suffixes])[
            run_id
        ]
        return min_doc_ids

    def cut(self, texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
        data, offsets = arrays.to_byte_buffer(texts)
        row, start, stop = maximal_spans(repeats, np.diff(offsets), self.window)
        return arrays.as_struct(
            n_bytes=np.diff(offsets),
            n_removed=np.bincount(row, stop - start, len(texts)),
            removed=arrays.span_lists(row, start, stop, len(texts)),
            kept_bytes=arrays.remove_spans(
                data, offsets, offsets[row] + start, offsets[row] + stop
            ),
        )
