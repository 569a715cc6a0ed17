"""Detect benchmark contamination in training documents using approximate matching.

An item that allows k word edits is split into k + 1 seeds. By the pigeonhole principle, any match
contains at least one seed exactly. Only the regions around seed hits are verified, using Myers'
bit-parallel edit distance (1999). Documents are scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from txnlens.functions.columns import unique_column_name
from txnlens.llm import arrays
from txnlens.llm.frames import map_batches, row_key
from txnlens.llm.words import TokenizedTexts
from txnlens.operators.scale import join_lookup, union_all

DEFAULT_ERROR_PERCENT = 20
DEFAULT_BLOCK_BYTES = 16 << 20

# Number of (hit, seed) pairs processed at once, to bound memory use on repetitive texts.
_CANDIDATE_BATCH_SIZE = 1 << 18

_MATCH_FIELDS = ("item_id", "item_words", "distance", "start_word", "stop_word")
_LEAKS_SCHEMA = "key struct<doc_id long, digest binary>, " + ", ".join(
    f"{f} long" for f in _MATCH_FIELDS
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = DEFAULT_ERROR_PERCENT,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Texts are compared word by word, ignoring case and punctuation. An item matches if its edit
    distance (insertions, deletions and substitutions) to a span of the document is at most
    ``error_percent`` of its word count, rounded down. The result has ``doc_id``, ``item_id``,
    ``item_words``, the minimum ``distance``, and the ``start_word`` and ``stop_word`` of the first
    span with that distance.

    Null texts and texts without words never match. IDs are passed through, including nulls, and
    duplicate documents or items produce duplicate rows. The benchmark is sent to tasks in blocks
    of about ``block_bytes``, and the documents are scanned once per block.
    """
    leaks = _match_benchmark_items(docs, benchmark, error_percent, block_bytes)
    return leaks.select("key.doc_id", *_MATCH_FIELDS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = DEFAULT_ERROR_PERCENT,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving the other rows unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = _match_benchmark_items(
        docs, benchmark, error_percent, block_bytes
    ).select(col("key").alias(key_col))
    keyed_docs = docs.withColumn(key_col, row_key())
    return join_lookup(
        keyed_docs, contaminated_keys.distinct(), [key_col], "left_anti"
    ).drop(key_col)


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    total_bytes = (
        items.agg(F.sum(zeroifnull(octet_length("text")) + 16)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts = docs.select(row_key().alias("key"), col("text").cast("string"))
    indexes = (
        SeedIndex(items.filter(block_id == block).toArrow(), error_percent)
        for block in range(num_blocks)
    )
    return union_all(
        [
            map_batches(texts, partial(_scan_for_leaks, index), _LEAKS_SCHEMA)
            for index in indexes
        ]
    )


class SeedIndex:
    """Index of the seeds in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_percent: int):
        terms = TokenizedTexts.of(items["text"].combine_chunks()).terms()
        self.item_ids = items["item_id"].combine_chunks()
        self.words = terms.hashes()
        self.offsets = terms.offsets
        self.sizes = terms.counts
        self.budgets = self.sizes * error_percent // 100

        seed_counts = np.where(self.sizes > 0, self.budgets + 1, 0)
        item = arrays.parent_indices(seed_counts)
        seed_idx = arrays.concat_ranges(np.zeros_like(seed_counts), seed_counts)
        start = seed_idx * self.sizes[item] // seed_counts[item]
        length = (seed_idx + 1) * self.sizes[item] // seed_counts[item] - start
        # Cap seed length to limit passes over the text. A prefix of an exact match still matches.
        length = np.minimum(length, 8)
        self.piece_lengths = set(length.tolist())
        hashes = np.zeros(len(item), np.uint64)
        for step in range(length.max(initial=0)):
            active = length > step
            positions = self.offsets[item[active]] + start[active] + step
            hashes[active] = arrays.combine_hashes(
                hashes[active], self.words[positions]
            )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece_item = item[order]
        self.piece_start = start[order]

        # Prefilter on the leading hash bits so that most text positions skip the binary search.
        self.shift = np.uint64(60 - len(hashes).bit_length())
        self.occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        self.occupied[hashes >> self.shift] = True

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Return the text position and seed index range of each exact hit, sorted by position."""
        hashes = np.zeros(len(words) + 1, np.uint64)
        hit_batches = [np.empty((0, 3), np.int64)]
        for length in range(1, min(max(self.piece_lengths, default=0), len(words)) + 1):
            hashes = arrays.combine_hashes(hashes[:-1], words[length - 1 :])
            if length in self.piece_lengths:
                positions = np.flatnonzero(self.occupied[hashes >> self.shift])
                start = np.searchsorted(self.hashes, hashes[positions])
                stop = np.searchsorted(self.hashes, hashes[positions], "right")
                hit_batches.append(
                    np.column_stack([positions, start, stop])[start < stop]
                )
        hits = np.concatenate(hit_batches)
        return hits[np.argsort(hits[:, 0])]

    def regions(self, hits: np.ndarray, text_length: int) -> np.ndarray:
        """Expand seed hits into merged candidate regions, as (item, start, stop) rows."""
        merged = np.empty((3, 0), np.int64)
        for batch_slice in arrays.slices_by_length(
            hits[:, 2] - hits[:, 1], _CANDIDATE_BATCH_SIZE
        ):
            positions, start, stop = hits[batch_slice].T
            seed_idx = arrays.concat_ranges(start, stop - start)
            item = self.piece_item[seed_idx]
            expected_start = (
                np.repeat(positions, stop - start) - self.piece_start[seed_idx]
            )
            low = np.maximum(expected_start - self.budgets[item], 0)
            high = np.minimum(
                expected_start + self.sizes[item] + self.budgets[item], text_length
            )
            merged = np.stack(
                arrays.merge_spans(*np.hstack([merged, [item, low, high]]))
            )
        return merged.T

    def verify(
        self, words: np.ndarray, hits: np.ndarray
    ) -> dict[int, tuple[int, int, int]]:
        """Return (distance, start, stop) for each item matching the text within its edit budget."""
        regions = self.regions(hits, len(words))
        # A common phrase may hit thousands of items. The number of item words missing from the text
        # is a lower bound on the edit distance, which prunes most candidates up front.
        items = np.unique(regions[:, 0])
        is_missing = ~np.isin(
            self.words[arrays.concat_ranges(self.offsets[items], self.sizes[items])],
            words,
        )
        min_edits = arrays.segment_sums(
            is_missing, arrays.lengths_to_offsets(self.sizes[items])
        )
        candidates = items[min_edits <= self.budgets[items]]
        best = {}
        for item, low, high in regions[np.isin(regions[:, 0], candidates)].tolist():
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]].tolist()
            region = words[low:high].tolist()
            distance, end = find_best_match(pattern, region)
            if distance <= self.budgets[item] and (
                item not in best or distance < best[item][0]
            ):
                _, length = find_best_match(pattern[::-1], region[:end][::-1])
                best[item] = (distance, low + end - length, low + end)
        return best


def _scan_for_leaks(
    index: SeedIndex, portions: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in portions:
        terms = TokenizedTexts.of(batch["text"]).terms()
        words, offsets = terms.hashes(), terms.offsets
        hits, leaks = index.hits(words), []
        hit_offsets = hits[:, 0].searchsorted(offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_hits = hits[hit_offsets[row] : hit_offsets[row + 1]] - [
                offsets[row],
                0,
                0,
            ]
            matches = index.verify(words[offsets[row] : offsets[row + 1]], doc_hits)
            leaks += [(row, item, *match) for item, match in matches.items()]
        row, item, distance, start, stop = np.array(leaks, np.int64).reshape(-1, 5).T
        yield {
            "key": batch["key"].take(row),
            "item_id": index.item_ids.take(item),
            "item_words": index.sizes[item],
            "distance": distance,
            "start_word": start,
            "stop_word": stop,
        }


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end position of the first best match of ``pattern`` in ``text``.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative
    vertical deltas. Python integers have arbitrary precision, so the pattern may have any length.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        if distance < best[0]:
            best = (distance, end)
        # Shift in zeros because a match may start at any position at no cost.
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return best
