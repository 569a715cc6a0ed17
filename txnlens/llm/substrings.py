"""Cross-document passage deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the smallest hash in every
window of ``min_words`` words as an anchor, so every repeat of that length contains one. Documents
are joined on their anchors, each seed is extended word by word in both directions, and matches that
reach the threshold are merged into maximal repeats. ``repeats`` implements the distributed join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from txnlens.functions.columns import named, unique_column_name
from txnlens.llm import arrays
from txnlens.llm.anchors import split_by_anchor, sliding_argmin
from txnlens.llm.frames import with_text_results
from txnlens.llm.repeats import maximal_spans, with_repeats
from txnlens.llm.words import TokenizedTexts

_RESULT_SCHEMA = """n_words long, n_removed long, removed array<struct<start long, stop long>>,
    kept_text string"""


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every run of ``min_words`` or more words also found in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly, always against the other document's
    original text. Adds ``n_words``, ``n_removed``, ``removed`` (the maximal repeats, as word index
    ranges ``[start, stop)``) and ``kept_text`` (the remaining text, with its whitespace preserved).

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    neither modified nor matched against. Null text has no words and stays null. Returns one row
    per input row.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    matcher = SeedAndExtend(min_words, max(min_words // 2, 1))
    repeats_col = unique_column_name(docs, "repeats")
    annotated = with_repeats(docs, matcher, repeats_col)
    return with_text_results(
        annotated, matcher.cut, _RESULT_SCHEMA, col(repeats_col)
    ).drop(repeats_col)


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, length_column: str | None = None
) -> DataFrame:
    """Replace ``text`` with the output of ``remove_repeated_passages``, keeping the input columns.

    Documents that lose every word are dropped. If ``length_column`` is present, it is updated to
    the new character count for each modified text.
    """
    other_columns = struct(*(named(name) for name in docs.columns if name != "text"))
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns.alias("row")), min_words
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": col("kept_text")
    }
    if length_column in columns:
        length = F.length("kept_text").cast(docs.schema[length_column].dataType)
        columns[length_column] = when(is_modified, length).otherwise(
            columns[length_column]
        )
    retained_docs = deduplicated.filter(
        ~is_modified | (col("n_removed") < col("n_words"))
    )
    return retained_docs.select(*(value.alias(name) for name, value in columns.items()))


class _WordUnits:
    def __init__(self, texts: pa.Array, window: int, anchor_width: int):
        self.words = TokenizedTexts.of(texts)
        self.window = window
        self.anchor_width = anchor_width
        self.hashes, self.offsets = self.words.hashes(), self.words.offsets

    def anchor_positions(self, start: int, stop: int) -> np.ndarray:
        word_hashes = self.hashes[start : stop + self.window - 1]
        ngram_hashes = arrays.window_hashes(word_hashes, self.anchor_width)
        return start + sliding_argmin(ngram_hashes, self.window - self.anchor_width + 1)

    def fingerprints(self, positions: np.ndarray, width: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for step in range(width):
            hashes = arrays.combine_hashes(hashes, self.hashes[positions + step])
        return hashes

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self.words.phrases(starts, lengths)


@dataclass(frozen=True)
class SeedAndExtend:
    """Finds repeats of ``window`` words from anchors of ``anchor_width`` words."""

    window: int
    anchor_width: int

    def units(self, texts: pa.Array) -> _WordUnits:
        return _WordUnits(
            texts.cast(pa.binary()).view(pa.string()), self.window, self.anchor_width
        )

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index and offset of each window also found in an earlier document.

        To avoid an all-pairs comparison, each seed is extended only against its earliest document.
        Two later documents may share a longer match than either does with the earliest, so a second
        pass uses the unmatched windows as seeds, which already span a full window.
        """
        units = self.units(pieces["content"])
        doc_ids = pieces["doc_id"].to_numpy()
        anchor_positions = split_by_anchor(units, self.window).anchor_at
        anchor_hashes = units.fingerprints(anchor_positions, self.anchor_width)
        is_repeated = np.zeros(len(units.hashes), bool)
        is_repeated[
            self._match(units.words, doc_ids, anchor_positions, anchor_hashes)
        ] = True

        piece, positions = arrays.window_starts(units.offsets, self.window)
        unmatched_positions = positions[~is_repeated[positions]]
        window_hashes = units.fingerprints(unmatched_positions, self.window)
        is_repeated[
            self._match(units.words, doc_ids, unmatched_positions, window_hashes)
        ] = True
        return (
            piece[is_repeated[positions]],
            (positions - units.offsets[piece])[is_repeated[positions]],
        )

    def _match(
        self,
        words: TokenizedTexts,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Extend the seeds at ``positions`` and return the start of each window within a match."""
        piece = words.offsets.searchsorted(positions, "right") - 1
        doc_id = doc_ids[piece]
        seed = arrays.factorize(seeds)
        is_later = doc_id > arrays.group_minimum(seed, doc_id)[seed]
        query = np.flatnonzero(is_later)
        reference = arrays.group_minimum(seed[~is_later], np.flatnonzero(~is_later))[
            seed[query]
        ]

        # Limit extension to one window; the next seed's overlapping match covers the rest.
        before = np.minimum(positions - words.offsets[piece], self.window)
        after = np.minimum(words.offsets[piece + 1] - positions, self.window)
        max_left = np.minimum(before[query], before[reference])
        max_right = np.minimum(after[query], after[reference])
        left = _extend_matches(
            words.ids, positions[query] - 1, positions[reference] - 1, max_left, -1
        )
        right = _extend_matches(
            words.ids, positions[query], positions[reference], max_right, 1
        )
        return arrays.concat_ranges(
            positions[query] - left, np.maximum(left + right - self.window + 1, 0)
        )

    def cut(self, texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
        """Remove each repeated span and its trailing whitespace from the texts."""
        data, offsets = arrays.to_byte_buffer(texts)
        word_offsets = _word_starts(data, offsets)
        first_word = word_offsets.searchsorted(offsets)
        n_words = np.diff(first_word)
        row, start, stop = maximal_spans(repeats, n_words, self.window)

        word_offsets = np.append(word_offsets, len(data))
        byte_start = word_offsets[first_word[row] + start]
        byte_stop = np.minimum(word_offsets[first_word[row] + stop], offsets[row + 1])
        kept_texts = arrays.remove_spans(data, offsets, byte_start, byte_stop).view(
            pa.string()
        )
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return arrays.as_struct(
            n_words=n_words,
            n_removed=np.bincount(row, stop - start, len(texts)),
            removed=arrays.span_lists(row, start, stop, len(texts)),
            kept_text=kept_texts.take(pa.array(np.arange(len(texts)), mask=is_null)),
        )


def _extend_matches(
    ids: np.ndarray,
    query_pos: np.ndarray,
    ref_pos: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to ``limits``."""
    match_lengths = np.zeros(len(query_pos), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        step = direction * match_lengths[active]
        active = active[ids[query_pos[active] + step] == ids[ref_pos[active] + step]]
        match_lengths[active] += 1
        active = active[match_lengths[active] < limits[active]]
    return match_lengths


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)
