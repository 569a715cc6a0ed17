"""Distributed search for duplicate spans across documents.

Equal windows have equal anchors (see ``anchors``), so only a few windows need to be compared:

1. Deduplicate exact copies: only the earliest document with each text is searched.
2. Shuffle the fingerprints of all anchors to find those that occur in more than one text.
3. Shuffle only the text segments (pieces) around those anchors into buckets of bounded size, where
   a ``Matcher`` compares their content. Fingerprint collisions cost time but don't affect results.

All texts that share an anchor are matched in one bucket. For infrequent anchors, the bucket is
keyed by the section that contains the anchor in one representative text, so a copied passage is
shuffled as a single piece. An anchor too frequent for one bucket is a hot key (``crowded``). It is
salted across several buckets, and the earliest occurrences of each window in each bucket are
matched in a second pass, keyed by the fingerprint of the whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from txnlens.functions.columns import unique_column_name
from txnlens.llm import arrays
from txnlens.llm.anchors import (
    AnchorSegments,
    Units,
    split_by_anchor,
    iter_window_batches,
)
from txnlens.llm.frames import (
    choose_num_groups,
    select_id_and_text,
    map_groups,
    map_batches,
    row_key,
)
from txnlens.workspace import materialize_and_measure

# Bytes of corpus text per anchor bucket and per piece bucket.
_TEXT_PER_ANCHOR_BUCKET = 16 << 20
_TEXT_PER_PIECE_BUCKET = 512 << 10
# Section length in units, and the maximum number of copies of a section routed to its bucket.
_SECTION = 4096
_FEW_HOLDERS = 128
# An anchor is hot if it exceeds this many texts in a batch, or this fraction of its bucket.
_CROWD_IN_PORTION = 16
_CROWD_SHARE_OF_BUCKET = 1 / 32
# Number of units extracted from the texts per chunk.
_EXCERPTED_AT_ONCE = 1 << 20

_POSTINGS = """bucket int, anchors array<long>, text_nos array<long>, sections array<short>,
    crowded array<boolean>"""
_SHARED = "text_no long, anchor long, bucket int, crowded boolean"
_PIECES = """bucket int, crowded boolean, text_no long, doc_id long, content binary,
    starts array<int>"""
_SPANS = "text_no long, start int, stop int"


class Matcher(Protocol):
    """Strategy for finding duplicate windows."""

    window: int
    anchor_width: int

    def units(self, texts: pa.Array) -> Units: ...

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index and offset of each window also found under a lower ``doc_id``."""


def with_repeats(docs: DataFrame, matcher: Matcher, name: str) -> DataFrame:
    """Add a column of spans duplicated from an earlier document, as input to ``maximal_spans``."""
    key = unique_column_name(docs, "key")
    keyed_texts = select_id_and_text(docs).withColumn(key, row_key())
    originals, metrics = materialize_and_measure(
        keyed_texts.filter(col("doc_id").isNotNull() & col("text").isNotNull())
        .groupBy(col(key)["digest"].alias("digest"))
        .agg(F.min("doc_id").alias("doc_id"), F.max(octet_length("text")).alias("size"))
        .select(
            struct("doc_id", "digest").alias(key),
            monotonically_increasing_id().alias("text_no"),
            "size",
        ),
        size=zeroifnull(F.sum("size")),
    )
    originals = originals.drop("size")
    search = _RepeatSearch(
        matcher,
        choose_num_groups(docs.sparkSession, metrics["size"], _TEXT_PER_ANCHOR_BUCKET),
        choose_num_groups(docs.sparkSession, metrics["size"], _TEXT_PER_PIECE_BUCKET),
    )

    # All three joins with the texts use the same join key, so Spark reuses one shuffle. Sort-merge
    # joins also sort the texts, so a retried task produces identical batches.
    keyed_texts = keyed_texts.hint("merge")
    postings = map_batches(keyed_texts.join(originals, key), search.postings, _POSTINGS)
    shared = (
        map_groups(postings, "bucket", search.shared_anchors, _SHARED)
        .groupBy("text_no")
        .agg(collect_set(struct("anchor", "bucket", "crowded")).alias("shared"))
    )
    pieces = map_batches(
        keyed_texts.join(originals.join(shared, "text_no"), key), search.pieces, _PIECES
    )
    hot_windows = map_groups(pieces, "bucket", search.finalists, _PIECES)
    spans = (
        map_groups(pieces, "bucket", search.spans, _SPANS)
        .union(map_groups(hot_windows, "bucket", search.spans, _SPANS))
        .groupBy("text_no")
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    spans_by_key = originals.join(spans, "text_no", "left").select(
        key, coalesce("spans", array()).alias(name)
    )
    full_text_span = array(struct(lit(0).alias("start"), lit(2**31 - 1).alias("stop")))
    exact_duplicate_spans = when(col("doc_id").isNotNull(), full_text_span)
    return (
        docs.withColumn(key, row_key())
        .join(spans_by_key, key, "left")
        .withColumn(name, coalesce(name, exact_duplicate_spans, array()))
        .drop(key)
    )


def maximal_spans(
    repeats: pa.ListArray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and stop of each maximal repeated span, clipped to the text lengths."""
    spans = repeats.flatten()
    row = arrays.parent_indices(repeats.value_lengths().to_numpy())
    start = spans.field("start").to_numpy()
    stop = np.minimum(spans.field("stop").to_numpy(), lengths[row])
    long_enough = stop - start >= window
    return arrays.merge_spans(row[long_enough], start[long_enough], stop[long_enough])


def _deduplicate_rows(texts: pa.RecordBatch) -> pa.RecordBatch:
    _, first_idx = np.unique(texts["text_no"].to_numpy(), return_index=True)
    return texts if len(first_idx) == len(texts) else texts.take(first_idx)


def _lookup_shared_anchors(
    shared: pa.ListArray, row: np.ndarray, anchor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of anchors in ``shared`` and the flat index of each matching (row, anchor)."""
    encoded = shared.flatten().field("anchor").dictionary_encode()
    lookup_keys = (
        arrays.parent_indices(shared.value_lengths().to_numpy()) << 32
        | encoded.indices.to_numpy()
    )
    code = pc.index_in(anchor, encoded.dictionary).fill_null(-1).to_numpy()
    return (
        code >= 0,
        pc.index_in((row << 32 | code)[code >= 0], pa.array(lookup_keys)).to_numpy(),
    )


def _earliest_holders(content: pa.Array, doc_id: np.ndarray) -> np.ndarray:
    """Return the indices of the rows with the lowest ``doc_id`` for their content."""
    code = arrays.factorize(content)
    return np.flatnonzero(doc_id == arrays.group_minimum(code, doc_id)[code])


def _group_by_content(
    parent: np.ndarray, content: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order that groups rows by (parent, content), and the group offsets."""
    group_key = parent << 32 | arrays.factorize(content)
    order = np.argsort(group_key)
    return order, np.append(
        np.flatnonzero(arrays.run_starts(group_key[order])), len(order)
    )


def _hash_integers(values: np.ndarray) -> np.ndarray:
    return (arrays.combine_hashes(values.astype(np.uint64), np.uint64(0)) >> 2).astype(
        np.int64
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the search, run between shuffles."""

    matcher: Matcher
    anchor_buckets: int
    piece_buckets: int

    def _anchors(
        self, texts: pa.RecordBatch
    ) -> tuple[Units, AnchorSegments, np.ndarray]:
        """Return the units, segments and anchor keys of the texts.

        A key is a bucket number plus 32 hash bits, which is sufficient and compresses well.
        """
        units = self.matcher.units(texts["text"])
        segments = split_by_anchor(units, self.matcher.window)
        hashes = units.fingerprints(segments.anchor_at, self.matcher.anchor_width)
        return (
            units,
            segments,
            (hashes % np.uint64(self.anchor_buckets << 32)).view(np.int64),
        )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each text's distinct anchors, packed into one row of lists per batch and bucket."""
        for texts in map(_deduplicate_rows, batches):
            units, segments, anchor = self._anchors(texts)
            code = arrays.factorize(anchor)
            first_idx = arrays.first_occurrence_indices(
                arrays.factorize(segments.row << 32 | code)
            )
            row = segments.row[first_idx]
            anchor = anchor[first_idx]
            code = code[first_idx]
            section = (
                (segments.start[first_idx] - units.offsets[row]) // _SECTION
            ).astype(np.int16)
            text_no = texts["text_no"].to_numpy()[row]

            # One posting flags a hot anchor in its own bucket; the rest go to a salted bucket.
            is_hot = np.bincount(code)[code] > _CROWD_IN_PORTION
            is_salted = is_hot & (row > arrays.group_minimum(code, row)[code])
            salted_bucket = _hash_integers(anchor ^ text_no[:1]) % self.anchor_buckets
            bucket = np.where(is_salted, salted_bucket, anchor >> 32)
            order = np.sort(bucket << 32 | np.arange(len(bucket))) & 0xFFFFFFFF
            buckets, sizes = np.unique(bucket[order], return_counts=True)
            offsets = arrays.lengths_to_offsets(sizes)
            yield {
                "bucket": buckets,
                "anchors": arrays.as_lists(offsets, anchor[order]),
                "text_nos": arrays.as_lists(offsets, text_no[order]),
                "sections": arrays.as_lists(offsets, section[order]),
                "crowded": arrays.as_lists(offsets, is_hot[order]),
            }

    def shared_anchors(self, postings: pa.RecordBatch) -> Iterator[dict]:
        """Yield the postings whose anchor occurs in multiple texts, with their piece buckets."""
        anchor, text_no, section, is_hot = (
            postings[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("anchors", "text_nos", "sections", "crowded")
        )
        code = arrays.factorize(anchor)
        is_hot_anchor = np.bincount(code, is_hot) > 0
        shared_idx = np.flatnonzero(((np.bincount(code) > 1) | is_hot_anchor)[code])
        texts_per_salt = max(_FEW_HOLDERS, int(len(anchor) * _CROWD_SHARE_OF_BUCKET))
        anchor, text_no, section, code = (
            c[shared_idx] for c in (anchor, text_no, section, code)
        )

        # The hash of text_no picks each anchor's representative text and each text's salt.
        doc_freq = np.bincount(code)[code]
        text_hash = _hash_integers(text_no)
        num_salts = -(-doc_freq // texts_per_salt)
        section_key = arrays.group_minimum(code, text_hash + section)[code]
        bucket = (
            np.where(doc_freq <= _FEW_HOLDERS, section_key, section_key ^ anchor)
            + text_hash % num_salts
        )
        yield {
            "text_no": text_no,
            "anchor": anchor,
            "bucket": bucket % self.piece_buckets,
            "crowded": is_hot_anchor[code] | (num_salts > 1),
        }

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield pieces around shared anchors: one row per text and content, with all its starts."""
        for texts in map(_deduplicate_rows, batches):
            units, segments, anchor = self._anchors(texts)
            _, buckets, hot_flags = texts["shared"].flatten().flatten()
            is_shared, shared_idx = _lookup_shared_anchors(
                texts["shared"], segments.row, anchor
            )
            segments = segments.take(is_shared)

            # Merge adjacent segments with the same section and route to shuffle their overlap once.
            route = 2 * buckets.to_numpy().astype(np.int64) + hot_flags.to_numpy(
                zero_copy_only=False
            )
            section = (segments.start - units.offsets[segments.row]) // _SECTION
            is_run_start = arrays.run_starts(
                segments.row << 32 | section
            ) | arrays.run_starts(route[shared_idx])
            is_run_start[1:] |= (
                segments.start[1:] > (segments.start + segments.windows)[:-1]
            )
            segments = segments.joined(np.flatnonzero(is_run_start))
            shared_idx = shared_idx[is_run_start]

            lengths = segments.windows + self.matcher.window - 1
            for chunk in arrays.slices_by_length(lengths, _EXCERPTED_AT_ONCE):
                row = segments.row[chunk]
                start = segments.start[chunk]
                content = units.excerpts(start, lengths[chunk])
                order, group_offsets = _group_by_content(row, content)
                selected = order[group_offsets[:-1]]
                positions = (start - units.offsets[row])[order]
                yield {
                    "bucket": buckets.take(shared_idx[chunk][selected]),
                    "crowded": hot_flags.take(shared_idx[chunk][selected]),
                    "text_no": texts["text_no"].take(row[selected]),
                    "doc_id": texts["doc_id"].take(row[selected]),
                    "content": content.take(selected),
                    "starts": arrays.as_lists(group_offsets, positions),
                }

    def finalists(self, pieces: pa.RecordBatch) -> Iterator[dict]:
        """Split a bucket's hot pieces into single-window pieces for the second pass.

        Each window is emitted only for the texts with its lowest ``doc_id`` among those compared.
        """
        pieces = pieces.filter(pieces["crowded"])
        window = self.matcher.window
        pieces = pieces.take(
            _earliest_holders(pieces["content"], pieces["doc_id"].to_numpy())
        )
        units = self.matcher.units(pieces["content"])
        parent, positions = arrays.window_starts(units.offsets, window)
        for chunk in iter_window_batches(len(positions)):
            content = units.excerpts(
                positions[chunk], np.full_like(positions[chunk], window)
            )
            selected = _earliest_holders(
                content, pieces["doc_id"].to_numpy()[parent[chunk]]
            )
            order, group_offsets = _group_by_content(
                parent[chunk][selected], content.take(selected)
            )
            piece, window_pos = (
                parent[chunk][selected[order]],
                positions[chunk][selected[order]],
            )
            offsets, starts = _resolve_text_positions(
                pieces, piece, window_pos - units.offsets[piece]
            )
            selected, piece, window_pos = (
                column[group_offsets[:-1]]
                for column in (selected[order], piece, window_pos)
            )
            yield {
                "bucket": (units.fingerprints(window_pos, window) >> 8)
                % self.piece_buckets,
                "crowded": np.zeros(len(window_pos), bool),
                "text_no": pieces["text_no"].take(piece),
                "doc_id": pieces["doc_id"].take(piece),
                "content": content.take(selected),
                "starts": arrays.as_lists(offsets[group_offsets], starts),
            }

    def spans(self, pieces: pa.RecordBatch) -> Iterator[dict]:
        """Match a bucket's pieces and map the repeated spans back to their source texts."""
        piece, offset = self.matcher.repeated_windows(pieces)
        piece, start, stop = arrays.merge_spans(
            piece, offset, offset + self.matcher.window
        )
        offsets, starts = _resolve_text_positions(pieces, piece, start)
        span = arrays.parent_indices(np.diff(offsets))
        piece, start, stop = arrays.merge_spans(
            piece[span], starts, starts + (stop - start)[span]
        )
        yield {"text_no": pieces["text_no"].take(piece), "start": start, "stop": stop}


def _resolve_text_positions(
    pieces: pa.RecordBatch, piece: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map offsets within pieces to lists of source text positions, as (list offsets, values)."""
    starts = pieces["starts"].take(piece)
    counts = starts.value_lengths().to_numpy()
    return arrays.lengths_to_offsets(counts), starts.flatten().to_numpy() + np.repeat(
        offset, counts
    )
