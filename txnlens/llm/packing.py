"""Document tokenization and packing into training sequences with little padding.

Only documents longer than a sequence are split. Packing is planned globally from a histogram of
piece lengths (see ``bin_packing``). Each piece is then assigned a slot based on its rank among
pieces of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    reduce,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from txnlens.errors import ConfigurationError
from txnlens.llm import arrays
from txnlens.llm.bin_packing import Pattern, plan_bins
from txnlens.llm.frames import choose_num_groups, select_id_and_text, map_batches
from txnlens.llm.words import TokenizedTexts
from txnlens.workspace import materialize

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 512
_SEPARATOR = " ~ "
_PUNCTUATED_WORD_PATTERN = r"^(\pL+)([.,;:!?]+)$"
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.environ.get(TOKENIZER_DIR_VARIABLE)):
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return each text's token ids, packed as bytes."""
    encodings = tokenizer.encode_batch_fast(
        texts.fill_null("").to_pylist(), add_special_tokens=False
    )
    return pa.array(
        [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


class _WordEncoder:
    """Encode texts word by word. ``memo`` caches the first words seen, typically the most common."""

    def __init__(self, tokenizer: Tokenizer, memo: list[tuple[pa.Array, pa.Array]]):
        self.tokenizer, self.memo = tokenizer, memo
        self.separator = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        def concat_token_ids(
            words: TokenizedTexts, encoded_vocab: pa.Array
        ) -> pa.Array:
            return pc.binary_join(
                arrays.as_lists(words.offsets, encoded_vocab.take(words.ids)), b""
            )

        words = TokenizedTexts.of(texts.cast(pa.string()))
        parts = TokenizedTexts.of(
            pc.replace_substring_regex(
                words.vocabulary, _PUNCTUATED_WORD_PATTERN, r"\1 \2"
            )
        )
        return concat_token_ids(
            words, concat_token_ids(parts, self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        hit_indices = []
        hit_ids = []
        is_miss = np.ones(len(words), bool)
        if self.memo:
            # The cache is the larger side, so build the lookup on the words and probe with the cache.
            cached_words, cached_ids = (
                pa.chunked_array(chunks) for chunks in zip(*self.memo)
            )
            matches = pc.index_in(cached_words, words)
            hit_indices = [matches.drop_null().to_numpy()]
            hit_ids = cached_ids.filter(matches.is_valid()).chunks
            is_miss[hit_indices[0]] = False
        new_words = words.filter(is_miss)
        batches = (
            new_words[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        )
        new_ids = pa.concat_arrays(
            [pa.array([], pa.binary()), *map(self._encode_together, batches)]
        )
        if (
            len(new_words)
            and sum(array.nbytes for entry in self.memo for array in entry)
            < _MAX_CACHE_BYTES
        ):
            self.memo.append((new_words, new_ids))
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*hit_ids, new_ids]).take(order)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited string for speed; fall back if any contains the separator."""
        joined = _SEPARATOR.join(words.to_numpy(zero_copy_only=False)) + _SEPARATOR
        (encoding,) = self.tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        separator_indices = (
            np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else ()
        )
        if len(separator_indices) != len(words):
            return _encode_texts(self.tokenizer, words)
        offsets = (
            np.append(0, separator_indices - np.arange(len(separator_indices)))
            * ID_TYPE.itemsize
        )
        return arrays.as_binary(offsets, np.delete(ids, separator_indices))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``ids``
    (little-endian uint32). Null text is treated as empty and yields only the EOS token. Every row is
    tokenized, including duplicates and rows with a null id.

    ``tokenizer_file`` is loaded once and broadcast. If the tokenizer drops whitespace and splits on
    whitespace and before punctuation, ``by_word`` produces the same ids faster using a word cache.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = pa.array([" One two,\n\n3  four's\t(five) six?! seven. "])
    if by_word and _WordEncoder(tokenizer, [])(sample) != _encode_texts(
        tokenizer, sample
    ):
        raise ValueError("by_word needs a tokenizer that drops white space")
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()
    # Each Python worker deserializes a broadcast once, so the cache is reused across its tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Each task has one core; by default, tokenizers starts a thread per core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_tokenizer, memo = worker_state.value
        encode = (
            _WordEncoder(worker_tokenizer, memo)
            if by_word
            else partial(_encode_texts, worker_tokenizer)
        )
        for batch in batches:
            encoded = pc.binary_join_element_wise(encode(batch["text"]), eos_bytes, b"")
            data, offsets = arrays.to_byte_buffer(encoded)
            token_counts = np.diff(offsets) // ID_TYPE.itemsize
            piece_counts = -(-token_counts // capacity)
            row_idx = arrays.parent_indices(piece_counts)
            piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": arrays.as_binary(
                    arrays.lengths_to_offsets(lengths * ID_TYPE.itemsize), data
                ),
            }

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return map_batches(texts, tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled without gaps. Raises ``ValueError`` if any ``length`` is
    null or outside 1 to ``capacity``. Slot assignment among pieces of equal length depends on the
    input partitioning.
    """
    spark = pieces.sparkSession
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("piece_no"),
            # Salt the ranking window with "lane" to avoid skew on common lengths.
            (spark_partition_id() % choose_num_groups(spark)).alias("lane"),
        )
    )
    buckets = materialize(indexed_pieces.groupBy("length", "lane").count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in buckets.groupBy(valid_length).sum("count").collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        length_counts[length] = count

    # Safe to broadcast: with a few patterns per length, the table size depends only on capacity.
    slots = broadcast(
        spark.createDataFrame(_build_slot_table(plan_bins(length_counts, capacity)))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets = buckets.select(
        "length", "lane", (cumulative_count - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece_no")
    )
    return (
        indexed_pieces.join(buckets, ["length", "lane"])
        .withColumn("rank", col("before") + rank_in_bucket - 1)
        .join(slots, "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Map each run of equal lengths in a pattern to the range of piece ranks that fills it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            reduce("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
