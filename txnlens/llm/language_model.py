"""Train a neural language model on a corpus and score documents with it.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The
network (``log_bilinear``) predicts *symbols*: the most frequent tokens get dedicated symbols, and
all others are hashed into classes by suffix. Within a class, a word's probability is proportional
to its smoothed count in the training corpus, with some mass reserved for out-of-vocabulary words.
This keeps the network a fixed size, while the vocabulary is a table that grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from txnlens.llm import arrays
from txnlens.llm.frames import select_id_and_text, map_batches, with_text_results
from txnlens.llm.log_bilinear import LogBilinear, Trainer
from txnlens.llm.words import TokenizedTexts
from txnlens.sinks.tables import VersionLog
from txnlens.workspace import materialize

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = "\n"
# Additive smoothing constant, applied to every count, including out-of-vocabulary words.
PSEUDO_COUNT = 0.5

# Words above this relative frequency and within this byte length are sent to every task. There are
# fewer than 1 / _FREQUENT_SHARE of them; all other counts are joined from the counts table.
_FREQUENT_SHARE = 1e-6
_FREQUENT_BYTES = 32
# Number of count rows a task buffers before emitting a partial aggregate.
_COUNTS_HELD = 1 << 21

_PARTIAL_SCORES = (
    "n_tokens long, partial double, frequent_counts double, rare array<string>"
)
_TOKEN_SCORES = "tokens array<struct<token string, partial double, is_rare boolean>>"


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters. ``rounds`` is the number of model-averaging rounds in the single epoch."""

    own_symbols: int = 1792
    ending_classes: int = 256
    context: int = 2
    dimensions: int = 16
    rounds: int = 3


@dataclass(frozen=True)
class Alphabet:
    """Frequent words sorted by descending count, and the total smoothed count of each symbol."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    ending_classes: int
    masses: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol ID and count. The count is zero for rare words."""
        rank = pc.index_in(vocabulary, self.words).fill_null(len(self.words)).to_numpy()
        suffix_ids = self.own_symbols + _suffix_class(vocabulary, self.ending_classes)
        return (
            np.where(rank < self.own_symbols, rank, suffix_ids),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has ``word`` and ``count`` for each distinct training token."""

    network: LogBilinear
    alphabet: Alphabet
    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> Self:
        """Train on all tokens in ``docs``. Null text counts as empty; rows are not deduplicated.

        Each round uses a disjoint subset of the documents. Every task trains on its partition and
        the results are averaged, so the weights depend slightly on the input partitioning.
        Empty input yields a uniform distribution over symbols.
        """
        texts = select_id_and_text(docs)
        partial_counts = map_batches(
            texts.select("text"),
            partial(_count_tokens, config.ending_classes),
            "word string, ending int, count long",
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(
                F.min("ending").alias("ending"), F.sum("count").alias("count")
            )
        )
        class_stats = np.zeros((config.ending_classes, 2), np.int64)
        for class_id, *stats in (
            counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            class_stats[class_id] = stats
        tokens, distinct_tokens = class_stats.sum(axis=0).tolist()
        alphabet = _build_alphabet(
            counts, class_stats @ [1, PSEUDO_COUNT] + PSEUDO_COUNT, tokens, config
        )

        network = LogBilinear.untrained(
            alphabet.masses, config.context, config.dimensions
        )
        round_bucket = pmod(xxhash64("doc_id"), lit(config.rounds))
        for round_idx in range(config.rounds):
            network = _train_round(
                texts.filter(round_bucket == round_idx), network, alphabet
            )
        return cls(network, alphabet, counts.drop("ending"), tokens, distinct_tokens)

    def save(self, root: str) -> None:
        """Publish the model as Parquet under ``root``, superseding any previous version."""
        spark = self.counts.sparkSession
        alphabet = self.alphabet
        network = self.network
        stats = {"tokens": self.tokens, "distinct_tokens": self.distinct_tokens}
        fields = (
            vars(network)
            | vars(alphabet)
            | stats
            | {"words": alphabet.words.to_pylist()}
        )
        with VersionLog(spark, root).publish() as path:
            self.counts.write.parquet(f"{path}/counts")
            spark.createDataFrame(pa.Table.from_pylist([fields])).write.parquet(
                f"{path}/network"
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        path = VersionLog(spark, root).latest_path()
        saved = spark.read.parquet(f"{path}/network").first()
        log_noise = np.float32(saved.log_noise)
        weights = np.float32(saved.weights)
        alphabet = Alphabet(
            pa.array(saved.words, pa.string()),
            np.int64(saved.counts),
            saved.own_symbols,
            saved.ending_classes,
            np.float64(saved.masses),
        )
        network = LogBilinear(log_noise, saved.context, saved.dimensions, weights)
        counts = spark.read.parquet(f"{path}/counts")
        return cls(network, alphabet, counts, saved.tokens, saved.distinct_tokens)

    def token_scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``position``, ``token`` and ``score`` (log10 probability) per token."""
        score_fn = partial(_score_tokens, self.network, self.alphabet)
        scored_df = with_text_results(select_id_and_text(docs), score_fn, _TOKEN_SCORES)
        exploded_df = scored_df.select(
            "doc_id", posexplode("tokens").alias("position", "one")
        )
        tokens_df = materialize(exploded_df.select("doc_id", "position", "one.*"))
        rare_df = tokens_df.filter("is_rare").join(
            self.counts.toDF("token", "count"), "token", "left"
        )
        log_count = log10(zeroifnull("count") + PSEUDO_COUNT)
        rare_df = rare_df.withColumn("partial", col("partial") + log_count).drop(
            "count"
        )
        combined_df = tokens_df.filter("NOT is_rare").unionByName(rare_df)
        return combined_df.select(
            "doc_id", "position", "token", col("partial").alias("score")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, even with duplicate or null IDs. Null text has only the end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability of the text), ``perplexity`` and ``unigram_score`` (a baseline log10
        probability from smoothed counts alone).
        """
        score_fn = partial(_score_texts, self.network, self.alphabet)
        scored_df = materialize(
            with_text_results(select_id_and_text(docs), score_fn, _PARTIAL_SCORES)
            .drop("text")
            .withColumn("row_no", monotonically_increasing_id())
        )
        # A word that is rare in training may be a hot key here; Spark splits the skewed partition.
        rare_stats_df = (
            scored_df.select("row_no", explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("seen"),
                F.sum(log10(col("count") + PSEUDO_COUNT)).alias("seen_counts"),
            )
        )
        n_oov = col("n_rare") - zeroifnull("seen")
        rare_log_counts = zeroifnull("seen_counts") + n_oov * math.log10(PSEUDO_COUNT)
        log_total = math.log10(self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1))
        score = col("partial") + rare_log_counts
        n_tokens = col("n_tokens")
        return (
            scored_df.withColumn("n_rare", size("rare"))
            .join(rare_stats_df, "row_no", "left")
            .select(
                "doc_id",
                "n_tokens",
                (n_tokens - n_oov).alias("n_known"),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
                (col("frequent_counts") + rare_log_counts - n_tokens * log_total).alias(
                    "unigram_score"
                ),
            )
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END])]),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _suffix_class(words: pa.Array, classes: int) -> np.ndarray:
    """Bucket words by a hash of their last three bytes, a proxy for language and part of speech."""
    data, offsets = arrays.to_byte_buffer(words)
    padded = np.append(data, np.uint8(0))
    suffix_hash = np.zeros(len(words), np.uint64)
    for lookback in (1, 2, 3):
        byte_idx = np.where(
            np.diff(offsets) >= lookback, offsets[1:] - lookback, len(data)
        )
        suffix_hash = arrays.combine_hashes(
            suffix_hash, padded[byte_idx].astype(np.uint64)
        )
    return (suffix_hash >> 32).astype(np.int64) % classes


def _count_tokens(classes: int, portions: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def merge_counts(tables: list[pa.Table]) -> dict:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", False)
            .aggregate([("count", "sum")])
        )
        word = totals["word"].combine_chunks()
        count = totals["count_sum"].combine_chunks()
        return {"word": word, "ending": _suffix_class(word, classes), "count": count}

    buffer = []
    for batch in portions:
        tokens = _tokenize(batch["text"])
        count = np.bincount(tokens.ids)
        buffer.append(
            pa.table({"word": tokens.vocabulary, "count": count}).filter(count > 0)
        )
        if sum(map(len, buffer)) > _COUNTS_HELD:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _build_alphabet(
    counts: DataFrame, class_masses: np.ndarray, tokens: int, config: ModelConfig
) -> Alphabet:
    frequent = counts.filter(
        (col("count") > tokens * _FREQUENT_SHARE)
        & (octet_length("word") <= _FREQUENT_BYTES)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    top_words = frequent[: config.own_symbols]
    top_masses = top_words["count"].to_numpy() + PSEUDO_COUNT
    class_masses = class_masses - np.bincount(
        top_words["ending"], top_masses, config.ending_classes
    )
    return Alphabet(
        frequent["word"].combine_chunks().cast(pa.string()),
        frequent["count"].to_numpy(),
        len(top_words),
        config.ending_classes,
        np.concatenate([top_masses, class_masses]),
    )


def _build_contexts(
    symbols: np.ndarray, offsets: np.ndarray, context: int
) -> np.ndarray:
    """Return each token's preceding symbols, nearest first, padded with the end-of-text symbol."""
    histories = np.column_stack([np.roll(symbols, lag + 1) for lag in range(context)])
    for lag in range(context):
        pad_idx = arrays.concat_ranges(
            offsets[:-1], np.minimum(np.diff(offsets), lag + 1)
        )
        histories[pad_idx, lag] = symbols[-1]
    return histories


def _train_round(
    texts: DataFrame, network: LogBilinear, alphabet: Alphabet
) -> LogBilinear:
    def train_partition(portions: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        trainer = Trainer(network, seed=TaskContext.get().partitionId())
        n_tokens = 0
        for batch in portions:
            tokens = _tokenize(batch["text"])
            symbols = alphabet.look_up(tokens.vocabulary)[0][tokens.ids]
            trainer.learn(
                _build_contexts(symbols, tokens.offsets, network.context), symbols
            )
            n_tokens += len(symbols)
        if n_tokens:
            yield {"tokens": [n_tokens], "weights": [trainer.weights]}

    averaged = (
        map_batches(
            texts.select("text"), train_partition, "tokens long, weights array<float>"
        )
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        network.with_weights(averaged["weight"].to_numpy())
        if len(averaged)
        else network
    )


class _Predictions(NamedTuple):
    """Per-token log10 smoothed counts and probabilities. Rare tokens omit the count term."""

    tokens: TokenizedTexts
    is_rare: np.ndarray
    log_counts: np.ndarray
    partial: np.ndarray


def _predict(network: LogBilinear, alphabet: Alphabet, texts: pa.Array) -> _Predictions:
    tokens = _tokenize(texts)
    symbol, count = alphabet.look_up(tokens.vocabulary)
    log_count = np.log10(count + PSEUDO_COUNT) * (count > 0)
    # P(word | symbol) is 1 for a word with a dedicated symbol.
    in_class_log_probs = log_count - np.log10(alphabet.masses[symbol])
    symbols = symbol[tokens.ids]
    histories = _build_contexts(symbols, tokens.offsets, network.context)
    symbol_log_probs = network.log_probabilities(histories, symbols) / math.log(10)
    partial_scores = symbol_log_probs + in_class_log_probs[tokens.ids]
    return _Predictions(
        tokens, (count == 0)[tokens.ids], log_count[tokens.ids], partial_scores
    )


def _score_tokens(
    network: LogBilinear, alphabet: Alphabet, texts: pa.Array
) -> pa.StructArray:
    tokens, is_rare, _, partial_scores = _predict(network, alphabet, texts)
    token_strings = tokens.vocabulary.take(tokens.ids)
    token_structs = arrays.as_struct(
        token=token_strings, partial=partial_scores, is_rare=is_rare
    )
    return arrays.as_struct(tokens=arrays.as_lists(tokens.offsets, token_structs))


def _score_texts(
    network: LogBilinear, alphabet: Alphabet, texts: pa.Array
) -> pa.StructArray:
    tokens, is_rare, log_counts, partial_scores = _predict(network, alphabet, texts)
    rare_offsets = arrays.lengths_to_offsets(
        arrays.segment_sums(is_rare, tokens.offsets)
    )
    return arrays.as_struct(
        n_tokens=tokens.counts,
        partial=arrays.segment_sums(partial_scores, tokens.offsets),
        frequent_counts=arrays.segment_sums(log_counts, tokens.offsets),
        rare=arrays.as_lists(rare_offsets, tokens.vocabulary.take(tokens.ids[is_rare])),
    )
