"""Rule-based document quality filtering and host-level blocking.

If most of a host's documents fail the rules, those that pass are likely to be spam too. Failure
rates are noisy for hosts with few documents, so each rate is shrunk towards the mean across hosts
using a beta prior fitted to the corpus (empirical Bayes).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    var_samp,
    when,
)

from txnlens.functions.columns import named, unique_column_name
from txnlens.llm.arrays import (
    as_struct,
    factorize,
    distinct,
    segment_sums,
    window_starts,
)
from txnlens.llm.frames import with_text_results
from txnlens.llm.words import TokenizedTexts
from txnlens.operators.scale import join_lookup
from txnlens.workspace import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PHRASE_WORDS = 3
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return an array of failed rule names, computed from the quality metric columns."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        min_length, max_length = self.mean_word_length
        violations = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines_per_100_words * n_words,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


@dataclass(frozen=True)
class BetaPrior:
    """Failure and pass pseudo-counts added to each host's observed counts."""

    alpha: float
    beta: float

    def shrink(self, num_failures: Column, num_documents: Column) -> Column:
        return (num_failures + self.alpha) / (num_documents + self.alpha + self.beta)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metric columns. Words are split on ASCII whitespace; null text has no words.

    - ``n_words`` and ``word_chars``: word count and total code points in those words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    return with_text_results(docs, _compute_metrics, _METRICS_SCHEMA)


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(vocab_values.to_numpy()[words.ids], words.offsets)

    return as_struct(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_words_in_repeated_phrases(words),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    is_non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    text_idx = lines.text_numbers()[is_non_blank]
    deduped_text_idx = distinct(text_idx << 32 | lines.ids[is_non_blank]) >> 32
    return np.bincount(text_idx, minlength=len(texts)) - np.bincount(
        deduped_text_idx, minlength=len(texts)
    )


def _count_words_in_repeated_phrases(words: TokenizedTexts) -> np.ndarray:
    # Seed n-gram ids with the text index so that n-grams never match across texts.
    ngram_ids, starts = window_starts(words.offsets, _PHRASE_WORDS)
    for offset in range(_PHRASE_WORDS):
        ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated]
        starts = starts[is_repeated]
    covered = np.zeros(len(words.ids), bool)
    covered[starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return segment_sums(covered, words.offsets)


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` using the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate. The expected sampling
    variance for hosts of these sizes is subtracted; less residual variance gives a stronger prior.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if variance is None or not 0 < mean < 1 or mean_inverse_size == 1:
        return BetaPrior(min_strength / 2, min_strength / 2)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    doc_metrics: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``failure_rate`` and ``blocked`` per ``host``."""
    host_stats = materialize(
        doc_metrics.filter(named(host).isNotNull())
        .groupBy(named(host).alias("host"))
        .agg(
            count("*").alias("documents"),
            count_if(size(rules.broken()) > 0).alias("failures"),
        )
    )
    smoothed_rate = fit_prior(host_stats).shrink(col("failures"), col("documents"))
    return host_stats.withColumns(
        {
            "failure_rate": smoothed_rate,
            "blocked": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def apply_quality_rules(
    doc_metrics: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``failed_rules``, ``host_failure_rate``, ``host_blocked`` and ``kept`` to ``doc_metrics``.

    A document is kept if it passes every rule and its host isn't blocked. Documents with a null host
    are evaluated on the rules alone, and null or empty text fails as too short. Duplicate rows each
    count towards their host; ids are ignored. ``doc_metrics`` is scanned twice, so materialize it
    first if it is narrow.
    """
    join_key = unique_column_name(doc_metrics, "host")
    status_col = unique_column_name(doc_metrics, "verdict")
    host_statuses = evaluate_hosts(doc_metrics, host, rules).select(
        col("host").alias(join_key), struct("failure_rate", "blocked").alias(status_col)
    )
    is_blocked = coalesce(col(status_col)["blocked"], lit(False))
    output_columns = {
        "failed_rules": rules.broken(),
        "host_failure_rate": col(status_col)["failure_rate"],
        "host_blocked": is_blocked,
        "kept": (size(rules.broken()) == 0) & ~is_blocked,
    }
    joined = join_lookup(
        doc_metrics.withColumn(join_key, named(host)),
        host_statuses,
        [join_key],
        stored=True,
    )
    return joined.withColumns(output_columns).drop(join_key, status_col)


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``apply_quality_rules`` keeps, unchanged.

    Only blocked hosts are joined back, and their documents are dropped before recomputing metrics.
    """
    wrapped_docs = docs.select(
        struct("*").alias("row"), "text", named(host).alias("host")
    )
    blocked_hosts = (
        evaluate_hosts(add_quality_metrics(wrapped_docs), "host", rules)
        .filter("blocked")
        .select("host")
    )
    allowed_docs = join_lookup(
        wrapped_docs, blocked_hosts, ["host"], "left_anti", stored=True
    )
    return (
        add_quality_metrics(allowed_docs)
        .filter(size(rules.broken()) == 0)
        .select("row.*")
    )
