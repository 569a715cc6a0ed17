"""Detect license notices in documents with a trained paragraph classifier.

A multinomial logistic regression over binary word unigram and bigram features assigns each
paragraph to a license family or to ``unknown``. Positive examples are augmented template notices,
and ``unknown`` examples are background paragraphs sampled from the corpus. Probabilities are
calibrated on a held-out set. A prediction is confirmed only if the paragraph also contains most of
the bigrams in one of the predicted family's templates.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from txnlens.llm import arrays
from txnlens.llm.frames import with_text_results
from txnlens.llm.license_notices import BOILERPLATE_PHRASES, HARD_NEGATIVES, TEMPLATES
from txnlens.llm.words import TokenizedTexts

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# A single mid-sentence line break is line wrapping, not a paragraph boundary.
_PARAGRAPH_END_PATTERN = r"[.!?][ \t\r]*\n\s*|\n[ \t\r]*\n\s*"
_EXAMPLES_PER_FAMILY = 300
_MAX_EXAMPLE_LENGTH = 4000
_TRAINING_STEPS = 120

_FINDINGS_SCHEMA = """findings array<struct<
    paragraph int, family string, probability double, template_share double, confirmed boolean>>"""


class _Features(NamedTuple):
    """Sparse binary feature matrix in CSR layout, with one row per paragraph."""

    ids: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(weights.take(self.ids, 0), self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


class _Ngrams:
    """Unigram and bigram vectorizer fitted on the given texts. Unigram feature IDs come first."""

    def __init__(self, texts: Sequence[str]):
        terms = TokenizedTexts.of(pa.array(texts, pa.string())).terms()
        _, starts = arrays.window_starts(terms.offsets, 2)
        self.words = terms.vocabulary
        self.pairs = pa.array(
            arrays.distinct(self._pair(terms.ids[starts], terms.ids[starts + 1]))
        )

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.words) + second

    def of(self, paragraphs: pa.Array) -> _Features:
        terms = TokenizedTexts.of(paragraphs).terms()
        word_ids = (
            pc.index_in(terms.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[terms.ids]
        )
        positions = np.flatnonzero(word_ids >= 0)
        row_ids = terms.text_numbers()[positions]
        word_ids = word_ids[positions]
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(row_ids) == 0))
        bigram_ids = pc.index_in(
            self._pair(word_ids[adjacent], word_ids[adjacent + 1]), self.pairs
        )
        bigram_ids = bigram_ids.fill_null(-1).to_numpy()
        bigram_coords = (row_ids[adjacent] << 32 | (bigram_ids + len(self.words)))[
            bigram_ids >= 0
        ]
        coords = arrays.distinct(
            np.concatenate([row_ids << 32 | word_ids, bigram_coords])
        )
        row_lengths = np.bincount(coords >> 32, minlength=len(paragraphs))
        return _Features(coords & 0xFFFFFFFF, arrays.lengths_to_offsets(row_lengths))


class _Templates:
    """Each family's templates, stored as sets of bigram feature IDs."""

    def __init__(self, templates: Mapping[str, Sequence[str]], ngrams: _Ngrams):
        self.pairs = {}
        for family, texts in templates.items():
            ids, offsets = ngrams.of(pa.array(texts, pa.string()))
            rows = (ids[start:stop] for start, stop in pairwise(offsets))
            self.pairs[family] = [
                set(row[row >= len(ngrams.words)].tolist()) for row in rows
            ]
            if not texts or not all(self.pairs[family]):
                raise ValueError(
                    f"{family} needs templates, each of at least two words"
                )

    def share(self, family: str, features: np.ndarray) -> float:
        """Return the highest fraction of any one template's bigrams found in the paragraph."""
        feature_ids = set(features.tolist())
        return max(
            len(bigrams & feature_ids) / len(bigrams) for bigrams in self.pairs[family]
        )


@dataclass(frozen=True)
class LicenseClassifier:
    """A trained classifier with one weight column per family. ``families[0]`` is ``unknown``."""

    families: tuple[str, ...]
    ngrams: _Ngrams
    templates: _Templates
    weights: np.ndarray
    biases: np.ndarray
    held_out_accuracy: float
    min_template_share: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        max_background: int = 3000,
        min_template_share: float = 0.85,
    ) -> Self:
        """Train on ``templates``, using up to ``max_background`` paragraphs as negative examples.

        Background paragraphs are hash-sampled from all of ``docs``, excluding any that match a
        template. If ``docs`` is empty, ``unknown`` is trained on the built-in negatives only.
        """
        ngrams = _Ngrams(
            [*(t for texts in templates.values() for t in texts), *HARD_NEGATIVES]
        )
        matcher = _Templates(templates, ngrams)
        families = (UNKNOWN, *templates)
        sampled = _sample_paragraphs(docs, max_background)
        features = ngrams.of(pa.array(sampled, pa.string()))
        background = [
            paragraph
            for i, paragraph in enumerate(sampled)
            if all(
                matcher.share(f, features.row(i)) < min_template_share
                for f in templates
            )
        ]

        def vectorize(examples: list[tuple[str, str]]) -> tuple[_Features, np.ndarray]:
            texts, labels = zip(*examples)
            return ngrams.of(pa.array(texts)), np.array(
                [families.index(f) for f in labels]
            )

        examples = _generate_training_examples(templates, background)
        weights, biases = _fit(
            *vectorize(examples[len(examples) // 5 :]), len(ngrams), families
        )
        x_val, y_val = vectorize(examples[: len(examples) // 5])
        scale, shift = _calibrate(x_val.times(weights) + biases, y_val)
        weights = scale * weights
        biases = scale * biases + shift
        accuracy = float(
            np.mean((x_val.times(weights) + biases).argmax(axis=1) == y_val)
        )
        return cls(
            families, ngrams, matcher, weights, biases, accuracy, min_template_share
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Classify each paragraph and add ``findings``, ``licenses`` and ``license`` columns.

        ``findings`` lists the paragraphs not classified as ``unknown``, each with its zero-based
        index, family, probability, best template coverage and whether that coverage confirms it.
        ``licenses`` holds the confirmed families, sorted. ``license`` is the most probable of them,
        with any license grant taking precedence over ``all-rights-reserved``. It is ``unknown`` if
        none is confirmed, including for null or empty text.
        Rows are classified independently, without a shuffle.
        """
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        ranked = transform(
            confirmed,
            lambda finding: struct(
                (finding["family"] != ALL_RIGHTS_RESERVED).alias("grants"),
                finding["probability"].alias("probability"),
                finding["family"].alias("family"),
            ),
        )
        return with_text_results(docs, self._find, _FINDINGS_SCHEMA).withColumns(
            {
                "licenses": sort_array(array_distinct(confirmed["family"])),
                "license": coalesce(array_max(ranked)["family"], lit(UNKNOWN)),
            }
        )

    def _find(self, texts: pa.Array) -> pa.StructArray:
        paragraphs = pc.split_pattern_regex(texts.fill_null(""), _PARAGRAPH_END_PATTERN)
        features = self.ngrams.of(paragraphs.flatten())
        logits = features.times(self.weights) + self.biases
        matches = np.flatnonzero(logits.argmax(axis=1))
        probabilities = _softmax(logits[matches])
        families = [self.families[label] for label in probabilities.argmax(axis=1)]
        coverage = np.fromiter(
            map(self.templates.share, families, map(features.row, matches)), float
        )
        offsets = arrays.lengths_to_offsets(paragraphs.value_lengths().to_numpy())
        findings = arrays.as_struct(
            paragraph=matches - offsets[offsets.searchsorted(matches, "right") - 1],
            family=pa.array(families, pa.string()),
            probability=probabilities.max(axis=1),
            template_share=coverage,
            confirmed=coverage >= self.min_template_share,
        )
        return arrays.as_struct(
            findings=arrays.as_lists(matches.searchsorted(offsets), findings)
        )


def _sample_paragraphs(docs: DataFrame, max_samples: int) -> list[str]:
    """Sample one paragraph each from up to ``max_samples`` documents, regardless of partitioning."""
    text_hash = F.abs(xxhash64("text") % 2**40)
    stride = max(math.ceil(docs.count() / max(max_samples, 1)), 1)
    paragraph = get("all", (floor(col("lot") / stride) % size("all")).cast("int"))
    sample_df = (
        docs.filter(text_hash % stride == 0)
        .select(
            text_hash.alias("lot"),
            split(make_valid_utf8("text"), _PARAGRAPH_END_PATTERN).alias("all"),
        )
        .select(paragraph.alias("paragraph"))
        .distinct()
        .filter(length("paragraph") <= _MAX_EXAMPLE_LENGTH)
        .orderBy(xxhash64("paragraph"))
        .limit(max_samples)
    )
    return [row.paragraph for row in sample_df.collect()]


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], background: Sequence[str]
) -> list[tuple[str, str]]:
    """Return shuffled ``(paragraph, family)`` training examples."""
    rng = random.Random(0)

    def augment(notice: str, boilerplate: Sequence[str]) -> str:
        words = notice.split()
        if len(words) > 12 and rng.random() < 0.5:
            del words[rng.randrange(len(words))]
        sentences = [" ".join(words)]
        for pool in (boilerplate, background):
            if pool and rng.random() < 0.5:
                sentences.insert(rng.choice([0, len(sentences)]), rng.choice(pool))
        return " ".join(sentences)

    examples = [(paragraph, UNKNOWN) for paragraph in background]
    for i in range(_EXAMPLES_PER_FAMILY):
        examples += [(augment(rng.choice(HARD_NEGATIVES), ()), UNKNOWN), ("", UNKNOWN)]
        for family, texts in templates.items():
            examples.append(
                (augment(texts[i % len(texts)], BOILERPLATE_PHRASES), family)
            )
    rng.shuffle(examples)
    return examples


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    features: _Features, labels: np.ndarray, width: int, families: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with AdaGrad, minimizing log loss with a small L2 penalty."""
    feature_order = np.argsort(features.ids)
    transposed = _Features(
        arrays.parent_indices(np.diff(features.offsets))[feature_order],
        arrays.lengths_to_offsets(np.bincount(features.ids, minlength=width)),
    )
    params = np.zeros((width + 1, len(families)))
    grad_sq_sum = np.ones_like(params)
    for _ in range(_TRAINING_STEPS):
        errors = _softmax(features.times(params) + params[-1])
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            [transposed.times(errors) + 0.1 * params[:-1], errors.sum(axis=0)]
        )
        grad_sq_sum += gradient**2
        params -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return params[:-1], params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and the ``unknown`` logit shift that minimize log loss."""
    unknown_mask = np.eye(logits.shape[1])[0]
    # As in Platt scaling, label smoothing prevents overconfidence on well-separated examples.
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(candidate: tuple[float, float]) -> float:
        probabilities = _softmax(candidate[0] * logits + candidate[1] * unknown_mask)
        return -np.sum(targets * np.log(probabilities + 1e-300))

    scale, shift = min(
        product(np.geomspace(0.25, 4, 13), np.linspace(-3, 3, 13)), key=log_loss
    )
    return scale, shift * unknown_mask
