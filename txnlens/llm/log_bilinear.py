"""A log-bilinear language model (Mnih and Hinton, 2007) over a small alphabet of symbols.

Context embeddings are projected by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of that vector and the symbol's output embedding, plus a bias.
Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012) to avoid summing over the
alphabet. Scoring computes the full softmax, so probabilities are exactly normalized.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from txnlens.llm.arrays import factorize, first_occurrence_indices

_BATCH_SIZE = 1024
# Number of examples that share one set of noise samples, so scoring them is a matrix product.
_GROUP_SIZE = 32
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.12
# Initial AdaGrad accumulator value, which limits the size of a rare symbol's first updates.
_DAMPING = 10.0
_SCORING_BATCH_SIZE = 1 << 20
# Number of histories scored against the full alphabet at once, sized to fit in the CPU cache.
_NORMALIZATION_BATCH_SIZE = 24


class _Parameters(NamedTuple):
    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with ``weights`` stored as one flat vector to simplify model averaging.

    Scores are relative to ``log_noise``, the symbols' log frequencies, so an untrained model
    predicts the unigram distribution. A *history* is a row of ``context`` symbols before a target.
    """

    log_noise: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, context: int, dimensions: int) -> Self:
        n_params = len(frequencies) * (2 * dimensions + 1) + context * dimensions**2
        log_noise = np.log(frequencies / frequencies.sum()).astype(np.float32)
        model = cls(log_noise, context, dimensions, np.zeros(n_params, np.float32))
        params = model.parts(model.weights)
        params.inputs[:] = np.random.default_rng(0).normal(0, 0.1, params.inputs.shape)
        params.positions[:] = np.tile(np.eye(dimensions), (context, 1))
        return model

    def with_weights(self, weights: np.ndarray) -> Self:
        return replace(self, weights=weights.astype(np.float32))

    def parts(self, vector: np.ndarray) -> _Parameters:
        """Split a flat vector with the same layout as ``weights`` into per-parameter views."""
        embedding_table_size = len(self.log_noise) * self.dimensions
        sizes = [
            embedding_table_size,
            self.context * self.dimensions**2,
            embedding_table_size,
        ]
        *matrices, biases = np.split(vector, np.cumsum(sizes))
        return _Parameters(
            *(matrix.reshape(-1, self.dimensions) for matrix in matrices), biases
        )

    def log_probabilities(
        self, histories: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its history."""
        splits = range(_SCORING_BATCH_SIZE, len(targets), _SCORING_BATCH_SIZE)
        log_probs = map(
            self._log_probabilities,
            np.split(histories, splits),
            np.split(targets, splits),
        )
        return np.concatenate(list(log_probs))

    def _log_probabilities(
        self, histories: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Score one batch, computing the prediction and normalizer once per distinct history."""
        params = self.parts(self.weights)
        history_ids = histories[:, 0].astype(np.int64)
        for column in histories.T[1:]:
            history_ids = factorize(history_ids) * len(self.log_noise) + column
        history_ids = factorize(history_ids)
        unique_histories = histories[first_occurrence_indices(history_ids)]
        predicted = (
            params.inputs[unique_histories].reshape(-1, len(params.positions))
            @ params.positions
        )
        predicted = np.column_stack([predicted, np.ones(len(predicted), np.float32)])
        outputs = np.column_stack([params.outputs, params.biases + self.log_noise])
        scores = np.einsum(
            "ij,ij->i", predicted.take(history_ids, 0), outputs.take(targets, 0)
        )
        return scores - _log_sum_exp(predicted, outputs)[history_ids]


def _log_sum_exp(predicted: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each predicted vector's scores over all symbols."""
    outputs_base2 = np.ascontiguousarray(outputs.T / math.log(2))
    ones = np.ones(len(outputs), np.float32)
    sums = np.empty(len(predicted))
    with np.errstate(over="ignore", divide="ignore"):
        for start in range(0, len(predicted), _NORMALIZATION_BATCH_SIZE):
            scores = (
                predicted[start : start + _NORMALIZATION_BATCH_SIZE] @ outputs_base2
            )
            sums[start : start + _NORMALIZATION_BATCH_SIZE] = (
                np.exp2(scores, out=scores) @ ones
            )
        log_sums = np.log(sums)
    # Training keeps the sums near 1. Use the slower, stable path if they risk overflow or underflow.
    for row in np.flatnonzero(np.abs(log_sums) > 60):
        log_sums[row] = np.logaddexp.reduce(outputs @ predicted[row])
    return log_sums


class Trainer:
    """Train a copy of a model's weights with AdaGrad on the NCE objective."""

    def __init__(self, model: LogBilinear, seed: int):
        self.weights = model.weights.copy()
        self._gradient = np.zeros_like(self.weights)
        self._squares = np.full_like(self.weights, _DAMPING)
        self._parts, self._slopes = model.parts(self.weights), model.parts(
            self._gradient
        )
        noise_cdf = np.cumsum(np.exp(model.log_noise, dtype=np.float64))
        self._noise = noise_cdf / noise_cdf[-1]
        self._random = np.random.default_rng(seed)

    def learn(self, histories: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the shuffled examples, padding the last group with repeats."""
        order = self._random.permutation(len(targets))
        order = np.resize(order, len(order) + -len(order) % _GROUP_SIZE)
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            self._step(
                histories.take(batch, 0), targets[batch].reshape(-1, _GROUP_SIZE)
            )

    def _step(self, histories: np.ndarray, targets: np.ndarray) -> None:
        params, grads = self._parts, self._slopes
        noise = self._noise.searchsorted(
            self._random.random((len(targets), _NOISE_SAMPLES))
        )
        embedded = params.inputs.take(histories, 0).reshape(targets.size, -1)
        predicted = (embedded @ params.positions).reshape(*targets.shape, -1)
        true_outputs = params.outputs.take(targets, 0)
        noise_outputs = params.outputs.take(noise, 0)
        true_scores = (
            np.einsum("gij,gij->gi", predicted, true_outputs) + params.biases[targets]
        )
        noise_scores = (
            predicted @ noise_outputs.swapaxes(1, 2) + params.biases[noise][:, None]
        )

        # Compute the objective's gradient for each score, then backpropagate to the weights.
        d_true = (1 - _nce_posterior(true_scores))[..., None]
        d_noise = -_nce_posterior(noise_scores)
        d_predicted = (d_true * true_outputs + d_noise @ noise_outputs).reshape(
            targets.size, -1
        )
        _scatter_sum(grads.inputs, histories, d_predicted @ params.positions.T)
        grads.positions[:] = embedded.T @ d_predicted
        symbols = np.hstack([targets, noise])
        d_noise = d_noise.swapaxes(1, 2)
        _scatter_sum(
            grads.outputs, symbols, np.hstack([d_true * predicted, d_noise @ predicted])
        )
        _scatter_sum(
            grads.biases, symbols, np.hstack([d_true.sum(axis=2), d_noise.sum(axis=2)])
        )
        self._squares += self._gradient**2
        self.weights += _LEARNING_RATE * self._gradient / np.sqrt(self._squares)


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each scored symbol is the target rather than noise."""
    return 1 / (1 + _NOISE_SAMPLES * np.exp(-np.maximum(scores, -30)))


def _scatter_sum(out: np.ndarray, row_ids: np.ndarray, values: np.ndarray) -> None:
    """Overwrite ``out`` with the sums of ``values`` grouped by ``row_ids``."""
    width = out[0].size
    flat_idx = (row_ids[..., None] * width + np.arange(width)).ravel()
    out.ravel()[:] = np.bincount(flat_idx, values.ravel(), out.size)
