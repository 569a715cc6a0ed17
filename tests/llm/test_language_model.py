"""Tests for language model token counts, probability normalisation and context learning."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnlens.llm import language_model, queries
from txnlens.llm.language_model import LanguageModel, ModelConfig
from txnlens.llm.log_bilinear import LogBilinear, Trainer


def compute_unigram_scores(train_docs, docs):
    def tokenize(text):
        return [*brute_force.words(brute_force.ascii_lower(text)), None]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_counts = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in docs
    ]
    return [
        (
            i,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 0.5) / total) for c in freqs),
        )
        for i, freqs in doc_counts
    ]


def test_log_bilinear_learns_next_token_and_stays_normalised():
    histories = np.random.default_rng(0).integers(12, size=(60_000, 2))
    targets = (histories[:, 1] + 1) % 12
    model = LogBilinear.untrained(np.ones(12), context=2, dimensions=12)
    assert model.log_probabilities(histories, targets) == pytest.approx(-math.log(12))

    trainer = Trainer(model, seed=0)
    trainer.learn(histories, targets)
    model = model.with_weights(trainer.weights)
    assert np.exp(model.log_probabilities(histories, targets)).min() > 0.9
    for network in (model, model.with_weights(model.weights * 4)):
        log_probs = network.log_probabilities(np.tile([3, 7], (12, 1)), np.arange(12))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("frequent_share", [1e-6, 0.004, 1.0])
def test_counts_are_exact_for_any_frequent_word_threshold(
    spark, monkeypatch, frequent_share
):
    monkeypatch.setattr(language_model, "_FREQUENT_SHARE", frequent_share)
    train_docs = [*odd_documents()[:12], (20, "x" * 100)]
    docs = [*odd_documents(), (20, "x" * 100), (21, generate_text(9, 200_000))]
    model = LanguageModel.train(with_colliding_columns(documents(spark, train_docs)))
    scores = model.score(with_colliding_columns(documents(spark, docs))).collect()
    actual = [(r.doc_id, r.n_tokens, r.n_known, r.unigram_score) for r in scores]
    assert_same_rows(actual, compute_unigram_scores(train_docs, docs))
    assert all(-math.inf < row.score < 0 for row in scores)


def test_untrained_model_matches_unigram_scores(spark):
    docs_df = documents(spark, odd_documents())
    config = ModelConfig(own_symbols=9, ending_classes=1, rounds=0)
    model = LanguageModel.train(docs_df.filter("doc_id < 12"), config)
    for score, unigram_score in collect_rows(
        model.score(docs_df), "score", "unigram_score"
    ):
        assert score == pytest.approx(unigram_score, rel=1e-5)


def test_score_depends_on_word_order_but_not_adjacent_documents(spark):
    text = "one two three four five six"
    model = LanguageModel.train(documents(spark, [(n, text) for n in range(20_000)]))
    docs = [
        (1, text),
        (2, "six one five two four three"),
        (3, "five"),
        (4, ""),
        (5, text),
    ]
    scores = dict(
        collect_rows(model.score(documents(spark, docs, 1)), "doc_id", "score")
    )
    assert scores[1] == pytest.approx(scores[5], abs=1e-4)
    assert scores[1] > -2 and scores[2] < -7


def test_vocabulary_and_oov_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FREQUENT_SHARE", 0.003)
    train_docs = [
        (n, f"{generate_text(n, 40, 5)} {generate_text(n, 20, 100)}")
        for n in range(500)
    ]
    model = LanguageModel.train(
        documents(spark, train_docs), ModelConfig(9, ending_classes=1)
    )
    continuations = [*(f"w{n}" for n in range(100)), "unseen", ""]
    docs_df = documents(spark, enumerate(f"w1 w2 {word}" for word in continuations))
    tokens_df = model.token_scores(docs_df)
    assert sum(
        10**row.score for row in tokens_df.filter("position = 2").collect()
    ) == pytest.approx(1)
    totals = dict(collect_rows(tokens_df.groupBy("doc_id").sum("score")))
    assert totals == pytest.approx(
        dict(collect_rows(model.score(docs_df), "doc_id", "score"))
    )


@pytest.mark.parametrize("corpus", [odd_documents, list])
def test_save_and_load_preserves_scores(spark, tmp_path, corpus):
    docs_df = documents(spark, odd_documents())
    model = LanguageModel.train(documents(spark, corpus()))
    model.save(str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(loaded.score(docs_df)), collect_rows(model.score(docs_df))
    )


def test_handles_empty_input(spark):
    model = LanguageModel.train(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    scored_df = model.score(documents(spark, [(1, "new words")]))
    assert collect_rows(scored_df, "n_tokens", "n_known", "unigram_score") == [
        (3, 0, 0.0)
    ]


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    docs = brute_force.table(sample, "documents", "doc_id", "text")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    rows = queries.language_model_scores(spark, sample).collect()
    actual = [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows]
    assert_same_rows(actual, compute_unigram_scores(train_docs, docs))
    assert {r.doc_id for r in rows if not r.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {r.train_tokens for r in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }

    held_out = [row for row in rows if row.held_out]
    assert sum(r.score - r.base_score for r in held_out) > 0.15 * sum(
        r.n_tokens for r in held_out
    )
