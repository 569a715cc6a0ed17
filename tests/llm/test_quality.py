"""Tests for quality metrics, beta prior fitting and host blocking."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.llm import quality, queries

SCHEMA = "doc_id bigint, text string, source string"


def test_metrics_match_brute_force(spark):
    texts = [
        "a b c a b c",
        "a a a a",
        "x\nx\n\n \n \nx\r\nx",
        "<a href=#>$5 & 10%</a> | *",
    ]
    texts += [generate_text(n, n, 3).replace("w0 ", "\n") for n in range(60)] + [
        generate_text(0, 10**6, 300)
    ]
    docs = [*odd_documents(), *enumerate(texts)]
    assert_same_rows(
        collect_rows(quality.add_quality_metrics(documents(spark, docs)).drop("text")),
        [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in docs],
    )


def test_reports_failed_rules_by_name(spark):
    texts = {
        (): generate_text(0, 50),
        ("too_short",): generate_text(0, 49),
        ("repetitive",): f"{generate_text(0, 40)} {generate_text(0, 40)}",
        ("symbols",): generate_text(0, 60) + "#" * 7,
        ("repeated_lines",): "\nMenu\n".join(generate_text(n, 10) for n in range(8)),
        ("word_length",): generate_text(0, 60).replace("w", "w" * 12),
    }
    docs_df = create_df(spark, SCHEMA, [(1, text, None) for text in texts.values()])
    results = quality.apply_quality_rules(
        quality.add_quality_metrics(docs_df)
    ).collect()
    assert {tuple(row.failed_rules): row.text for row in results} == texts
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = quality.fit_prior(
        create_df(spark, "documents long, failures long", zip(doc_counts, failures))
    )
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_blocks_host_only_with_sufficient_evidence(spark, request, joins):
    request.getfixturevalue(joins)
    valid_text = generate_text(0, 60)
    host_counts = {f"plain{n}": (2 + n % 3, 30) for n in range(40)}
    host_counts |= {"spam": (90, 10), "new": (2, 1), None: (50, 1)}
    rows = [
        (None, text, host)
        for host, (n_failing, n_passing) in host_counts.items()
        for text in [None] * n_failing + [valid_text] * n_passing
    ]
    docs_df = with_colliding_columns(create_df(spark, SCHEMA, rows))
    expected = [row for row in rows if row[1] and row[2] != "spam"]

    results = quality.apply_quality_rules(
        quality.add_quality_metrics(docs_df)
    ).collect()
    assert_colliding_columns_preserved(results)
    assert_same_rows([row[:3] for row in results if row.kept], expected)
    assert {row.source for row in results if row.host_blocked} == {"spam"}
    filtered_df = quality.drop_low_quality(docs_df.withColumn("n_words", lit("mine")))
    assert filtered_df.columns == [*docs_df.columns, "n_words"]
    assert_same_rows(
        collect_rows(
            filtered_df.filter("n_words = 'mine'"), "doc_id", "text", "source"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(0, 60), "only")]])
def test_handles_too_few_hosts_to_fit_prior(spark, rows):
    assert (
        collect_rows(quality.drop_low_quality(create_df(spark, SCHEMA, rows))) == rows
    )


def test_query_matches_brute_force_and_keeps_clean_documents(spark, sample):
    expected = []
    for doc_id, text in brute_force.table(sample, "documents", "doc_id", "text"):
        metrics = brute_force.quality_measures(text)
        expected.append(
            (doc_id, *metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        )
    rows = queries.host_quality(spark, sample).collect()
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)

    labels = dict(brute_force.table(sample, "labels", "doc_id", "quality"))
    kept_flags = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    assert np.mean(kept_flags) > 0.99
