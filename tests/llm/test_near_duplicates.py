"""Tests that the Chosen Path similarity join finds the same groups as all-pairs comparison."""

import random
from unittest.mock import MagicMock

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.llm import near_duplicates, queries
from txnlens.llm.components import connected_components
from txnlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def assert_groups(spark, docs, similarity=SimilarityConfig()):
    groups_df = near_duplicate_groups(
        with_colliding_columns(documents(spark, docs)), similarity
    )
    threshold_percent = round(100 * similarity.threshold)
    expected = brute_force.near_duplicate_groups(
        docs, similarity.shingle_words, threshold_percent
    )
    assert_same_rows(collect_rows(groups_df), expected)


@pytest.mark.parametrize("corpus", [odd_documents, list])
def test_handles_edge_case_rows_and_empty_input(spark, corpus):
    assert_groups(spark, corpus())


def test_matches_pairs_at_threshold_but_not_below(spark):
    docs = []
    for n in range(1000):
        words = generate_text(n, 104, 10**9).split()
        docs += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[: 84 - n % 2]))]
    duplicates_df = near_duplicate_groups(documents(spark, docs)).filter("NOT kept")
    assert sorted(collect_rows(duplicates_df, "doc_id")) == [
        (4 * n + 1,) for n in range(500)
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 0.5), SimilarityConfig(3, 1.0)],
)
def test_groups_overlapping_documents_transitively(spark, similarity):
    words = generate_text(0, 600).split()
    ids = random.Random(0).sample(range(100), 100)
    docs = [
        (doc_id, " ".join(words[5 * n : 5 * n + 100])) for n, doc_id in enumerate(ids)
    ]
    assert_groups(spark, docs, similarity)


@pytest.mark.parametrize("small_pools", [near_duplicates._SMALL_POOLS, (1, 1)])
def test_large_groups_with_similarities_above_and_below_threshold(
    spark, no_broadcasts, monkeypatch, small_pools
):
    monkeypatch.setattr(near_duplicates, "_CHUNK", 16)
    monkeypatch.setattr(near_duplicates, "_SMALL_POOLS", small_pools)
    base_text = generate_text(0, 150)
    template = generate_text(1, 120)
    variants = [replace_random_words(base_text, n, 1 + n % 5) for n in range(300)]
    # Each outlier is similar to only one member of the group.
    outliers = [
        replace_random_words(text, -n, 3) for n, text in enumerate(variants[:60])
    ]
    templated = [f"{template} {generate_text(n + 2, 15)}" for n in range(150)]
    texts = [
        *variants,
        *outliers,
        *templated,
        *(replace_random_words(text, 0, 2) for text in templated[:30]),
    ]
    random.Random(0).shuffle(texts)
    assert_groups(spark, list(enumerate(texts)))


def test_additional_trees_split_unresolved_boilerplate_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CHUNK", 16)
    monkeypatch.setattr(near_duplicates, "_SMALL_POOLS", (1, 1))
    branch_spy = MagicMock(wraps=near_duplicates._branch)
    monkeypatch.setattr(near_duplicates, "_branch", branch_spy)
    texts = [f"{generate_text(0, 100)} {generate_text(n, 100)}" for n in range(1, 3001)]
    docs = list(
        enumerate([*texts, *(replace_random_words(text, 0, 4) for text in texts[:300])])
    )
    duplicates_df = near_duplicate_groups(documents(spark, docs)).filter("NOT kept")
    expected = [(3000 + n, n) for n in range(300)]
    assert_same_rows(collect_rows(duplicates_df, "doc_id", "component_id"), expected)
    assert branch_spy.call_count > 9


def test_handles_skewed_groups_and_long_documents(spark):
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 700_000)
    docs = [
        (
            n,
            (
                generate_text(n + 2, 40)
                if n % 3
                else replace_random_words(base_text, n, 1)
            ),
        )
        for n in range(4500)
    ]
    docs += [(5000, long_text), (5001, replace_random_words(long_text, 0, 100))]
    duplicates_df = near_duplicate_groups(documents(spark, docs)).filter("NOT kept")
    expected = [*((n, 0) for n in range(3, 4500, 3)), (5001, 5000)]
    assert_same_rows(collect_rows(duplicates_df, "doc_id", "component_id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = odd_documents()
    groups = brute_force.near_duplicate_groups(docs, 5)
    rows = drop_near_duplicates(
        with_colliding_columns(documents(spark, docs))
    ).collect()
    assert_colliding_columns_preserved(rows)
    assert_same_rows(
        [row[:2] for row in rows], {d for d, g in zip(docs, groups) if g[-1]}
    )


def test_query_matches_brute_force(spark, sample):
    docs = brute_force.table(sample, "documents", "doc_id", "text")
    expected = brute_force.near_duplicate_groups(docs, 4)
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample)), expected)


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(recall=0.9).trees()
        < SimilarityConfig().trees()
        < SimilarityConfig().trees(generation=1)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_connected_components_on_path_star_and_random_graphs(spark, no_broadcasts):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 900)),
        (950, 950),
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", [*edges, *edges[:9], (None, 1)])
    )
    expected = brute_force.smallest_reachable(edges).items()
    assert_same_rows(
        collect_rows(components_df),
        [(node, root) for node, root in expected if node != root],
    )


def test_connected_components_converges_on_long_path(spark):
    components_df = connected_components(spark.range(70_000).selectExpr("id", "id + 1"))
    assert collect_rows(components_df.groupBy("component").count()) == [(0, 70_000)]
