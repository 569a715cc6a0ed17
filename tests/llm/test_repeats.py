"""Tests that word- and byte-level deduplication match a brute-force comparison of all windows."""

import random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.llm import queries, repeats
from txnlens.llm.substrings import drop_repeated_passages, remove_repeated_passages
from txnlens.llm.suffixes import SuffixMatcher, remove_repeated_bytes, sort_suffixes
from txnlens.session import temporary_settings


def assert_passages_removed(spark, docs, width):
    rows = remove_repeated_passages(
        with_colliding_columns(documents(spark, docs)), width
    ).collect()
    assert_colliding_columns_preserved(rows)
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed)
        for row in rows
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            list(map(tuple, r.removed)),
            list(brute_force.words(r.kept_text)),
        )
        for r in rows
    ]
    assert_same_rows(actual, brute_force.repeats(docs, brute_force.words, width))


def assert_bytes_removed(spark, docs, width):
    rows = remove_repeated_bytes(
        with_colliding_columns(documents(spark, docs)), width
    ).collect()
    assert_colliding_columns_preserved(rows)
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in rows)
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), list(r.kept_bytes))
        for r in rows
    ]
    assert_same_rows(actual, brute_force.repeats(docs, brute_force.utf8, width))


def tangled():
    """Build a corpus with a two-word vocabulary, so anchors often tie and recur across contexts."""
    rng = random.Random(0)
    return [
        (rng.randrange(150), generate_text(n, rng.randrange(120), 2))
        for n in range(200)
    ]


def crowded():
    """Build a skewed corpus with a frequent passage and hundreds of duplicate texts and rows."""
    passage = f"{generate_text(0, 30)} {'la di ' * 20}"
    texts = [
        f"{generate_text(n, 15, 3)} {passage * (n % 3 == 0)} {generate_text(-n, 15)}"
        for n in range(900)
    ]
    duplicates = [(1000 + n, generate_text(5000, 40)) for n in range(300)]
    return [
        *zip(range(900, 0, -1), texts),
        *duplicates,
        *[(950, f"{passage} again")] * 300,
    ]


def long():
    """Build documents spanning multiple processing chunks, one of them a single repeated word."""
    text = generate_text(0, 90_000)
    return [
        (1, "a " * 150_000),
        (2, f"b {'a ' * 100_000}c"),
        (3, text),
        (4, f"x {text[999:]} y"),
    ]


REMOVERS = [(assert_passages_removed, 13), (assert_bytes_removed, 50)]


@pytest.mark.parametrize(("check", "width"), REMOVERS)
@pytest.mark.parametrize("corpus", [odd_documents, tangled, crowded, long, list])
def test_deduplication_matches_brute_force(spark, uncoalesced, corpus, check, width):
    check(spark, corpus(), width)


@pytest.mark.parametrize("check", [assert_passages_removed, assert_bytes_removed])
@pytest.mark.parametrize("width", [1, 9, 24])
def test_supports_custom_window_widths(spark, no_broadcasts, check, width):
    check(spark, tangled() + odd_documents(), width)


@pytest.mark.parametrize(("check", "width"), REMOVERS)
def test_handles_hot_keys_not_detected_by_any_single_task(
    spark, monkeypatch, check, width
):
    monkeypatch.setattr(repeats, "_CROWD_IN_PORTION", 10**6)
    monkeypatch.setattr(repeats, "_CROWD_SHARE_OF_BUCKET", 0.004)
    monkeypatch.setattr(repeats, "_FEW_HOLDERS", 3)
    check(spark, crowded() + tangled(), width)


def test_frequent_line_does_not_skew_buckets(spark, uncoalesced):
    class SkewCheckingMatcher(SuffixMatcher):
        def repeated_windows(self, pieces):
            assert len(pieces["doc_id"].unique()) < 1500
            return super().repeated_windows(pieces)

    docs = [
        (n, f"{generate_text(n, 9)}{' ' * 60}{generate_text(0, 12)}")
        for n in range(3000)
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        spans_df = repeats.with_repeats(
            documents(spark, docs), SkewCheckingMatcher(50), "spans"
        )
        assert sum(bool(row.spans) for row in spans_df.collect()) == 2999


def test_minimum_repeat_length_is_inclusive(spark):
    words = generate_text(0, 40).split()
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[20:33])),
    ]
    deduped_df = remove_repeated_passages(documents(spark, docs))
    assert dict(collect_rows(deduped_df, "doc_id", "n_removed")) == {1: 0, 2: 0, 3: 13}


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(0, 20)
    texts = [passage, f" One\n\ntwo {passage}\n three ", passage, None]
    rows = [(doc_id, text, 7) for doc_id, text in enumerate(texts, 1)]
    docs_df = create_df(spark, "doc_id int, text string, n_words int", rows)
    deduped_df = drop_repeated_passages(docs_df, length_column="n_words")
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduped_df), [rows[0], (2, " One\n\ntwo three ", 16), rows[3]]
    )


@example(b"\0\0", 2)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 60)
)
def test_sort_suffixes_orders_by_prefix_up_to_depth(data, depth):
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(order) == list(range(len(data)))
    assert [data[i : i + depth] for i in order] == sorted(
        data[i : i + depth] for i in order
    )


def test_sort_suffixes_across_multiple_chunks():
    data = generate_text(0, 30_000, 2).encode()
    prefixes = [
        data[i : i + 50] for i in sort_suffixes(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(data[i : i + 50] for i in range(len(data)))


def test_queries_return_hash_of_deduplicated_text(spark, sample):
    docs = brute_force.table(sample, "documents", "doc_id", "text")
    by_words = brute_force.repeats(docs, brute_force.words, 13)
    assert_same_rows(
        collect_rows(queries.substring_dedup(spark, sample)),
        [
            (i, n, n - len(k), brute_force.sha256(" ".join(k)), len(s))
            for i, n, s, k in by_words
        ],
    )
    by_bytes = brute_force.repeats(docs, brute_force.utf8, 50)
    assert_same_rows(
        collect_rows(queries.suffix_array_dedup(spark, sample)),
        [
            (i, n, n - len(k), len(s), brute_force.sha256(bytes(k)))
            for i, n, s, k in by_bytes
        ],
    )
