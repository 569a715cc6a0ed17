"""Tests that packing keeps all tokens within capacity and that reduction preserves optimality."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.llm import packing, queries
from txnlens.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance


def histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def get_packed_lengths(plan):
    return sorted(length for pattern in plan.elements() for length in pattern)


def tokenize_documents(docs, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(packed_rows, capacity):
    """Return the sequence count, asserting consecutive IDs, contiguous offsets and no overflow."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return len(lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 24), max_size=8))
def test_dominance_reduction_preserves_optimality(lengths):
    fixed_bins, remaining_counts = reduce_by_dominance(histogram(lengths, 24), 24)
    remaining = np.repeat(np.arange(25), remaining_counts).tolist()
    assert sorted(get_packed_lengths(fixed_bins) + remaining) == sorted(lengths)
    assert all(sum(pattern) <= 24 for pattern in fixed_bins)
    assert fixed_bins.total() + brute_force.min_bin_count(
        remaining, 24
    ) == brute_force.min_bin_count(lengths, 24)


def test_dominance_reduction_fixes_single_items_pairs_and_triples():
    lengths = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    fixed_bins, _ = reduce_by_dominance(histogram(lengths, 100), 100)
    assert fixed_bins >= Counter([(99,), (94, 6)])
    fixed_bins, _ = reduce_by_dominance(histogram([50, 26, 22, 20], 100), 100)
    assert fixed_bins == {(50, 26, 22): 1, (20,): 1}


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=20
        )
        residuals = sorted(
            (
                Counter(residuals) - Counter([residual]) + Counter([residual - length])
            ).elements()
        )
    plan = best_fit_decreasing(histogram(lengths, 20), 20)
    assert get_packed_lengths(plan) == sorted(lengths)
    assert sorted(20 - sum(pattern) for pattern in plan.elements()) == residuals


def test_plan_stays_compact_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(10**9, size=2049) * (np.arange(2049) > 0)
    plan = plan_bins(counts, 2048)
    assert len(plan) < 4 * 2048
    assert sum(
        sum(pattern) * n_bins for pattern, n_bins in plan.items()
    ) == counts @ np.arange(2049)


@pytest.mark.parametrize("by_word", [True, False])
def test_packed_sequences_match_tokenizer_output(spark, by_word):
    tokenizer_name = queries.TOKENIZER if by_word else "byte_bpe_50k.json"
    edge_case_text = (
        "it's İ ΟΔΟΣ e\u0301 \u0301x a<|endoftext|>b \x1c\x85\u3000 1,234 ~ a~b"
    )
    docs = [
        *odd_documents(),
        *enumerate(
            [edge_case_text, generate_text(0, 50_000), "a " * 63, "a " * 64], 20
        ),
    ]
    docs_df = with_colliding_columns(documents(spark, docs))
    path = packing.tokenizer_path(tokenizer_name)
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs_df, path, 64, by_word=by_word), 64
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], tokenize_documents(docs, tokenizer_name, 64)
    )

    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_sequences(rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packs_skewed_lengths_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    lengths = [(7 if n % 3 == 0 else rng.randint(1, 60),) for n in range(6000)]
    pieces_df = with_colliding_columns(
        create_df(spark, "length int", lengths).repartition(11)
    )
    rows = packing.pack_pieces(pieces_df, 100).collect()
    assert_colliding_columns_preserved(rows)
    assert_same_rows([row[:1] for row in rows], lengths)
    assert count_sequences(rows, 100) <= 1.005 * sum(row.length for row in rows) / 100


def test_accepts_empty_input_and_rejects_invalid_input(spark):
    assert packing.pack_pieces(queries.token_pieces(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_df(spark, "length int", [(0,), (None,), (11,), (10,)]), 10
        )
    with pytest.raises(ValueError, match="white space"):
        path = packing.tokenizer_path("byte_bpe_50k.json")
        packing.tokenize_into_pieces(documents(spark, []), path, by_word=True)


def test_query_matches_tokenizer_and_packs_near_optimally(spark, sample):
    docs = brute_force.table(sample, "documents", "doc_id", "text")
    pieces = tokenize_documents(docs, queries.TOKENIZER, 2048)
    expected = [(*piece, zlib.crc32(token_ids)) for *piece, token_ids in pieces]
    rows = queries.sequence_packing(spark, sample).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_sequences(rows, 2048) <= sum(row.length for row in rows) // 2048 + 2
