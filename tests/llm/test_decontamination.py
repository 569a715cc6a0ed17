"""Test that pigeonhole matching finds the same matches as a full edit distance matrix."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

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
from txnlens.llm import queries
from txnlens.llm.decontamination import find_best_match, drop_contaminated, find_leaks


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 2))
)
def test_bit_parallel_distance(pattern, text):
    last_row = brute_force.edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (
        min(last_row),
        last_row.index(min(last_row)),
    )


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(20, 10**6), (0, 10**6), (40, 400)]
)
def test_find_leaks_matches_brute_force(spark, error_percent, block_bytes):
    rng = random.Random(0)
    items = {n: generate_text(n, rng.randrange(1, 30), 4).split() for n in range(14)}
    docs = {n: generate_text(-n, rng.randrange(60), 4).split() for n in range(100)}
    for n in range(0, 100, 2):
        mutated = list(items[n % 14])
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randrange(2)] = ["new"] * rng.randrange(2)
        docs[n][n // 2 : n // 2] = mutated

    def as_rows(texts):
        return [(n, " ".join(words)) for n, words in texts.items()]

    tables = documents(spark, as_rows(docs)), benchmark(spark, as_rows(items))
    leaks = find_leaks(*tables, error_percent, block_bytes).collect()
    distances = [
        (doc_id, item_id, len(item), min(brute_force.edit_distances(item, words)))
        for doc_id, words in docs.items()
        for item_id, item in items.items()
    ]
    expected = [row for row in distances if 100 * row[3] <= error_percent * row[2]]
    assert_same_rows([row[:4] for row in leaks], expected)
    for row in leaks:
        span = docs[row.doc_id][row.start_word : row.stop_word]
        assert (
            brute_force.edit_distances(items[row.item_id], span, False)[-1]
            == row.distance
        )


def test_finds_leaks_regardless_of_case_punctuation_and_script(spark):
    # The questions are synthetic test data.
    items = [
        (1, "Wie groß ist die Straße, über die Zoë täglich geht?"),
        (2, "今天的天气比昨天的天气好吗"),
    ]
    docs = [
        (1, "Frage: WIE GROSS IST DIE STRASSE -- ÜBER\nDIE ZOE\u0308 TÄGLICH GEHT!"),
        (2, "请问今天的天气比前天的天气好吗？"),
        (3, "Wie groß ist das Haus, in dem niemand wohnt?"),
    ]
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id", "distance"), [(1, 1, 0), (2, 2, 1)]
    )


def test_drops_edge_case_rows_based_on_their_own_text(spark):
    item = generate_text(4, 90)
    long_doc = (99, f"{generate_text(7, 900_000)} {replace_random_words(item, 0, 18)}")
    items = benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]
    )
    docs = with_colliding_columns(documents(spark, [*odd_documents(), long_doc]))
    rows = drop_contaminated(docs, items).collect()
    assert_colliding_columns_preserved(rows)
    expected = [
        (doc_id, text) for doc_id, text in odd_documents() if item not in (text or "")
    ]
    assert_same_rows([row[:2] for row in rows], expected)


def test_handles_shared_item_prefix_and_highly_repetitive_text(spark):
    prefix = generate_text(0, 8)
    items = [
        *((n, f"{prefix} {generate_text(n, 30)}") for n in range(1, 3000)),
        (0, "ha " * 30),
    ]
    docs = [
        (n, f"{generate_text(-n, 20, 99)} {prefix} {generate_text(-n, 30, 99)}")
        for n in range(2, 200)
    ]
    docs += [(0, "ha " * 100_000), (1, replace_random_words(items[6][1], 0, 7))]
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        collect_rows(leaks, "doc_id", "item_id", "distance"), [(0, 0, 0), (1, 7, 7)]
    )


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c")])).isEmpty()
    clean_df = drop_contaminated(
        documents(spark, odd_documents()), benchmark(spark, [])
    )
    assert_same_rows(collect_rows(clean_df), odd_documents())


def test_benchmark_leaks_query_finds_all_verbatim_items(spark, sample):
    docs = brute_force.table(sample, "documents", "doc_id", "text")
    items = brute_force.table(sample, "benchmark", "item_id", "text")
    verbatim = {(d, i, 0) for d, text in docs for i, item in items if item in text}
    leaks = set(
        collect_rows(
            queries.benchmark_leaks(spark, sample), "doc_id", "item_id", "distance"
        )
    )
    assert verbatim and verbatim <= leaks and len(leaks) < 1.2 * len(verbatim)
