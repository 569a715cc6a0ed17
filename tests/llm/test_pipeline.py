"""Tests that each pipeline stage passes its output downstream and handles edge-case input."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    replace_random_words,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, collect_rows
from txnlens.llm.queries import SCHEMAS
from txnlens.sinks.tables import write_scratch
from txnlens.sources.catalog import table_path

QUESTION = generate_text(100, 30)
PASSAGE = generate_text(101, 60)
TEXTS = {
    1: f"{generate_text(102, 200)} {PASSAGE}",
    2: "too short",
    3: generate_text(103, 300),
    4: generate_text(103, 300),
    5: replace_random_words(generate_text(103, 300), 0, 2),
    6: f"{generate_text(104, 100)}\n{PASSAGE}\n{generate_text(105, 100)}",
    7: f"{generate_text(106, 100)} {replace_random_words(QUESTION, 0, 3)}",
    8: generate_text(107, 30_000, 10**6),
}


def write_tables(spark, data_dir, texts):
    docs = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    for name, rows in {"documents": docs, "benchmark": [(1, QUESTION)]}.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(table_path(data_dir, name))
    return str(data_dir)


def test_each_stage_applies_expected_changes_with_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, {})
    test_rows = [
        (100 + doc_id, text, "en", "site", len(text)) for doc_id, text in TEXTS.items()
    ]
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in odd_documents()
    ]
    docs_df = raw_df = with_colliding_columns(
        create_df(spark, SCHEMAS["documents"], test_rows + edge_case_rows)
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected = dict(TEXTS)
    changes = [
        {2: None},
        {4: None, 5: None},
        {6: TEXTS[6].replace(f"{PASSAGE}\n", "")},
        {7: None},
    ]
    for (_, stage), stage_changes in zip(filter_stages, changes, strict=True):
        docs_df = write_scratch(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        expected = {
            doc_id: text for doc_id, text in (expected | stage_changes).items() if text
        }
        assert {row.doc_id - 100: row.text for row in rows if row.source} == expected
        assert all(row.n_chars == len(row.text) for row in rows if row.source)
        assert docs_df.dtypes == raw_df.dtypes
        assert_colliding_columns_preserved(rows)
    packed_df = pack_stage(spark, docs_df, data_dir).filter("piece = 0")
    assert sorted(collect_rows(packed_df, "doc_id"), key=str) == sorted(
        collect_rows(docs_df, "doc_id"), key=str
    )


@pytest.mark.parametrize(("texts", "kept"), [(TEXTS, {1, 3, 6, 8}), ({}, set())])
def test_pipeline_end_to_end(spark, tmp_path, texts, kept):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts)).collect()
    assert {piece.doc_id for piece in pieces} == kept
    assert all(len(p.ids) == 4 * p.length <= 4 * (2048 - p.offset) for p in pieces)
