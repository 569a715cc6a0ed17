"""Test that streaming results match batch results across out-of-order input and restarts."""

import json
import random
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from txnlens.queries import streams, streams_sql
from txnlens.sources import filesystem
from txnlens.sources.catalog import SCHEMAS, load_table, table_path
from txnlens.sources.settings import load_aliases
from txnlens.streaming.analytics import BestSellers
from txnlens.streaming.job import read_parquet_stream
from txnlens.streaming.uploads import UploadIngest


class Delivery:
    """Feed a table's rows to a streaming job in random order, split across three files."""

    def __init__(self, spark, data_dir: str, table: str, base_dir: Path, job):
        rows = pq.read_table(table_path(data_dir, table))
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        self.parts = [rows.take(shuffled_indices[n::3]) for n in range(3)]
        self.inbox = base_dir / "inbox"
        self.root = str(base_dir / "job")
        self.job = job
        self.inbox.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.inbox), SCHEMAS[table], files_per_batch=1
        )

    def run(self, *part_indices: int):
        for n in part_indices:
            pq.write_table(self.parts[n], self.inbox / f"{n}.parquet")
        return self.job(self.stream, self.root, state_partitions=2)


def run_with_crash_recovery(source: Delivery, monkeypatch, published: bool):
    """Fail the second micro-batch just before or after it publishes its result, then restart."""
    original_create_text = filesystem.create_text

    def create_text_with_crash(spark, marker_path: str, manifest: str):
        should_crash = (
            "/result/_published/" in marker_path
            and json.loads(manifest)["batch_id"] == 1
        )
        if published or not should_crash:
            original_create_text(spark, marker_path, manifest)
        if should_crash:
            raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(filesystem, "create_text", create_text_with_crash)
        source.run(0, 1)
    return source.run(2)


@pytest.mark.parametrize(
    ("job", "table", "published"),
    [
        (streams.monthly_sales, "ledger_lines", True),
        (streams.weekday_hour_orders, "ledger_lines", False),
        (streams.customer_segments, "ledger_lines", False),
        (streams.best_sellers, "market_orders", True),
        (streams.standing_sales, "invoice_lines", False),
        (streams.standing_sales, "invoice_lines", True),
    ],
)
def test_crash_recovery_is_exactly_once(
    spark, odd, tmp_path, monkeypatch, job, table, published
):
    result = run_with_crash_recovery(
        Delivery(spark, odd, table, tmp_path, job), monkeypatch, published
    )
    assert_matches_sql(result, getattr(streams_sql, job.__name__.upper()), odd)


def test_clean_orders_are_appended_once_across_a_restart(spark, odd, tmp_path, log):
    source = Delivery(spark, odd, "market_orders", tmp_path, streams.clean_orders)
    rows_written = source.run(0).count()
    assert (
        f"batch 0: {len(source.parts[0])} rows read, {rows_written} rows written"
        in log.text
    )
    assert_matches_sql(source.run(1, 2), streams_sql.CLEAN_ORDERS, odd)


def test_ingest_keeps_latest_accepted_upload(spark, data_dir, tmp_path, monkeypatch):
    job = partial(
        streams.ingested_files,
        choices=load_table(spark, data_dir, "mapping_choices"),
        aliases=load_aliases(load_table(spark, data_dir, "field_aliases")),
    )
    source = Delivery(spark, data_dir, "upload_files", tmp_path, job)
    result = run_with_crash_recovery(source, monkeypatch, published=False)
    assert_same_rows(
        collect_rows(result), brute_force.summarize_latest_uploads(data_dir)
    )
    rejection_reasons = [
        (f.file_id, f.problem if f.status == "ok" else f.status)
        for f in brute_force.uploads(data_dir)
    ]
    rejected_df = UploadIngest(spark, source.root).refused()
    assert_same_rows(
        collect_rows(rejected_df, "file_id", "problem"),
        [row for row in rejection_reasons if row[1]],
    )


def test_best_sellers_reranks_all_totals_only_when_returns_lower_top_products(
    spark, tmp_path
):
    job = BestSellers(spark, str(tmp_path))
    job.totals.read = read_spy = MagicMock(wraps=job.totals.read)

    def commit_and_get_top_products(batch_id, totals):
        rows = [(product, units, float(units)) for product, units in totals.items()]
        job.commit(
            create_df(spark, "product int, quantity long, revenue double", rows),
            batch_id,
        )
        return [
            row.product for row in job.result().orderBy("ranking", "rank_no").take(10)
        ]

    assert commit_and_get_top_products(0, {n: 100 - n for n in range(30)}) == list(
        range(10)
    )
    assert (
        commit_and_get_top_products(1, {20: 200, 25: 0}) == [20, *range(9)]
        and not read_spy.called
    )
    assert (
        commit_and_get_top_products(2, {20: 1, 0: 2}) == list(range(1, 11))
        and read_spy.call_count == 1
    )
