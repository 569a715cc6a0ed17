"""Test how much jobs scan and shuffle their input when broadcast joins are disabled."""

from datetime import date

import pytest

from tests.event_log import recorded
from tests.support import create_df, get_executed_plan
from txnlens.jobs.replay import audit_sessions
from txnlens.jobs.report import publish_filtered_reports
from txnlens.operators.filters import (
    LineFilter,
    count_rows_per_filter,
    create_filter_table,
)
from txnlens.queries import cleaning, market, retail, uploads
from txnlens.sinks.csv import export_csv
from txnlens.sources.catalog import SCHEMAS, load_ledger, load_table, table_export
from txnlens.sources.exports import load_export
from txnlens.sources.uploads import read_blocks

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.mark.parametrize(
    ("query", "table", "reads", "shuffles"),
    [
        # Three scans: the date column, the cancellation keys, then the full rows.
        (retail.retail_clean_export, "invoice_lines", 3, 1.1),
        (market.market_clean_export, "market_orders", 2, 1),
        # Three scans: the cancellation keys, candidate matches, and the remaining rows.
        (cleaning.drop_cancellation_pairs, "ledger_lines", 3, 0.1),
        (cleaning.value_candidates, "shop_orders", 1, 2),
        (retail.chart_insights, "ledger_lines", 1, 1),
        (retail.filtered_full_report, "ledger_lines", 1, None),
    ],
)
def test_rows_read_and_shuffled_per_input_row(
    spark, sample, tmp_path, query, table, reads, shuffles
):
    row_count = load_table(spark, sample, table).count()
    with recorded(spark, tmp_path) as metrics:
        query(spark, sample).collect()
    assert row_count <= metrics.rows_from(metrics.scans(table)) <= reads * row_count
    assert shuffles is None or metrics.shuffled_rows <= shuffles * row_count


@pytest.mark.parametrize(
    "query",
    ["upload_ingest", "mapping_profile", "mapping_confirm", "upload_full_report"],
)
def test_each_upload_is_parsed_once(spark, sample, tmp_path, query):
    files = load_table(spark, sample, "upload_files")
    with recorded(spark, tmp_path) as metrics:
        getattr(uploads, query)(spark, sample).collect()
    assert (
        files.count()
        <= metrics.rows_from(metrics.nodes("MapInArrow"))
        <= read_blocks(files).count()
    )


def test_session_branches_reuse_common_steps(spark, sample, tmp_path):
    undone_steps = [("drop_missing", [name]) for name in ("remark", "region", "qty")]
    actions = [
        ("drop_duplicates", []),
        *(a for step in undone_steps for a in (step, ("undo", []))),
    ]
    rows = [(1, step_no, *action, None, None) for step_no, action in enumerate(actions)]
    export = table_export(spark, sample, "shop_orders")
    with recorded(spark, tmp_path) as metrics:
        audit_sessions(
            export,
            create_df(spark, SCHEMAS["recipe_steps"], rows),
            f"{tmp_path}/history",
        )
    assert len(metrics.scans("shop_orders")) == 1


def test_staged_export_is_parsed_once(spark, sample, tmp_path):
    export_csv(load_table(spark, sample, "invoice_lines"), f"{tmp_path}/lines")
    with recorded(spark, tmp_path) as metrics:
        export = load_export(
            spark, f"{tmp_path}/lines", SCHEMAS["invoice_lines"]
        ).staged()
        assert export.profile()["rows"] == len(export.rows.collect())
    assert metrics.rows_from(metrics.nodes("Scan csv")) == export.row_count


def test_selective_filter_is_pushed_down_to_scan(spark, sample, tmp_path):
    filters = create_filter_table(
        spark, {1: LineFilter(date(2023, 1, 1), date(2023, 2, 1), "Albrenia")}
    )
    with recorded(spark, tmp_path) as metrics:
        publish_filtered_reports(
            load_ledger(spark, sample), filters, f"{tmp_path}/reports"
        )
    (scan,) = metrics.scans("ledger_lines")
    for predicate in (
        "GreaterThanOrEqual(invoice_date",
        "LessThanOrEqual(country,Albrenia",
    ):
        assert predicate in scan["metadata"]["PushedFilters"]


def test_plan_size_is_independent_of_filter_count(spark, sample):
    month = "add_months(DATE '2022-01-01', int(id % 40))"
    columns = (
        f"{month} AS from_month",
        f"{month} AS to_month",
        "string(NULL) AS country",
    )
    filter_tables = (
        spark.range(n).selectExpr("id AS filter_id", *columns) for n in (2, 200_000)
    )
    small_df, large_df = (
        count_rows_per_filter(load_ledger(spark, sample), filters)
        for filters in filter_tables
    )
    assert len(get_executed_plan(small_df).splitlines()) == len(
        get_executed_plan(large_df).splitlines()
    )
    assert large_df.count() == 200_000
