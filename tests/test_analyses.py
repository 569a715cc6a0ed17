"""Tests for customer, sales, product and price analyses on data small enough to verify by hand."""

import random
from datetime import datetime

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_rows, run_sql
from txnlens.errors import NotReadyError
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators import facts, prices, products, rfm, sales
from txnlens.queries import products_sql, retail, sales_sql
from txnlens.sources.catalog import load_ledger

LINES_SCHEMA = (
    "customer_id int, invoice_no string, invoice_date timestamp_ntz, total_price double"
)


def test_recency_is_elapsed_days_from_latest_purchase_including_guests(spark):
    rows = [
        (1, "a", datetime(2024, 1, 1, 23), 5.0),
        (2, "b", datetime(2024, 1, 2, 1), -5.0),
        (3, None, None, None),
        (None, "c", datetime(2024, 1, 3), 1.0),
    ]
    customers = rfm.segment_customers(create_df(spark, LINES_SCHEMA, rows))
    customers = customers.withColumn("size", rfm.bubble_size())
    assert sorted(
        collect_rows(customers, "customer_id", *rfm.RFM_METRICS, "segment", "label")
    ) == [
        (1, 2, 1, 5.0, "011", "重要保持客户"),
        (2, 1, 1, -5.0, "110", "一般价值客户"),
        (3, None, 0, 0.0, "000", "一般挽留客户"),
    ]
    assert (2, 8.0) in collect_rows(customers, "customer_id", "size")


def test_identical_customers_do_not_score_above_mean(spark):
    rows = [(n, "a", datetime(2024, 1, 1), 0.7) for n in range(30)]
    assert set(
        collect_rows(
            rfm.segment_customers(create_df(spark, LINES_SCHEMA, rows)), "segment"
        )
    ) == {("000",)}


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-0.001, -0.004], -0.01),
        ([-0.001], 0.0),
        ([None], 0.0),
        ([4e13, *[0.01] * 1000], 4e13 + 10),
    ],
)
def test_sums_money_with_decimal_precision(spark, amounts, total):
    df = create_df(spark, "amount double", zip(amounts))
    assert repr(df.agg(from_cents(sum_cents("amount"))).first()[0]) == repr(total)


def test_monthly_sales_include_partial_last_month(spark):
    rows = [(datetime(2026, month, 1), month * 10) for month in (1, 2, 3)]
    monthly = sales.monthly_sales(
        create_df(spark, "invoice_date timestamp_ntz, total_price long", rows)
    )
    assert sorted(collect_rows(monthly, "sales_month", "total_sales")) == [
        ("2026-01", 10),
        ("2026-02", 20),
        ("2026-03", 30),
    ]


def collect_rankings(lines):
    rankings = products.labelled_best_sellers(lines)
    return collect_rows(rankings.orderBy("ranking", "rank_no"), "label", "figure")


@pytest.mark.parametrize("key", ["stock_code", "description"])
def test_groups_products_by_stock_code_or_description(spark, key):
    rows = [("a", 2, 20.0), ("b", 5, 25.0), ("a", 4, 40.0)]
    lines = create_df(spark, f"{key} string, quantity long, total_price double", rows)
    assert collect_rankings(lines) == [("a", 6), ("b", 5), ("a", 60), ("b", 25)]
    with pytest.raises(NotReadyError, match="StockCode or Description"):
        products.product_totals(lines.drop(key))


def test_labels_stock_codes_with_most_frequent_description(spark):
    rows = [
        (1, "商品甲", 1, 10.0),
        (1, " 商品甲", 1, 10.0),
        (1, "a", 1, 10.0),
        (2, " ", 1, 40.0),
    ]
    lines = create_df(
        spark,
        "stock_code int, description string, quantity long, total_price double",
        rows,
    )
    assert collect_rankings(lines) == [
        ("商品甲", 3),
        ("2", 1),
        ("2", 40),
        ("商品甲", 30),
    ]


@pytest.mark.parametrize("size", [1, 2, 3001])
def test_quartiles_are_exact_over_many_ranges(spark, uncoalesced, size):
    rng = random.Random(size)
    values = [
        rng.choice([2.5, rng.lognormvariate(1, 2), rng.random()]) for _ in range(size)
    ]
    actual = prices.price_quartiles(
        create_df(spark, "unit_price double", zip([*values, 0.0, None]))
    )
    assert tuple(actual.first()) == pytest.approx(
        (size, *np.quantile(values, [0.25, 0.5, 0.75]))
    )


def test_histogram_bins_include_lower_edge(spark):
    def collect_histogram(values):
        return sorted(
            collect_rows(
                prices.price_histogram(
                    create_df(spark, "unit_price double", zip(values))
                )
            )
        )

    edges = [lower for _, lower, _, _ in collect_histogram([0.07, 913.0])]
    assert [count for *_, count in collect_histogram([*edges, 913.0])] == [1] * 48 + [2]
    assert collect_histogram([3.0, 3.0]) == [(1, 3.0, 3.0, 2)]
    _, lower_edges, _, counts = zip(*collect_histogram([1e-200, 1.0, 1e200]))
    assert np.log10(lower_edges) == pytest.approx(np.linspace(-200, 200, 50)[:-1])
    assert np.flatnonzero(counts).tolist() == [0, 24, 48]


def test_chart_captions_report_expected_metrics(spark):
    rows = [
        (1, "a", datetime(2024, 1, 1, 9), 1200.0, 3, 400.0, "Lamp"),
        (1, "b", datetime(2024, 2, 5, 9), 10.0, 5, 2.0, "Mug"),
    ]
    lines = create_df(
        spark,
        f"{LINES_SCHEMA}, quantity int, unit_price double, description string",
        rows,
    )
    assert dict(collect_rows(facts.chart_insights(lines))) == {
        "monthly_trend": "Over 2 months from 2024-01 to 2024-02, sales were highest in 2024-01 "
        "(1,200) and lowest in 2024-02 (10). From the first month to the last they are down.",
        "weekday_hour_heatmap": "Orders peak on Monday at 9:00 (2 orders); 1 of the week's 168 "
        "hours saw orders. The data seem to carry no time of day.",
        "month_heatmap": "From 2024 to 2024, orders were highest in Jan (1) and lowest in Mar (0).",
        "top_quantity": "Mug leads by quantity with 5; the 2 listed products total 8.",
        "top_revenue": "Lamp leads by revenue with 1,200; the 2 listed products total 1,210.",
        "price_distribution": "The median unit price is 201.00; half of all lines lie between "
        "101.50 and 300.50.",
    }
    assert facts.chart_insights(lines.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "analysis",
    [
        rfm.rfm_kpis,
        facts.fact_sheet,
        facts.chart_insights,
        lambda lines, by: rfm.segment_summary(rfm.segment_customers(lines, by), by),
        lambda lines, by: rfm.segment_facts(rfm.segment_customers(lines, by), by),
    ],
    ids=["kpis", "fact_sheet", "captions", "segment_summary", "segment_facts"],
)
def test_null_key_group_matches_standalone_analysis(spark, odd, analysis):
    lines = load_ledger(spark, odd)
    null_group_df = (
        analysis(lines, ["country"]).filter("country IS NULL").drop("country")
    )
    expected = collect_rows(analysis(lines.filter("country IS NULL"), []))
    assert expected
    assert_same_rows(collect_rows(null_group_df), expected)


def test_ledger_captions_match_reference_sql(spark, data_dir):
    def query_scalar(sql, column):
        columns, rows = run_sql(sql, data_dir)
        return rows[0][columns.index(column)]

    captions = dict(collect_rows(retail.chart_insights(spark, data_dir)))
    peak_month = query_scalar(sales_sql.MONTHLY_TREND_FACTS, "peak_month")
    peak_hour = query_scalar(sales_sql.TIME_SLOT_FACTS, "peak_hour")
    assert f"highest in {peak_month}" in captions["monthly_trend"]
    assert f"at {peak_hour}:00" in captions["weekday_hour_heatmap"]
    assert (
        f"({query_scalar(sales_sql.SEASON_FACTS, 'high_orders')})"
        in captions["month_heatmap"]
    )
    assert captions["top_revenue"].startswith(
        query_scalar(products_sql.PRODUCT_KPIS, "best_product")
    )
