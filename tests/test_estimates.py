"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import pytest

from tests.support import collect_rows, run_sql, sample_dir
from txnlens.operators.sketches import find_heavy_hitters
from txnlens.queries import estimates
from txnlens.queries.common_sql import FILTER_IS_VALID, FILTER_MATCHES_LINE


@pytest.fixture(params=["large", "odd", "barren"])
def tables(request):
    if request.param == "large":
        return sample_dir("sf0.1")
    return request.getfixturevalue(request.param)


def assert_counts_are_close(result, sql, data_dir):
    actual = {key: counts for key, *counts in collect_rows(result)}
    expected = {key: counts for key, *counts in run_sql(sql, data_dir)[1]}
    assert actual.keys() == expected.keys() and result.count() == len(expected)
    for key, (line_count, *distinct_counts) in expected.items():
        assert actual[key][0] == line_count
        for estimate, exact_count in zip(actual[key][1:], distinct_counts, strict=True):
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_distinct_kpis(spark, tables):
    count_exprs = """count(*), count(DISTINCT invoice), count(DISTINCT customer_id),
                count(DISTINCT stock_code)"""
    sql = f"""
        SELECT strftime(invoice_date, '%Y-%m'), {count_exprs} FROM ledger_lines
        WHERE invoice_date IS NOT NULL GROUP BY 1
        UNION ALL SELECT 'all', {count_exprs} FROM ledger_lines"""
    assert_counts_are_close(estimates.approx_distinct_kpis(spark, tables), sql, tables)


def test_filter_counts_use_stored_summaries(spark, tables, tmp_path):
    sql = f"""
        SELECT filter_id, count(present), count(DISTINCT invoice), count(DISTINCT customer_id)
        FROM saved_filters f
        LEFT JOIN (SELECT 1 AS present,
                          * REPLACE (date_trunc('second', invoice_date) AS invoice_date)
                   FROM ledger_lines) l ON {FILTER_MATCHES_LINE}
        WHERE {FILTER_IS_VALID} GROUP BY 1"""
    result = estimates.approx_filter_counts(spark, tables, str(tmp_path))
    assert_counts_are_close(result, sql, tables)
    assert all("filter_summaries" in file for file in result.inputFiles())


def test_price_quartiles(spark, tables):
    sql = """SELECT country, list(price) FROM ledger_lines
             WHERE country IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY 1"""
    prices_by_country = dict(run_sql(sql, tables)[1])
    actual = collect_rows(estimates.approx_price_quartiles(spark, tables))
    assert sorted(row[:2] for row in actual) == sorted(
        (c, len(p)) for c, p in prices_by_country.items()
    )
    for country, n, *quartiles in actual:
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in prices_by_country[country]
            assert (
                sum(price < estimate for price in prices_by_country[country])
                <= (p + 0.002) * n + 1
            )
            assert (
                sum(price <= estimate for price in prices_by_country[country])
                >= (p - 0.002) * n - 1
            )


def assert_heavy_hitters(actual, units_by_code):
    total = sum(units_by_code.values())
    assert sorted(actual) == sorted(
        (code, n, total) for code, n in units_by_code.items() if n * 200 >= total
    )


def test_best_sellers(spark, tables):
    sql = """SELECT stock_code, sum(quantity) FROM ledger_lines
             WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY 1"""
    actual = collect_rows(estimates.approx_best_sellers(spark, tables))
    assert_heavy_hitters(actual, dict(run_sql(sql, tables)[1]))


def test_finds_heavy_hitter_when_cardinality_far_exceeds_bucket_count(spark):
    lines = spark.range(0, 60_000, numPartitions=3).selectExpr(
        "if(id % 30 = 0, 'steady', string(id)) AS stock_code",
        "if(id % 30 = 0, 1, 1 + id % 11) AS quantity",
    )
    units_by_code = Counter()
    for code, quantity in collect_rows(lines):
        units_by_code[code] += quantity
    actual = collect_rows(find_heavy_hitters(lines, buckets=500))
    assert [row[0] for row in actual] == ["steady"]
    assert_heavy_hitters(actual, units_by_code)
