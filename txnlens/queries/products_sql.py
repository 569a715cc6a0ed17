"""DuckDB reference SQL for ``queries.products``."""

from txnlens.queries.common_sql import (
    LEDGER,
    LEDGER_RENAMED,
    price_bins,
    standard,
    top_ten_products,
)

TOP_PRODUCTS_BY_QUANTITY = f"""
SELECT rank_no, stock_code, label, figure::BIGINT AS total_quantity
FROM ({top_ten_products(LEDGER)}) WHERE ranking = 'quantity'"""

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT rank_no, stock_code, label, figure AS revenue
FROM ({top_ten_products(LEDGER)}) WHERE ranking = 'revenue'"""

_BY_COUNTRY_AND_MONTH = standard(
    f"FROM ({LEDGER_RENAMED}) WHERE country IS NOT NULL AND invoice_date IS NOT NULL",
    g="[country, strftime(invoice_date, '%Y-%m')]",
)

COUNTRY_MONTH_TOP_PRODUCTS = f"""
SELECT g[1] AS country, g[2] AS sales_month, rank_no, stock_code, label, figure AS revenue
FROM ({top_ten_products(_BY_COUNTRY_AND_MONTH)}) WHERE ranking = 'revenue'"""

TOP_LIST_FACTS = f"""
SELECT ranking, arg_min(label, rank_no) AS champion, arg_min(figure, rank_no) AS champion_figure,
       count(*)::INT AS list_length, round(sum(figure), 2) AS list_total
FROM ({top_ten_products(LEDGER)}) GROUP BY ranking"""

PRICE_QUARTILES = f"""
SELECT count(*) AS line_count, quantile_cont(unit_price, 0.25) AS q1_price,
       quantile_cont(unit_price, 0.5) AS median_price, quantile_cont(unit_price, 0.75) AS q3_price
FROM ({LEDGER}) WHERE unit_price > 0"""

PRODUCT_KPIS = f"""
WITH best AS (FROM ({TOP_PRODUCTS_BY_REVENUE}) WHERE rank_no = 1)
SELECT count(DISTINCT stock_code) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce((SELECT median_price FROM ({PRICE_QUARTILES})), 0) AS median_price,
       (SELECT label FROM best) AS best_product,
       coalesce((SELECT revenue FROM best), 0) AS best_revenue
FROM ledger_lines"""

PRICE_HISTOGRAM = f"SELECT * EXCLUDE (g) FROM ({price_bins(LEDGER)})"
