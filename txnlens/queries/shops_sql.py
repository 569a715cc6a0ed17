"""DuckDB SQL equivalents of the queries in ``queries.shops``."""

from txnlens.queries.common_sql import (
    TREND_FACTS,
    aggregate_monthly_sales,
    chart_points,
    coerce_to_number,
    convert_dates,
    sum_money,
    segment_customers,
    normalize_whitespace,
    top_ten_products,
)

_UNCANCELLED = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
FROM (SELECT row_id, shop_id, {normalize_whitespace("COLUMNS(* EXCLUDE (row_id, shop_id))")} FROM shop_orders)
WHERE (order_status IN ('cancelled', '已取消')) IS NOT TRUE GROUP BY ALL"""

SHOP_CLEAN_STANDARDIZE = f"""
SELECT row_id, shop_id, member_no AS customer_id, order_no AS invoice_no,
       order_time AS invoice_date, {coerce_to_number("qty")} AS quantity, {coerce_to_number("price")} AS unit_price,
       product_name AS description, region AS country, {coerce_to_number("amount")} AS total_price
FROM ({convert_dates(_UNCANCELLED, "order_time", by="source.shop_id")})
WHERE member_no IS NOT NULL AND order_no IS NOT NULL AND order_time IS NOT NULL
  AND total_price IS NOT NULL"""

_LINES = (
    f"SELECT shop_id AS g, description AS stock_code, * FROM ({SHOP_CLEAN_STANDARDIZE})"
)

SHOP_CUSTOMER_SEGMENTS = f"""
SELECT g AS shop_id, customer_id, recency, frequency, monetary, segment, label
FROM ({segment_customers(_LINES)})"""

SHOP_SALES_OVERVIEW = f"""
WITH clean AS MATERIALIZED ({_LINES}),
trends AS (SELECT g, {TREND_FACTS} FROM ({aggregate_monthly_sales("FROM clean")}) GROUP BY g)
SELECT shop_id, {sum_money("total_price")}::DOUBLE AS total_sales,
       count(DISTINCT invoice_no) AS order_count, month_count, peak_month, low_month, trend,
       count(DISTINCT strftime(invoice_date, '%a %H'))::INT AS active_slots,
       active_slots = 1 AS lacks_hours
FROM clean JOIN trends USING (g) GROUP BY shop_id, month_count, peak_month, low_month, trend"""

SHOP_TOP_PRODUCTS = f"""
SELECT g AS shop_id, ranking, rank_no, stock_code AS description, figure FROM ({top_ten_products(_LINES)})"""

SHOP_PRODUCT_KPIS = f"""
WITH clean AS MATERIALIZED ({_LINES}),
best AS (FROM ({top_ten_products("FROM clean")}) WHERE ranking = 'revenue' AND rank_no = 1)
SELECT shop_id, count(DISTINCT description) AS product_count,
       {sum_money("quantity")}::DOUBLE AS total_quantity,
       coalesce(median(unit_price) FILTER (unit_price > 0), 0) AS median_price,
       any_value(label) AS best_product, coalesce(any_value(figure), 0) AS best_revenue
FROM clean LEFT JOIN best USING (g) GROUP BY shop_id"""

SHOP_FULL_REPORT = f"""
SELECT * RENAME (g AS shop_id) FROM ({chart_points(_LINES, "SELECT DISTINCT g FROM charted")})"""
