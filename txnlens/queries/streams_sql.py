"""DuckDB SQL equivalents of the ``queries.streams`` tables after a full export is processed."""

from txnlens.queries.common_sql import (
    INVOICE_ROWS,
    LEDGER,
    aggregate_monthly_sales,
    convert_dates,
    segment_customers,
    exclude_cancellation_pairs,
    top_ten_products,
    week_grid,
)
from txnlens.queries.market_sql import PAID_ORDERS

CLEAN_ORDERS = f"""
SELECT user_id AS customer_id, order_id AS invoice_no, order_time AS invoice_date,
       sku_id AS stock_code, quantity, final_unit_price AS unit_price,
       quantity * final_unit_price AS total_price
FROM ({convert_dates(PAID_ORDERS, "order_time", day_first="false")})"""

_UNNAMED_LINES = f"SELECT 0 AS g, NULL::VARCHAR AS description, * FROM ({CLEAN_ORDERS})"

BEST_SELLERS = f"""
SELECT ranking, rank_no, stock_code AS sku_id, figure FROM ({top_ten_products(_UNNAMED_LINES)})"""

STANDING_SALES = exclude_cancellation_pairs(f"SELECT DISTINCT * FROM ({INVOICE_ROWS})")

MONTHLY_SALES = f"SELECT * EXCLUDE (g) FROM ({aggregate_monthly_sales(LEDGER)})"

WEEKDAY_HOUR_ORDERS = f"SELECT * EXCLUDE (g) FROM ({week_grid(LEDGER)})"

CUSTOMER_SEGMENTS = f"""
SELECT customer_id, recency, frequency, monetary, segment FROM ({segment_customers(LEDGER)})"""
