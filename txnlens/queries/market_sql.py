"""DuckDB reference SQL for ``queries.market``."""

from txnlens.queries.common_sql import MARKET_ROWS, chart_points, convert_dates

PAID_ORDERS = (
    f"SELECT DISTINCT * FROM ({MARKET_ROWS}) WHERE (final_unit_price <= 0) IS NOT TRUE"
)

MARKET_CLEAN_EXPORT = f"""
SELECT *, quantity * final_unit_price AS total_price
FROM ({convert_dates(PAID_ORDERS, "order_time")})"""

_CLEAN_LINES = f"""
SELECT 0 AS g, user_id AS customer_id, order_id AS invoice_no, order_time AS invoice_date, quantity,
       final_unit_price AS unit_price, NULL::VARCHAR AS description, sku_id AS stock_code,
       total_price
FROM ({MARKET_CLEAN_EXPORT})"""

MARKET_FULL_REPORT = f"SELECT * EXCLUDE (g) FROM ({chart_points(_CLEAN_LINES)})"


def _quality_checks_sql(stage: str, source_sql: str, is_typed: bool) -> str:
    return f"""
SELECT '{stage}' AS stage, count(*) AS row_count, count(*) - count(DISTINCT r) AS duplicate_rows,
       count(*) FILTER (final_unit_price <= 0) AS nonpositive_prices,
       {is_typed} AS date_is_timestamp, {is_typed} AS has_total,
       {is_typed} AND duplicate_rows = 0 AND nonpositive_prices = 0 AS passed
FROM ({source_sql}) r"""


QUALITY_REPORT = f"""
{_quality_checks_sql("raw", MARKET_ROWS, False)} UNION ALL {_quality_checks_sql("clean", MARKET_CLEAN_EXPORT, True)}"""
