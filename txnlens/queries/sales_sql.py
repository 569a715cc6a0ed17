"""DuckDB SQL equivalents of the queries in ``queries.sales``."""

from txnlens.queries.common_sql import (
    FILTER_IS_VALID,
    FILTER_MATCHES_LINE,
    LEDGER,
    TREND_FACTS,
    aggregate_monthly_sales,
    sum_money,
    week_grid,
    year_grid,
)

MONTHLY_SALES = (
    f"SELECT sales_month, total_sales FROM ({aggregate_monthly_sales(LEDGER)})"
)

WEEKDAY_HOUR_ORDERS = f"SELECT * EXCLUDE (g) FROM ({week_grid(LEDGER)})"

YEAR_MONTH_ORDERS = f"SELECT * EXCLUDE (g) FROM ({year_grid(LEDGER)})"

SALES_KPIS = f"""
SELECT {sum_money("total_price")}::DOUBLE AS total_sales, count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT strftime(invoice_date, '%Y-%m'))::INT AS month_count,
       count(DISTINCT strftime(invoice_date, '%a %H')) FILTER (invoice_no IS NOT NULL)::INT
           AS active_slots
FROM ({LEDGER})"""

MONTHLY_TREND_FACTS = f"SELECT {TREND_FACTS} FROM ({MONTHLY_SALES})"

TIME_SLOT_FACTS = f"""
SELECT first(weekday_no ORDER BY order_count DESC, weekday_no, hour_no) AS peak_weekday,
       first(hour_no ORDER BY order_count DESC, weekday_no, hour_no) AS peak_hour,
       max(order_count) AS peak_orders, count(*)::INT AS active_slots, count(*) <= 1 AS lacks_hours
FROM ({WEEKDAY_HOUR_ORDERS}) WHERE order_count > 0"""

SEASON_FACTS = f"""
WITH grid AS (FROM ({YEAR_MONTH_ORDERS}) QUALIFY max(order_count) OVER () > 0)
SELECT min(year_no) AS first_year, max(year_no) AS last_year,
       count(DISTINCT year_no)::INT AS year_count,
       first(month_no ORDER BY orders DESC, month_no) AS high_month, max(orders) AS high_orders,
       first(month_no ORDER BY orders, month_no) AS low_month, min(orders) AS low_orders
FROM (SELECT *, (sum(order_count) OVER (PARTITION BY month_no))::BIGINT AS orders FROM grid)"""

FILTERED_ROWS = f"""
SELECT * EXCLUDE (g) FROM ({LEDGER})
WHERE invoice_date BETWEEN '2022-10-01 00:00:00' AND '2023-09-30 23:59:59'
  AND country = 'Albrenia'"""

FILTER_OPTIONS = """
WITH span AS (
    SELECT min(invoice_date) AS earliest, max(invoice_date) AS latest FROM ledger_lines
    HAVING earliest IS NOT NULL),
options(option_kind, option_value) AS (
    SELECT 'first_month', strftime(earliest, '%Y-%m') FROM span
    UNION SELECT 'last_month', strftime(latest, '%Y-%m') FROM span
    UNION SELECT 'year', unnest(range(year(earliest), year(latest) + 1))::VARCHAR FROM span
    UNION SELECT 'country', country FROM ledger_lines WHERE country IS NOT NULL)
SELECT option_kind,
       (row_number() OVER (PARTITION BY option_kind ORDER BY option_value))::INT AS position_no,
       option_value
FROM options"""

FILTER_ROW_COUNTS = f"""
SELECT filter_id, {FILTER_IS_VALID} AS is_valid,
       CASE WHEN is_valid THEN (SELECT count(*) FROM ledger_lines l WHERE {FILTER_MATCHES_LINE}) END
           AS active_rows,
       (SELECT count(*) FROM ledger_lines) AS total_rows
FROM saved_filters f"""
