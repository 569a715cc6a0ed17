"""DuckDB reference SQL for ``queries.retail``."""

from txnlens.queries.common_sql import (
    FILTER_MATCHES_LINE,
    INVOICE_ROWS,
    LEDGER,
    LEDGER_RENAMED,
    SEGMENT_ORDER,
    HAS_MATCHING_CANCELLATION,
    aggregate_monthly_sales,
    chart_points,
    convert_dates,
    chart_points_with_layout,
    sum_money,
    segment_customers,
    standard,
    exclude_cancellation_pairs,
    top_ten_products,
    with_parsed_dates,
)

_HAS_REQUIRED_FIELDS = """customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL
               AND quantity IS NOT NULL AND unit_price IS NOT NULL"""


def _filter_valid_rows(source_sql: str) -> str:
    complete_rows_sql = (
        f"SELECT DISTINCT * FROM ({source_sql}) WHERE {_HAS_REQUIRED_FIELDS}"
    )
    return f"FROM ({exclude_cancellation_pairs(complete_rows_sql)}) WHERE quantity > 0 AND unit_price > 0"


RETAIL_CLEAN_EXPORT = convert_dates(_filter_valid_rows(INVOICE_ROWS), "invoice_date")

_CLEAN_LINES = standard(RETAIL_CLEAN_EXPORT)

RETAIL_FULL_REPORT = f"SELECT * EXCLUDE (g) FROM ({chart_points(_CLEAN_LINES)})"

RETAIL_CUSTOMER_SEGMENTS = f"""
SELECT customer_id, recency, frequency, monetary, segment, label FROM ({segment_customers(_CLEAN_LINES)})"""

RETAIL_DROPPED_ROWS = f"""
WITH raw AS ({INVOICE_ROWS}), candidates AS (FROM raw WHERE {_HAS_REQUIRED_FIELDS})
SELECT *, 'duplicate' AS drop_reason FROM (FROM raw EXCEPT ALL SELECT DISTINCT * FROM raw)
UNION ALL
FROM (SELECT *, CASE WHEN NOT ({_HAS_REQUIRED_FIELDS}) THEN 'missing_value'
                     WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
                     WHEN {HAS_MATCHING_CANCELLATION} THEN 'cancelled_sale'
                     WHEN quantity <= 0 THEN 'quantity_not_positive'
                     WHEN unit_price <= 0 THEN 'price_not_positive' END AS drop_reason
      FROM (SELECT DISTINCT * FROM raw) s)
WHERE drop_reason IS NOT NULL"""

RETAIL_CLEANING_LOG = f"""
WITH steps(step_no, tool, reasons) AS (VALUES
    (1, 'drop_duplicates', ['duplicate']),
    (2, 'drop_missing', ['missing_value']),
    (3, 'drop_cancellation_pairs', ['cancellation', 'cancelled_sale']),
    (4, 'drop_by_range', ['quantity_not_positive']),
    (5, 'drop_by_range', ['price_not_positive']),
    (6, 'convert_date', [])),
dropped AS MATERIALIZED ({RETAIL_DROPPED_ROWS}),
converted AS MATERIALIZED ({with_parsed_dates(_filter_valid_rows(INVOICE_ROWS), "invoice_date")}),
sizes AS (
    SELECT *, (SELECT count(*) FROM invoice_lines) - sum(removed) OVER (ORDER BY step_no) AS kept
    FROM (SELECT *, (SELECT count(*) FROM dropped WHERE drop_reason IN reasons) AS removed
          FROM steps))
SELECT step_no, tool, (kept + removed)::BIGINT AS rows_before, kept::BIGINT AS rows_after,
       if(step_no = 6, (SELECT count(parsed) FROM converted), NULL) AS dates_parsed,
       if(step_no = 6, (SELECT count(*) FROM converted WHERE parsed IS NULL AND date_text <> ''),
          NULL) AS dates_failed
FROM sizes"""

DASHBOARD_KPIS = f"""
SELECT raw_rows, clean_rows, clean_rows - raw_rows AS row_change,
       clean_rows / greatest(raw_rows, 1) AS retention, 0 AS column_change, customer_count,
       total_sales
FROM (SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS clean_rows,
             count(DISTINCT customer_id) AS customer_count,
             {sum_money("total_price")}::DOUBLE AS total_sales
      FROM ({_CLEAN_LINES}))"""

OVERVIEW_FACTS = f"""
WITH clean AS MATERIALIZED ({_CLEAN_LINES}),
customers AS ({segment_customers("FROM clean")}),
months AS ({aggregate_monthly_sales("FROM clean")})
SELECT 'raw_rows' AS fact, 1 AS rank_no, NULL::VARCHAR AS item, count(*)::DOUBLE AS figure
FROM invoice_lines
UNION ALL SELECT 'raw_columns', 1, NULL, count(*) FROM (DESCRIBE invoice_lines)
UNION ALL SELECT 'clean_rows', 1, NULL, count(*) FROM clean
UNION ALL SELECT 'customer_count', 1, NULL, count(*) FROM customers
UNION ALL SELECT 'avg_recency', 1, NULL, avg(recency) FROM customers
UNION ALL SELECT 'avg_frequency', 1, NULL, avg(frequency) FROM customers
UNION ALL SELECT 'avg_monetary', 1, NULL, avg(monetary) FROM customers
UNION ALL
SELECT 'top_segment',
       (row_number() OVER (ORDER BY count(*) DESC, list_position({SEGMENT_ORDER}, segment)))::INT
           AS place,
       label, count(*)
FROM customers GROUP BY segment, label QUALIFY place <= 4
UNION ALL (SELECT 'first_month', 1, sales_month, total_sales FROM months ORDER BY 3 LIMIT 1)
UNION ALL (SELECT 'last_month', 1, sales_month, total_sales FROM months ORDER BY 3 DESC LIMIT 1)
UNION ALL (SELECT 'peak_month', 1, sales_month, total_sales FROM months ORDER BY 4 DESC, 3 LIMIT 1)
UNION ALL (SELECT 'low_month', 1, sales_month, total_sales FROM months ORDER BY 4, 3 LIMIT 1)
UNION ALL
SELECT 'top_' || ranking, rank_no, label, figure FROM ({top_ten_products("FROM clean")})
WHERE rank_no <= 3"""


def _chart_points_per_filter(lines_sql: str) -> str:
    filtered_sql = f"""
SELECT l.* REPLACE (filter_id AS g)
FROM saved_filters f JOIN ({lines_sql}) l ON {FILTER_MATCHES_LINE}"""
    points_sql = chart_points_with_layout(
        filtered_sql, "SELECT DISTINCT g FROM charted"
    )
    return f"SELECT * RENAME (g AS filter_id) FROM ({points_sql})"


FILTERED_FULL_REPORT = f"""
SELECT filter_id, chart, item, label, figure FROM ({_chart_points_per_filter(LEDGER)})"""

CLEAN_FILTERED_CHARTS = _chart_points_per_filter(
    standard(_filter_valid_rows(LEDGER_RENAMED))
)


def _distinct_invoice_rows(source_sql: str) -> str:
    return f"SELECT DISTINCT * FROM ({source_sql}) WHERE invoice_no IS NOT NULL"


_HISTORY = f"""
WITH newer AS ({standard(convert_dates(_distinct_invoice_rows(INVOICE_ROWS), "invoice_date"))})
SELECT *, 'invoice_lines' AS source_table FROM newer
UNION ALL
SELECT *, 'ledger_lines' FROM ({standard(_distinct_invoice_rows(LEDGER_RENAMED))})
WHERE invoice_no NOT IN (SELECT invoice_no FROM newer)"""

RETAIL_HISTORY_MERGE = f"SELECT * EXCLUDE (g) FROM ({_HISTORY})"

RFM_INCREMENTAL_REFRESH = f"""
SELECT customer_id, recency, frequency, monetary, segment FROM ({segment_customers(_HISTORY)})"""

RFM_SEGMENT_MOVES = f"""
SELECT coalesce(older.segment, 'none') AS from_segment,
       coalesce(newer.segment, 'none') AS to_segment, count(*) AS customer_count
FROM ({segment_customers(standard(_filter_valid_rows(LEDGER_RENAMED)))}) older
FULL JOIN ({segment_customers(_CLEAN_LINES)}) newer USING (customer_id)
GROUP BY ALL"""
