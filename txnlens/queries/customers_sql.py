"""DuckDB reference SQL for ``queries.customers``."""

from txnlens.queries.common_sql import (
    LEDGER,
    LEDGER_RENAMED,
    SEGMENT_ORDER,
    label,
    sum_money,
    segment_customers,
    standard,
)

_CUSTOMERS = segment_customers(LEDGER)

RFM_SCORES = f"SELECT * EXCLUDE (g, latest, bubble_size) FROM ({_CUSTOMERS})"

RFM_SEGMENT_SUMMARY = f"""
SELECT segment, list_position({SEGMENT_ORDER}, segment) AS position_no, {label("segment")} AS label,
       count(customer_id) AS customer_count,
       100 * customer_count / greatest(sum(customer_count) OVER (), 1) AS share_pct,
       coalesce(avg(monetary), 0) AS avg_monetary
FROM (SELECT unnest({SEGMENT_ORDER}) AS segment) LEFT JOIN ({_CUSTOMERS}) USING (segment)
GROUP BY segment"""

RFM_KPIS = f"""
SELECT (SELECT max(invoice_date) FROM ledger_lines) + INTERVAL 24 HOURS AS snapshot_ts,
       count(*) AS customer_count, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary
FROM ({_CUSTOMERS})"""

RFM_SEGMENT_FACTS = f"""
SELECT count(*) FILTER (customer_count > 0)::INT AS segments_present,
       first(segment ORDER BY customer_count DESC, position_no) FILTER (customer_count > 0)
           AS largest_segment,
       max(share_pct) AS largest_pct,
       sum(share_pct) FILTER (segment LIKE '__1') AS important_pct,
       sum(share_pct) FILTER (segment LIKE '00_') AS risk_pct,
       sum(share_pct) FILTER (segment LIKE '10_') AS growth_pct
FROM ({RFM_SEGMENT_SUMMARY})"""

RFM_SCATTER = f"""
SELECT customer_id, recency, frequency, monetary, segment, bubble_size FROM ({_CUSTOMERS})"""

RFM_BY_COUNTRY = f"""
SELECT g AS country, customer_id, recency, frequency, monetary, segment
FROM ({segment_customers(standard(LEDGER_RENAMED, g="country"))}) WHERE g IS NOT NULL"""

_LINES_UP_TO_EACH_MONTH = f"""
SELECT l.* REPLACE (as_of AS g)
FROM (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS as_of FROM ledger_lines)
JOIN ({LEDGER}) l ON strftime(invoice_date, '%Y-%m') <= as_of"""

RFM_MONTHLY_HISTORY = f"""
SELECT g AS as_of_month, segment, count(*) AS customer_count,
       {sum_money("monetary")}::DOUBLE AS total_monetary
FROM ({segment_customers(_LINES_UP_TO_EACH_MONTH)}) GROUP BY ALL"""

SEGMENT_MONTHLY_SALES = f"""
SELECT strftime(invoice_date, '%Y-%m') AS sales_month, coalesce(c.segment, 'guest') AS segment,
       {sum_money("total_price")}::DOUBLE AS total_sales, count(DISTINCT invoice_no) AS order_count
FROM ({LEDGER}) LEFT JOIN ({_CUSTOMERS}) c USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""

SEGMENT_TOP_PRODUCTS = f"""
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code))::INT AS rank_no,
       stock_code, revenue, customer_count
FROM (SELECT segment, stock_code, {sum_money("total_price")}::DOUBLE AS revenue,
             count(DISTINCT customer_id) AS customer_count
      FROM ({LEDGER}) JOIN ({_CUSTOMERS}) USING (customer_id)
      WHERE stock_code IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10"""
