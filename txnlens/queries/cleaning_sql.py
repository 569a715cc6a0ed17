"""DuckDB reference SQL for ``queries.cleaning``."""

from txnlens.queries.common_sql import (
    LEDGER_RENAMED,
    LEDGER_ROWS,
    MARKET_ROWS,
    coerce_to_number,
    number,
    normalize_whitespace,
    exclude_cancellation_pairs,
)

DROP_DUPLICATE_ROWS = f"SELECT *, count(*) AS copies FROM ({LEDGER_ROWS}) GROUP BY ALL"

DROP_MISSING_ROWS = """
FROM shop_orders
WHERE member_no IS NOT NULL AND order_no IS NOT NULL AND order_time IS NOT NULL
  AND amount IS NOT NULL"""

DROP_BY_TEXT = """
FROM shop_orders
WHERE (order_status = 'cancelled' OR contains(product_name, '(sample)')
       OR starts_with(order_no, 'R') OR region IN ('Harrowmere', '北屿')) IS NOT TRUE"""

DROP_BY_RANGE = f"""
FROM shop_orders
WHERE ({number("qty")} <= 0 OR {number("qty")} >= 1000 OR {number("price")} < 2
       OR {number("price")} > 1000 OR {number("amount")} = 0) IS NOT TRUE"""

COERCE_NUMERIC = f"""
SELECT row_id, {coerce_to_number("qty")} AS qty, {coerce_to_number("price")} AS price, {coerce_to_number("amount")} AS amount
FROM shop_orders"""

# DuckDB converts case one character at a time, so expand the sharp s to 'SS' explicitly.
NORMALIZE_TEXT = f"""
SELECT row_id, shop_id, {normalize_whitespace("member_no")} AS member_no,
       {normalize_whitespace("product_name")} AS product_name,
       upper(replace({normalize_whitespace("region")}, 'ß', 'SS')) AS region,
       lower({normalize_whitespace("order_status")}) AS order_status, {normalize_whitespace("remark")} AS remark
FROM shop_orders"""

DERIVE_COLUMN = f"""
SELECT order_id, sku_id, quantity * final_unit_price AS total_price,
       (list_unit_price - final_unit_price) * quantity AS discount,
       total_price + discount AS list_total,
       final_unit_price / nullif(list_unit_price, 0) AS paid_ratio
FROM ({MARKET_ROWS})"""

DROP_CANCELLATION_PAIRS = f"""
SELECT * RENAME (invoice_no AS invoice, unit_price AS price) FROM ({exclude_cancellation_pairs(LEDGER_RENAMED)})"""

VALUE_CANDIDATES = """
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)))::INT AS position_no,
       candidate
FROM (UNPIVOT shop_orders ON COLUMNS(* EXCLUDE (row_id, shop_id))
      INTO NAME column_name VALUE candidate)
GROUP BY column_name, candidate QUALIFY position_no <= 300"""

TABLE_PREVIEW = (
    "SELECT COLUMNS(*)::VARCHAR FROM (FROM shop_orders ORDER BY row_id LIMIT 10)"
)
