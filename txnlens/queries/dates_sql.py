"""DuckDB reference SQL for ``queries.dates``."""

from txnlens.queries.common_sql import (
    NUMBER_PATTERN,
    date_part_exceeds_12,
    trim_whitespace,
    with_parsed_dates,
)

_TIMES = "SELECT row_id, shop_id, order_time FROM shop_orders"
_BY_SHOP = with_parsed_dates(_TIMES, "order_time", by="source.shop_id")
_MONTH_FIRST = with_parsed_dates(_TIMES, "order_time", day_first="false")
_DAY_FIRST = with_parsed_dates(_TIMES, "order_time", day_first="true")

PARSE_NUMERIC_DATES = f"""
SELECT row_id, date_rule, parsed AS order_ts FROM ({_MONTH_FIRST})
WHERE regexp_full_match(date_text, '{NUMBER_PATTERN}')"""

PARSE_TEXT_DATES = f"""
SELECT row_id, m.parsed AS month_first_ts, d.parsed AS day_first_ts
FROM ({_MONTH_FIRST}) m JOIN ({_DAY_FIRST}) d USING (row_id, date_text)
WHERE date_text <> '' AND NOT regexp_full_match(date_text, '{NUMBER_PATTERN}')"""

INFER_DAY_FIRST = f"""
SELECT shop_id, count(*) FILTER ({date_part_exceeds_12(trim_whitespace("order_time"), 1)}) AS day_first_votes,
       count(*) FILTER ({date_part_exceeds_12(trim_whitespace("order_time"), 2)}) AS month_first_votes,
       day_first_votes > month_first_votes AS day_first
FROM shop_orders GROUP BY shop_id"""

CONVERT_MIXED_DATES = f"SELECT row_id, shop_id, parsed AS order_ts FROM ({_BY_SHOP})"

DATE_CONVERSION_AUDIT = f"""
WITH converted AS (SELECT * RENAME (parsed AS order_ts) FROM ({_BY_SHOP})),
failures AS (
    SELECT shop_id, date_text, min(row_id) AS first_row FROM converted
    WHERE order_ts IS NULL AND date_text <> '' GROUP BY ALL)
SELECT shop_id, count(*) FILTER (date_text <> '') AS supplied, count(order_ts) AS parsed,
       supplied - parsed AS failed, if(supplied = 0, 1, parsed / supplied) AS success_rate,
       coalesce((SELECT list(date_text ORDER BY first_row)[1:5] FROM failures f
                 WHERE f.shop_id = c.shop_id), []) AS failed_samples,
       count(*) FILTER (date_rule = 'compact'
                        AND TRY_CAST(date_text AS DOUBLE) BETWEEN 1e9 AND 1e10 - 1) AS suspect
FROM converted c GROUP BY shop_id"""
