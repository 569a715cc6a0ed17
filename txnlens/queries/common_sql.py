"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours readability, using decimals, windows and correlated subqueries, and shares no
code with the Spark plans that it validates. Query builders wrap their input SQL as a subquery.
Those over standard-schema lines expect a grouping key ``g`` and analyse each group independently.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
SEGMENT_ORDER = "['111', '011', '101', '001', '110', '010', '100', '000']"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"regexp_replace({trim_whitespace(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def number(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{NUMBER_PATTERN}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def coerce_to_number(text: str) -> str:
    cleaned = rf"regexp_replace({text}, '[^\p{{Nd}}.-]', '', 'g')"
    decimal_pattern = r"-?(\d+\.?\d*|\.\d+)"
    return f"CASE WHEN regexp_full_match({cleaned}, '{decimal_pattern}') THEN TRY_CAST({cleaned} AS DOUBLE) END"


def sum_money(amount: str) -> str:
    """Build an aggregate expression for an exact decimal sum, rounded to cents."""
    return f"coalesce(round(sum(({amount})::DECIMAL(30, 8)), 2), 0)"


def label(segment: str) -> str:
    return f"""
        CASE {segment}[3] WHEN '1' THEN '重要' ELSE '一般' END
        || CASE {segment}[1:2] WHEN '11' THEN '价值' WHEN '01' THEN '保持' WHEN '10' THEN '发展'
           ELSE '挽留' END
        || '客户'"""


LEDGER_ROWS = f"SELECT * REPLACE ({finite_or_null('price')} AS price) FROM ledger_lines"
INVOICE_ROWS = f"SELECT * REPLACE ({finite_or_null('unit_price')} AS unit_price) FROM invoice_lines"
MARKET_ROWS = f"""
SELECT * REPLACE ({finite_or_null("list_unit_price")} AS list_unit_price,
                  {finite_or_null("final_unit_price")} AS final_unit_price)
FROM market_orders"""

LEDGER_RENAMED = f"""
SELECT * RENAME (invoice AS invoice_no, price AS unit_price) FROM ({LEDGER_ROWS})"""


def standard(source_sql: str, g: str = "0") -> str:
    return f"""
SELECT {g} AS g, customer_id, invoice_no, invoice_date, quantity, unit_price, description,
       stock_code, country, quantity * unit_price AS total_price
FROM ({source_sql})"""


LEDGER = standard(LEDGER_RENAMED)

FILTER_IS_VALID = (
    "coalesce(date_trunc('month', from_month) <= date_trunc('month', to_month), true)"
)
FILTER_MATCHES_LINE = """
    (from_month IS NULL OR invoice_date >= date_trunc('month', from_month))
    AND (to_month IS NULL OR invoice_date <= last_day(to_month) + TIME '23:59:59')
    AND (f.country IS NULL OR l.country = f.country)"""


def date_part_exceeds_12(text: str, group: int) -> str:
    """Build a predicate that tests whether part ``group`` (1 or 2) of a/b/year text exceeds 12."""
    pattern = r"^(\d{1,2})[/-](\d{1,2})[/-]\d{2,4}(\D|$)"
    return f"coalesce(TRY_CAST(regexp_extract({text}, '{pattern}', {group}) AS INT) > 12, false)"


_TEXT_DATE_PATTERN = (
    r"^(\d{4}[-/.]\d\d?[-/.]\d\d?|\d{4}-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}"
    r"|[A-Za-z]{3} \d\d?, \d{4}|\d\d?-[A-Za-z]{3}-\d{4})"
    r"(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d+))?)?( AM| PM|Z|[+-]\d\d:\d\d)?)?$"
)


def with_parsed_dates(
    source_sql: str, column: str, by: str = "0", day_first: str | None = None
) -> str:
    """Parse a date column, adding ``date_text``, ``parsed`` and, for numbers, ``date_rule``."""
    if day_first is None:
        day_first_votes, month_first_votes = (
            f"sum({date_part_exceeds_12('date_text', group)}::INT) OVER (PARTITION BY {by})"
            for group in (1, 2)
        )
        day_first = f"{day_first_votes} > {month_first_votes}"
    return rf"""
WITH texts AS (SELECT source, {trim_whitespace(column)} AS date_text FROM ({source_sql}) source),
pieces AS (
    SELECT *, {day_first} AS day_first,
        regexp_extract(date_text, '{_TEXT_DATE_PATTERN}', ['day', 'h', 'm', 's', 'fraction', 'suffix']) AS w,
        CASE WHEN regexp_full_match(date_text, '{NUMBER_PATTERN}')
             THEN replace(TRY_CAST(date_text AS DECIMAL(38, 18))::VARCHAR, '.', '')::HUGEINT
        END AS scaled,
        1000000000000000000::HUGEINT AS one
    FROM texts),
readings AS (
    SELECT *,
        CASE WHEN scaled > 0 AND scaled % one = 0 THEN (scaled // one)::VARCHAR END AS digits,
        CASE WHEN length(digits) IN (4, 6, 8, 10, 12, 14) AND digits[1:4] BETWEEN '1678' AND '2261'
             THEN try_strptime(
                 concat_ws(' ', digits[1:4], coalesce(nullif(digits[5:6], ''), '1'),
                           coalesce(nullif(digits[7:8], ''), '1'), rpad(digits[9:10], 2, '0'),
                           rpad(digits[11:12], 2, '0'), rpad(digits[13:14], 2, '0')),
                 '%Y %m %d %H %M %S')
        END AS compact,
        CASE WHEN abs(scaled) // one >= 1e17::HUGEINT THEN one * 1000
             WHEN abs(scaled) // one >= 1e14::HUGEINT THEN one
             WHEN abs(scaled) // one >= 1e11::HUGEINT THEN one // 1000
             WHEN abs(scaled) // one >= 1e8::HUGEINT THEN one // 1000000
        END AS per_micro,
        (scaled - ((scaled % per_micro) + per_micro) % per_micro) // per_micro AS unix_micros,
        CASE WHEN scaled >= 0 AND scaled < 2958466 * one
             THEN scaled * 86400000000 // one - 25569 * 86400000000 END AS serial_micros,
        translate(w.day, '/.', '--') AS dashed,
        CASE WHEN regexp_matches(dashed, '^\d{{4}}')
                 THEN try_strptime(dashed, ['%Y-%m-%d', '%Y-%m'])
             WHEN regexp_matches(dashed, '[A-Za-z]')
                 THEN try_strptime(dashed, ['%b %d, %Y', '%d-%b-%Y'])
             WHEN day_first THEN try_strptime(dashed, ['%d-%m-%Y', '%m-%d-%Y'])
             ELSE try_strptime(dashed, ['%m-%d-%Y', '%d-%m-%Y'])
        END AS midnight,
        ('0' || w.h)::INT AS dial,
        CASE WHEN w.suffix NOT LIKE '%M' THEN dial
             WHEN dial <= 12 THEN dial % 12 + if(w.suffix = ' PM', 12, 0) END AS hours,
        ('0' || w.m)::INT AS minutes,
        ('0' || w.s)::INT AS seconds,
        CASE WHEN length(w.suffix) = 6
             THEN (w.suffix[1] || '1')::INT * (w.suffix[2:3]::INT * 60 + w.suffix[5:6]::INT)
             ELSE 0 END AS minutes_ahead,
        CASE WHEN hours < 24 AND minutes < 60 AND seconds < 60
             THEN epoch_us(midnight) + rpad(w.fraction, 6, '0')::BIGINT
                  + (hours * 3600 + (minutes - minutes_ahead) * 60 + seconds)::BIGINT * 1000000
        END AS written_micros,
        coalesce(epoch_us(compact), unix_micros, serial_micros, written_micros)::BIGINT AS micros
    FROM pieces)
SELECT unnest(source), date_text,
    CASE WHEN make_timestamp(micros)::DATE BETWEEN '1677-09-21' AND '2262-04-11'
         THEN make_timestamp(micros) END AS parsed,
    CASE WHEN parsed IS NULL THEN NULL
         WHEN compact IS NOT NULL THEN 'compact'
         WHEN unix_micros IS NOT NULL THEN 'unix'
         WHEN serial_micros IS NOT NULL THEN 'serial' END AS date_rule
FROM readings"""


def convert_dates(
    source_sql: str, column: str, by: str = "0", day_first: str | None = None
) -> str:
    return f"""
SELECT * EXCLUDE (date_text, parsed, date_rule) REPLACE (parsed AS {column})
FROM ({with_parsed_dates(source_sql, column, by, day_first)})"""


HAS_MATCHING_CANCELLATION = """EXISTS (
    SELECT 1 FROM candidates c
    WHERE starts_with(c.invoice_no, 'C') AND c.customer_id = s.customer_id
      AND c.stock_code = s.stock_code AND c.unit_price = s.unit_price
      AND c.quantity = -s.quantity)"""


def exclude_cancellation_pairs(source_sql: str) -> str:
    """Filter out cancellations and their matching sales."""
    return f"""
WITH candidates AS ({source_sql})
SELECT * FROM candidates s
WHERE NOT coalesce(starts_with(invoice_no, 'C'), false) AND NOT {HAS_MATCHING_CANCELLATION}"""


def segment_customers(lines_sql: str) -> str:
    return f"""
WITH everyone AS (
    SELECT g, customer_id, max(max(invoice_date)) OVER (PARTITION BY g) AS latest,
           (1 + (epoch_us(latest) - epoch_us(max(invoice_date))) // 86400000000)::INT AS recency,
           count(DISTINCT invoice_no) AS frequency, {sum_money("total_price")} AS spend
    FROM ({lines_sql}) GROUP BY g, customer_id),
scored AS (
    SELECT g, latest, customer_id, recency, frequency, spend::DOUBLE AS monetary,
           coalesce(recency * count(recency) OVER w < sum(recency) OVER w, false)::INT AS r_score,
           (frequency * count(*) OVER w > sum(frequency) OVER w)::INT AS f_score,
           (spend * count(*) OVER w > sum(spend) OVER w)::INT AS m_score
    FROM everyone WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY g))
SELECT *, concat(r_score, f_score, m_score) AS segment, {label("segment")} AS label,
       8 + 20 * log10(greatest(monetary, 0) + 1) AS bubble_size
FROM scored"""


def aggregate_monthly_sales(lines_sql: str) -> str:
    return f"""
SELECT g, strftime(invoice_date, '%Y-%m') AS sales_month, count(*) AS line_count,
       {sum_money("total_price")}::DOUBLE AS total_sales
FROM ({lines_sql}) WHERE invoice_date IS NOT NULL GROUP BY ALL"""


TREND_FACTS = """
    min(sales_month) AS first_month, max(sales_month) AS last_month, count(*)::INT AS month_count,
    first(sales_month ORDER BY total_sales DESC, sales_month) AS peak_month,
    max(total_sales) AS peak_sales,
    first(sales_month ORDER BY total_sales, sales_month) AS low_month,
    min(total_sales) AS low_sales,
    CASE sign(arg_max(total_sales, sales_month) - arg_min(total_sales, sales_month))
        WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend"""


def week_grid(lines_sql: str, groups_sql: str = "SELECT 0 AS g") -> str:
    return f"""
SELECT week.g, (slot // 24)::INT AS weekday_no, (slot % 24)::INT AS hour_no,
       count(DISTINCT invoice_no) AS order_count
FROM (SELECT g, unnest(range(168)) AS slot FROM ({groups_sql})) week
LEFT JOIN ({lines_sql}) l
  ON l.g = week.g AND (isodow(invoice_date) - 1) * 24 + hour(invoice_date) = slot
GROUP BY ALL"""


def year_grid(lines_sql: str) -> str:
    return f"""
SELECT g, year(invoice_date)::INT AS year_no, month_no::INT AS month_no,
       count(DISTINCT invoice_no) FILTER (month(invoice_date) = month_no) AS order_count,
       order_count / greatest(max(order_count) OVER (PARTITION BY g, year_no), 1) AS intensity
FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM ({lines_sql}) WHERE invoice_date IS NOT NULL)
GROUP BY g, year_no, month_no"""


def top_ten_products(lines_sql: str) -> str:
    """Select each group's top ten products by quantity and by revenue."""
    return f"""
WITH sold AS (
    SELECT *, {trim_whitespace("description")} AS spelling FROM ({lines_sql}) WHERE stock_code IS NOT NULL),
labels AS (
    SELECT g, stock_code, spelling FROM sold WHERE spelling <> '' GROUP BY g, stock_code, spelling
    QUALIFY row_number() OVER (PARTITION BY g, stock_code ORDER BY count(*) DESC, spelling) = 1),
figures AS (
    SELECT g, stock_code, 'quantity' AS ranking, {sum_money("quantity")} AS figure
    FROM sold GROUP BY ALL
    UNION ALL
    SELECT g, stock_code, 'revenue', {sum_money("total_price")} FROM sold GROUP BY ALL)
SELECT g, ranking,
       (row_number() OVER (PARTITION BY g, ranking ORDER BY figure DESC, stock_code))::INT
           AS rank_no,
       stock_code, coalesce(spelling, stock_code) AS label, figure::DOUBLE AS figure
FROM figures LEFT JOIN labels USING (g, stock_code)
QUALIFY rank_no <= 10"""


def price_bins(lines_sql: str) -> str:
    return f"""
WITH priced AS (SELECT g, unit_price FROM ({lines_sql}) WHERE unit_price > 0),
bounds AS (SELECT g, min(unit_price) AS lo, max(unit_price) AS hi FROM priced GROUP BY g),
bins AS (
    SELECT g, bin_no::INT AS bin_no, lo * pow(hi / lo, (bin_no - 1) / 49) AS lower_edge,
           lo * pow(hi / lo, bin_no / 49) AS upper_edge, lo = hi OR bin_no = 49 AS is_last
    FROM (SELECT *, unnest(range(1, if(lo = hi, 2, 50))) AS bin_no FROM bounds))
SELECT bins.g, bin_no, lower_edge, upper_edge,
       count(*) FILTER (unit_price >= lower_edge AND (unit_price < upper_edge OR is_last))
           AS line_count
FROM bins JOIN priced USING (g) GROUP BY ALL"""


def chart_points_with_layout(lines_sql: str, groups_sql: str = "SELECT 0 AS g") -> str:
    def build_segment_chart_sql(chart: str, agg_expr: str) -> str:
        return f"""
    SELECT g, '{chart}' AS chart, segment AS item, label, {agg_expr} AS figure,
           row_number() OVER (PARTITION BY g ORDER BY round({agg_expr}, 8) DESC, segment) AS place
    FROM customers GROUP BY g, segment, label"""

    return f"""
WITH charted AS MATERIALIZED ({lines_sql}), customers AS ({segment_customers("FROM charted")})
SELECT g, chart, item, label, figure::DOUBLE AS figure, place::INT AS position_no, recency,
       frequency, lower_edge, upper_edge, intensity
FROM (
    {build_segment_chart_sql("label_pie", "count(*)")}
    UNION ALL BY NAME {build_segment_chart_sql("label_avg_spend", "avg(monetary)")}
    UNION ALL BY NAME
    SELECT g, 'rfm_scatter' AS chart, customer_id::VARCHAR AS item, label, bubble_size AS figure,
           recency, frequency
    FROM customers
    UNION ALL BY NAME
    SELECT g, 'monthly_trend' AS chart, sales_month AS item, total_sales AS figure
    FROM ({aggregate_monthly_sales("FROM charted")})
    UNION ALL BY NAME
    SELECT g, 'top_' || ranking AS chart, stock_code AS item, label, figure, rank_no AS place
    FROM ({top_ten_products("FROM charted")})
    UNION ALL BY NAME
    SELECT g, 'price_distribution' AS chart, bin_no::VARCHAR AS item, line_count AS figure,
           lower_edge, upper_edge
    FROM ({price_bins("FROM charted")})
    UNION ALL BY NAME
    SELECT g, 'weekday_hour_heatmap' AS chart, weekday_no || '-' || hour_no AS item,
           order_count AS figure
    FROM ({week_grid("FROM charted", groups_sql)})
    UNION ALL BY NAME
    SELECT g, 'month_heatmap' AS chart, printf('%04d-%02d', year_no, month_no) AS item,
           order_count AS figure, intensity
    FROM ({year_grid("FROM charted")}))"""


def chart_points(lines_sql: str, groups_sql: str = "SELECT 0 AS g") -> str:
    return f"SELECT g, chart, item, label, figure FROM ({chart_points_with_layout(lines_sql, groups_sql)})"
