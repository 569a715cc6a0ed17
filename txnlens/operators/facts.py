"""Build the inputs for report summaries: a fact sheet of key metrics, and chart captions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, format_string, lit

from txnlens.operators import charts, prices, products, rfm, sales
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.scale import top_n, union_all
from txnlens.sinks.tables import write_scratch

TOP_SEGMENTS = 4
TOP_PRODUCTS = 3
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _explode_facts(
    df: DataFrame, by: Sequence[str], *fact_exprs: tuple[str, str, str, str]
) -> DataFrame:
    """Explode each row into one row per (fact, rank, item, figure) tuple of SQL expressions."""
    structs = ", ".join(
        f"struct({fact} AS fact, {rank} AS rank_no, "
        f"string({item}) AS item, double({figure}) AS figure)"
        for fact, rank, item, figure in fact_exprs
    )
    return df.select(*by, expr(f"inline(array({structs}))"))


def _unpivot_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a DataFrame with one row per group into facts named after its metric columns."""
    metric_cols = [name for name in df.columns if name not in by]
    return _explode_facts(
        df, by, *((f"'{name}'", "1", "NULL", name) for name in metric_cols)
    )


def source_facts(raw_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return an export's raw row and column counts, and its row count after cleaning."""
    raw_counts_df = raw_df.agg(
        count("*").alias("raw_rows"), lit(len(raw_df.columns)).alias("raw_columns")
    )
    return union_all(
        [
            _unpivot_metrics(raw_counts_df),
            _unpivot_metrics(lines.agg(count("*").alias("clean_rows"))),
        ]
    )


def fact_sheet(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return customer, segment, month and product metrics as (fact, rank_no, item, figure) rows."""
    customers_df = rfm.segment_customers(require_analysis_ready(lines, "overview"), by)
    sort_order = [desc("customer_count"), rfm.segment_position("segment")]
    top_segments_df = top_n(
        rfm.segment_sizes(customers_df, by), TOP_SEGMENTS, sort_order, by
    )
    trend_df = sales.trend_facts(sales.monthly_sales(lines, by), by).filter(
        "month_count > 0"
    )
    month_facts = [
        (f"'{prefix}_month'", "1", f"{prefix}_month", f"{prefix}_sales")
        for prefix in ("first", "last", "peak", "low")
    ]
    top_products_df = products.labelled_best_sellers(lines, TOP_PRODUCTS, by)
    return union_all(
        [
            _unpivot_metrics(
                customers_df.groupBy(*by).agg(*rfm.mean_metric_aggregates()), by
            ),
            _explode_facts(
                top_segments_df,
                by,
                ("'top_segment'", "rank_no", "label", "customer_count"),
            ),
            _explode_facts(trend_df, by, *month_facts),
            _explode_facts(
                top_products_df, by, ("'top_' || ranking", "rank_no", "label", "figure")
            ),
        ]
    )


def chart_insights(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return captions for the six sales and product charts, skipping charts with no data."""

    def build_caption(
        df: DataFrame, chart_sql: str, template: str, *arg_exprs: str
    ) -> DataFrame:
        text = format_string(template, *map(expr, arg_exprs))
        return df.select(*by, expr(chart_sql).alias("chart"), text.alias("insight"))

    summary_df = write_scratch(charts.summarize_lines(lines, by), ["topic"])
    orders_df, products_df, prices_df = (
        summary_df.filter(col("topic") == topic) for topic in charts.TOPICS
    )
    trend_caption_df = build_caption(
        sales.trend_facts(sales.monthly_sales(orders_df, by), by).filter(
            "month_count > 0"
        ),
        "'monthly_trend'",
        "Over %d months from %s to %s, sales were highest in %s (%s) and lowest in %s (%s). "
        "From the first month to the last they are %s.",
        "month_count",
        "first_month",
        "last_month",
        "peak_month",
        "format_number(peak_sales, 0)",
        "low_month",
        "format_number(low_sales, 0)",
        "trend",
    )
    weekday_caption_df = build_caption(
        sales.time_slot_facts(sales.count_orders_by_slot(orders_df, by), by).filter(
            "active_slots > 0"
        ),
        "'weekday_hour_heatmap'",
        "Orders peak on %s at %d:00 (%d orders); %d of the week's 168 hours saw orders.%s",
        f"array{WEEKDAYS}[peak_weekday]",
        "peak_hour",
        "peak_orders",
        "active_slots",
        "if(lacks_hours, ' The data seem to carry no time of day.', '')",
    )
    seasonality_caption_df = build_caption(
        sales.season_facts(sales.year_month_orders(orders_df, by), by).filter(
            "year_count > 0"
        ),
        "'month_heatmap'",
        "From %d to %d, orders were highest in %s (%d) and lowest in %s (%d).",
        "first_year",
        "last_year",
        "monthname(make_date(2000, high_month, 1))",
        "high_orders",
        "monthname(make_date(2000, low_month, 1))",
        "low_orders",
    )
    top_products_df = products.labelled_best_sellers(
        products_df, by=by, copies="line_count"
    )
    product_caption_df = build_caption(
        products.top_list_facts(top_products_df, by),
        "'top_' || ranking",
        "%s leads by %s with %s; the %d listed products total %s.",
        "champion",
        "ranking",
        "format_number(champion_figure, 0)",
        "list_length",
        "format_number(list_total, 0)",
    )
    price_caption_df = build_caption(
        prices.price_quartiles(prices_df, by, copies="line_count").filter(
            "line_count > 0"
        ),
        "'price_distribution'",
        "The median unit price is %s; half of all lines lie between %s and %s.",
        *(f"format_number({name}_price, 2)" for name in ("median", "q1", "q3")),
    )
    return union_all(
        [
            trend_caption_df,
            weekday_caption_df,
            seasonality_caption_df,
            product_caption_df,
            price_caption_df,
        ]
    )
