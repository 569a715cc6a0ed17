"""Build a report's nine chart datasets as a single table of data points."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    grouping,
    row_number,
    when,
)

from txnlens.functions.money import sum_cents
from txnlens.operators import prices, products, rfm, sales
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.scale import union_all
from txnlens.session import run_concurrently
from txnlens.sinks.tables import write_scratch

CHARTS = (
    "label_pie",
    "label_avg_spend",
    "rfm_scatter",
    "monthly_trend",
    "top_quantity",
    "top_revenue",
    "price_distribution",
    "weekday_hour_heatmap",
    "month_heatmap",
)
PRODUCT_CHARTS = ("top_quantity", "top_revenue", "price_distribution")

# Columns common to all points, followed by chart-specific rendering columns and their types.
POINT_COLUMNS = ("chart", "item", "label", "figure")
DRAWING_COLUMNS = {
    "position_no": "int",
    "recency": "int",
    "frequency": "bigint",
    "lower_edge": "double",
    "upper_edge": "double",
    "intensity": "double",
}

# Grouping keys used to aggregate line items for each family of charts.
TOPICS = {
    "orders": ("invoice_no", "invoice_date", "customer_id"),
    "products": ("stock_code", "description"),
    "prices": ("unit_price",),
}


def _point_sql(
    chart: str, item: str, figure: str, label: str = "NULL", **drawing_exprs: str
) -> str:
    """Build the SQL struct for one data point from a SQL expression for each field."""
    drawing_fields = (
        f"{dtype}({drawing_exprs.get(c, 'NULL')}) AS {c}"
        for c, dtype in DRAWING_COLUMNS.items()
    )
    return f"""struct({chart} AS chart, string({item}) AS item, string({label}) AS label,
                      double({figure}) AS figure, {", ".join(drawing_fields)})"""


def _explode_points(df: DataFrame, by: Sequence[str], *point_exprs: str) -> DataFrame:
    return df.select(*by, expr(f"inline(array({', '.join(point_exprs)}))"))


def _customer_charts(lines: DataFrame, by: Sequence[str]) -> list[DataFrame]:
    def rank_by(metric: str) -> Column:
        return row_number().over(
            Window.partitionBy(*by).orderBy(desc(metric), "segment")
        )

    customers_df = rfm.segment_customers(lines, by)
    segments_df = rfm.segment_sizes(customers_df, by).withColumns(
        {"by_size": rank_by("customer_count"), "by_spend": rank_by("avg_monetary")}
    )
    pie_sql = _point_sql(
        "'label_pie'", "segment", "customer_count", "label", position_no="by_size"
    )
    spend_sql = _point_sql(
        "'label_avg_spend'", "segment", "avg_monetary", "label", position_no="by_spend"
    )
    axes = {"recency": "recency", "frequency": "frequency"}
    scatter_sql = _point_sql(
        "'rfm_scatter'", "customer_id", "bubble_size", "label", **axes
    )
    return [
        _explode_points(segments_df, by, pie_sql, spend_sql),
        _explode_points(
            customers_df.withColumn("bubble_size", rfm.bubble_size()), by, scatter_sql
        ),
    ]


def _sales_charts(lines: DataFrame, by: Sequence[str]) -> list[DataFrame]:
    trend_sql = _point_sql("'monthly_trend'", "sales_month", "total_sales")
    weekday_heatmap_sql = _point_sql(
        "'weekday_hour_heatmap'", "weekday_no || '-' || hour_no", "order_count"
    )
    year_month_sql = "printf('%04d-%02d', year_no, month_no)"
    month_heatmap_sql = _point_sql(
        "'month_heatmap'", year_month_sql, "order_count", intensity="intensity"
    )
    return [
        _explode_points(sales.monthly_sales(lines, by), by, trend_sql),
        _explode_points(sales.weekday_hour_orders(lines, by), by, weekday_heatmap_sql),
        _explode_points(sales.year_month_orders(lines, by), by, month_heatmap_sql),
    ]


def _order_charts(lines: DataFrame, by: Sequence[str]) -> list[DataFrame]:
    """Build customer and sales charts, pre-aggregating by order as three count distinct invoices."""
    orders_df = write_scratch(sales.order_totals(lines, by))
    return _customer_charts(orders_df, by) + _sales_charts(orders_df, by)


def _product_charts(
    lines: DataFrame, by: Sequence[str], copies: str | None
) -> list[DataFrame]:
    product_sql = _point_sql(
        "'top_' || ranking", "product", "figure", "label", position_no="rank_no"
    )
    return [
        _explode_points(
            products.labelled_best_sellers(lines, by=by, copies=copies), by, product_sql
        )
    ]


def _price_charts(
    lines: DataFrame, by: Sequence[str], copies: str | None
) -> list[DataFrame]:
    bin_edges = {"lower_edge": "lower_edge", "upper_edge": "upper_edge"}
    bin_sql = _point_sql("'price_distribution'", "bin_no", "line_count", **bin_edges)
    return [
        _explode_points(prices.price_histogram(lines, by, copies=copies), by, bin_sql)
    ]


def _build_all_points(
    source_df: DataFrame, *builders: Callable[[], list[DataFrame]]
) -> DataFrame:
    return union_all(
        list(chain.from_iterable(run_concurrently(source_df.sparkSession, builders)))
    )


def build_chart_points(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per chart data point, with ``POINT_COLUMNS`` and ``DRAWING_COLUMNS``.

    Pie slices and bars set ``position_no`` (rank by descending ``figure``), scatter points set both
    axes, price bins set their edges, and months set their ``intensity`` within the year. The order,
    product and price charts each scan a few columns, so ``lines`` should be a materialized table.
    """
    return _build_all_points(
        require_analysis_ready(lines, "overview"),
        partial(_order_charts, lines, by),
        partial(_product_charts, lines, by, None),
        partial(_price_charts, lines, by, None),
    )


def summarize_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate line items for all charts by order, product and price in a single scan.

    Each row is tagged with its ``topic`` and represents ``line_count`` line items. The union of
    several groups' summaries is a valid summary of their combined line items.
    """
    require_analysis_ready(require_analysis_ready(lines, "sales"), "product")
    topic_keys = {
        topic: [key for key in TOPICS[topic] if key in lines.columns]
        for topic in TOPICS
    }
    grouping_sets = [[*by, *keys] for keys in topic_keys.values()]
    grouped = lines.groupingSets(grouping_sets, *by, *chain(*topic_keys.values()))
    topic = coalesce(
        *(when(grouping(keys[0]) == 0, name) for name, keys in topic_keys.items())
    )
    return grouped.agg(
        topic.alias("topic"),
        count("*").alias("line_count"),
        products.summed_quantity(lines).alias("quantity"),
        (sum_cents("total_price") / 100).alias("total_price"),
    )


def chart_points_from_summary(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``build_chart_points``, from materialized ``summarize_lines`` output in any grouping."""
    orders_df = summary_df.filter("topic = 'orders'")
    return _build_all_points(
        summary_df,
        partial(_customer_charts, orders_df, by),
        partial(_sales_charts, orders_df, by),
        partial(
            _product_charts, summary_df.filter("topic = 'products'"), by, "line_count"
        ),
        partial(_price_charts, summary_df.filter("topic = 'prices'"), by, "line_count"),
    )
