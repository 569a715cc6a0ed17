"""Queries that clean and analyse many small shops independently in a single run."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.fields import FIELD_COLUMNS
from txnlens.jobs.cleaning import publish_standard_table, publish_workbooks
from txnlens.jobs.report import stage_lines
from txnlens.operators import charts, facts, narratives, products, rfm, sales
from txnlens.operators.mapping import to_standard_schema
from txnlens.plans.recipe import Recipe
from txnlens.plans.standard import SHOP_MAPPING, SHOP_RECIPE, shop_recipe
from txnlens.sinks.tables import publish_table
from txnlens.sources.catalog import load_table, table_export
from txnlens.workspace import materialize, scratch_path

_BY_SHOP = ("shop_id",)


def _load_shop_lines(
    spark: SparkSession, sf_dir: str, recipe: Recipe = SHOP_RECIPE
) -> DataFrame:
    return to_standard_schema(
        recipe.apply(load_table(spark, sf_dir, "shop_orders")), SHOP_MAPPING
    )


def _publish_reports(lines: DataFrame, output_dir: str | None) -> DataFrame:
    points = charts.build_chart_points(stage_lines(lines, *_BY_SHOP), _BY_SHOP)
    root = (
        f"{output_dir or scratch_path(lines.sparkSession, 'report')}/shop_orders_report"
    )
    return publish_table(points, root, ["chart"]).select(
        *_BY_SHOP, *charts.POINT_COLUMNS
    )


def shop_clean_standardize(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the shops' string-typed exports and publish them as one typed standard table."""
    export = table_export(spark, sf_dir, "shop_orders")
    output_dir = output_dir or scratch_path(spark, "standard")
    lines = publish_standard_table(export, SHOP_RECIPE, SHOP_MAPPING, output_dir).rows
    return lines.select(
        "row_id", "shop_id", *(FIELD_COLUMNS[field] for field in SHOP_MAPPING)
    )


def shop_workbook_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each shop's cleaned lines to a workbook; return one row per file with its bytes."""
    columns = {field: FIELD_COLUMNS[field] for field in SHOP_MAPPING}
    lines = _load_shop_lines(spark, sf_dir).select(
        "row_id", "shop_id", *columns.values()
    )
    root = f"{output_dir or scratch_path(spark, 'export')}/shop_orders_workbooks"
    return publish_workbooks(lines, columns, "shop_id", "row_id", root)


def shop_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer an RFM segment relative to their shop's means."""
    return rfm.segment_customers(_load_shop_lines(spark, sf_dir), _BY_SHOP).drop(
        *rfm.SCORES
    )


def shop_sales_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop's total sales, order count, peak and low months, and sales trend."""
    required_columns = ("shop_id", "invoice_no", "invoice_date", "total_price")
    lines = materialize(_load_shop_lines(spark, sf_dir).select(*required_columns))
    return sales.sales_overview(lines, _BY_SHOP).select(
        "shop_id",
        "total_sales",
        "order_count",
        "month_count",
        "peak_month",
        "low_month",
        "trend",
        "active_slots",
        "lacks_hours",
    )


def shop_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop's top ten products by units and by revenue, keyed by product name."""
    totals = products.product_totals(_load_shop_lines(spark, sf_dir), _BY_SHOP)
    rankings = products.best_sellers(totals, by=_BY_SHOP)
    return rankings.selectExpr(
        "shop_id", "ranking", "rank_no", "product AS description", "figure"
    )


def shop_product_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop's product count, units sold, exact median price and top-revenue product."""
    return products.product_kpis(
        stage_lines(_load_shop_lines(spark, sf_dir), *_BY_SHOP), _BY_SHOP
    )


def shop_full_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the nine chart datasets for each shop."""
    return _publish_reports(_load_shop_lines(spark, sf_dir), output_dir)


def shop_free_form_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each shop's chart datasets, including orders that need free-form date parsing."""
    recipe = shop_recipe(free_form_dates=True)
    return _publish_reports(_load_shop_lines(spark, sf_dir, recipe), output_dir)


def report_narratives(
    spark: SparkSession, sf_dir: str, model: narratives.LanguageModel | None = None
) -> DataFrame:
    """Generate narratives from each shop's fact sheet with the given or configured language model.

    If neither is available, fall back to a template and record that in ``written_by``.
    """
    fact_sheet = facts.fact_sheet(
        stage_lines(_load_shop_lines(spark, sf_dir), *_BY_SHOP), _BY_SHOP
    )
    model = model or narratives.ChatModel.configured(spark)
    return narratives.write_narratives(fact_sheet, _BY_SHOP, model)
