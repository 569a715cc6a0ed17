"""Product and price queries over the wholesaler's ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnlens.functions.calendar import truncate_to_month, format_month
from txnlens.operators import prices, products
from txnlens.sources.catalog import load_ledger


def _get_top_ten_products(
    lines_df: DataFrame, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    totals_df = products.product_totals(lines_df, by).select(*by, "product", metric)
    top_df = products.with_labels(
        products.top_products(totals_df, metric, by=by), lines_df, by
    )
    return top_df.select(
        *by, "rank_no", col("product").alias("stock_code"), "label", metric
    )


def top_products_by_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by units sold, each with its most frequent description."""
    top_df = _get_top_ten_products(load_ledger(spark, sf_dir), "quantity")
    return top_df.withColumnRenamed("quantity", "total_quantity")


def top_products_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue, each with its most frequent description."""
    return _get_top_ten_products(load_ledger(spark, sf_dir), "revenue")


def country_month_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precompute the top ten products by revenue per country and month for filter lookups."""
    lines_df = load_ledger(spark, sf_dir).filter(
        "country IS NOT NULL AND invoice_date IS NOT NULL"
    )
    lines_df = lines_df.withColumn("sales_month", truncate_to_month("invoice_date"))
    top_df = _get_top_ten_products(lines_df, "revenue", ["country", "sales_month"])
    return top_df.withColumn("sales_month", format_month(col("sales_month")))


def top_list_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top product and the top-ten total for the quantity and revenue rankings."""
    return products.top_list_facts(
        products.labelled_best_sellers(load_ledger(spark, sf_dir))
    )


def product_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct product count, units sold, median price and top product by revenue."""
    return products.product_kpis(load_ledger(spark, sf_dir))


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines by unit price, in logarithmic bins because prices span orders of magnitude."""
    return prices.price_histogram(load_ledger(spark, sf_dir))


def price_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of the unit prices."""
    return prices.price_quartiles(load_ledger(spark, sf_dir))
