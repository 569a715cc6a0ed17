"""Approximate aggregations over the wholesaler's ledger that shuffle sketches instead of keys."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import sketches
from txnlens.operators.filters import get_applicable_filters
from txnlens.sinks.tables import publish_table
from txnlens.sources.catalog import load_ledger, load_table
from txnlens.workspace import materialize, scratch_path


def approx_distinct_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts, per month and overall."""
    return sketches.estimate_distinct_kpis(load_ledger(spark, sf_dir))


def approx_filter_counts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish summaries by month and country, and use them to estimate counts per saved filter."""
    output_path = f"{output_dir or scratch_path(spark, 'estimates')}/filter_summaries"
    lines_df = load_ledger(spark, sf_dir)
    summaries_df = publish_table(sketches.filter_summaries(lines_df), output_path)
    filters_df = materialize(
        get_applicable_filters(load_table(spark, sf_dir, "saved_filters"), lines_df)
    )
    return sketches.estimate_filter_counts(summaries_df, filters_df)


def approx_price_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each country's price quartiles to within 0.1% rank error."""
    lines_df = load_ledger(spark, sf_dir).filter("country IS NOT NULL")
    return sketches.approx_price_quartiles(lines_df, ["country"])


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of all units sold."""
    return sketches.find_heavy_hitters(load_ledger(spark, sf_dir))
