"""Marketplace queries that reuse the wholesaler's jobs with a different recipe and mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnlens.jobs.cleaning import clean_and_export
from txnlens.jobs.report import publish_report
from txnlens.operators.charts import POINT_COLUMNS
from txnlens.operators.quality import run_quality_checks
from txnlens.plans.standard import MARKET_MAPPING, MARKET_RECIPE
from txnlens.plans.steps import Check
from txnlens.sources.catalog import SCHEMAS, load_table, table_export, table_path
from txnlens.workspace import scratch_path


def market_clean_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, drop non-positive prices, parse dates, add totals, validate and write CSV."""
    export = table_export(spark, sf_dir, "market_orders")
    output_dir = output_dir or scratch_path(spark, "export")
    return clean_and_export(export, MARKET_RECIPE, output_dir, allow_empty=True).rows


def market_full_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marketplace's nine chart datasets, using product codes as labels."""
    return publish_report(
        spark,
        table_path(sf_dir, "market_orders"),
        output_dir or scratch_path(spark, "report"),
        MARKET_RECIPE,
        MARKET_MAPPING,
        allow_empty=True,
        schema=SCHEMAS["market_orders"],
    ).select(*POINT_COLUMNS)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality checks for the raw and cleaned rows without enforcing them."""

    def run_checks(stage: str, df: DataFrame) -> DataFrame:
        results_df = run_quality_checks(
            df, "final_unit_price", "order_time", "total_price"
        )
        return results_df.select(lit(stage).alias("stage"), "*")

    raw_df = load_table(spark, sf_dir, "market_orders")
    return run_checks("raw", raw_df).unionByName(
        run_checks("clean", MARKET_RECIPE.without(Check).apply(raw_df))
    )
