"""Sales time series and filter queries over the wholesaler's ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import filters, sales
from txnlens.sources.catalog import load_ledger, load_table

HOME_MARKET_YEAR = filters.LineFilter(date(2022, 10, 1), date(2023, 9, 1), "Albrenia")


def monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales for each month with data, including partial months."""
    return sales.monthly_sales(load_ledger(spark, sf_dir)).drop("line_count")


def weekday_hour_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by weekday and hour, covering all 168 hours of the week."""
    return sales.weekday_hour_orders(load_ledger(spark, sf_dir))


def year_month_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order counts by year and month, and each as a fraction of that year's peak month."""
    return sales.year_month_orders(load_ledger(spark, sf_dir))


def sales_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales and counts of orders, months and weekday-hour slots with orders."""
    return sales.sales_kpis(load_ledger(spark, sf_dir))


def monthly_trend_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date range, highest and lowest months, and trend direction of monthly sales."""
    return sales.trend_facts(monthly_sales(spark, sf_dir)).drop(
        "first_sales", "last_sales"
    )


def time_slot_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the busiest hour of the week and whether the dates have a time component."""
    return sales.time_slot_facts(sales.count_orders_by_slot(load_ledger(spark, sf_dir)))


def season_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calendar months with the most and fewest orders across all years."""
    return sales.season_facts(year_month_orders(spark, sf_dir))


def active_rows(
    spark: SparkSession, sf_dir: str, line_filter: filters.LineFilter = HOME_MARKET_YEAR
) -> DataFrame:
    """Filter the standard-schema lines, by default to one fiscal year in the home market."""
    return filters.active_rows(load_ledger(spark, sf_dir), line_filter)


def filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the months, years and countries available as filter values."""
    return filters.get_filter_options(load_ledger(spark, sf_dir))


def filter_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved filter's validity and matching row count."""
    filters_df = load_table(spark, sf_dir, "saved_filters")
    return filters.count_rows_per_filter(load_ledger(spark, sf_dir), filters_df)
