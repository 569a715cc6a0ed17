"""Queries that parse the mixed ``order_time`` formats in the shops' exports."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.functions.dates import is_number
from txnlens.functions.text import strip
from txnlens.operators import dates, free_dates
from txnlens.plans.recipe import Recipe
from txnlens.plans.steps import ConvertDate
from txnlens.sources.catalog import load_table

_COLUMN = "order_time"
_BY_SHOP = ("shop_id",)


def _load_order_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "shop_orders").select("row_id", "shop_id", _COLUMN)


def parse_numeric_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse dates exported as numbers and report the parsing rule used for each."""
    date_text = dates.date_text(_COLUMN)
    numeric_dates_df = _load_order_times(spark, sf_dir).filter(
        is_number(strip(date_text))
    )
    parsed_df = dates.read_dates(
        numeric_dates_df, date_text, "order_ts", rule_into="date_rule"
    )
    return parsed_df.select("row_id", "date_rule", "order_ts")


def parse_text_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse text dates as both month-first and day-first to expose ambiguous values."""
    date_text = dates.date_text(_COLUMN)
    text_dates_df = _load_order_times(spark, sf_dir).filter(
        (strip(date_text) != "") & ~is_number(strip(date_text))
    )
    month_first_df = dates.read_dates(
        text_dates_df, date_text, "month_first_ts", day_first=False
    )
    parsed_df = dates.read_dates(
        month_first_df, date_text, "day_first_ts", day_first=True
    )
    return parsed_df.select("row_id", "month_first_ts", "day_first_ts")


def infer_day_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer whether each shop uses day-first or month-first dates, with the supporting counts."""
    return dates.infer_day_order(_load_order_times(spark, sf_dir), _COLUMN, _BY_SHOP)


def convert_mixed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse order timestamps using each shop's day/month order and log the success rate."""
    result = Recipe(ConvertDate(_COLUMN, by=_BY_SHOP)).run(
        _load_order_times(spark, sf_dir)
    )
    return result.rows.withColumnRenamed(_COLUMN, "order_ts")


def date_conversion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report date conversion counts per shop, with samples of values that fail to parse."""
    return dates.audit_date_conversion(
        _load_order_times(spark, sf_dir), _COLUMN, "row_id", _BY_SHOP
    )


def parse_free_form_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order's timestamp, also from spellings such as 'Friday, 11 October 2024'."""
    order_times_df = _load_order_times(spark, sf_dir)
    date_text = dates.date_text(_COLUMN)
    return free_dates.parse_free_form(
        order_times_df, date_text, "order_ts", by=_BY_SHOP, rule_into="date_rule"
    )
