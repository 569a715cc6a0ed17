"""Data quality checks for exports, and summary metrics for a cleaning run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from txnlens.functions.columns import column_types, is_temporal, unique_column_name
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators.cleaning import deduplicate_with_counts, matches_range
from txnlens.operators.scale import combine_metrics


def run_quality_checks(
    df: DataFrame, price_col: str, date_col: str, total_col: str
) -> DataFrame:
    """Return a single-row data quality report.

    Counts duplicate rows and non-positive prices, and checks that the date column has a temporal
    type and the total column exists.
    """
    count_col = unique_column_name(df, "copies")
    occurrences = col(count_col)
    nonpositive_count = when(matches_range(df, price_col, "<=", 0), occurrences)
    return (
        deduplicate_with_counts(df, count_col)
        .agg(
            zeroifnull(F.sum(occurrences)).alias("row_count"),
            zeroifnull(F.sum(occurrences - 1)).alias("duplicate_rows"),
            zeroifnull(F.sum(nonpositive_count)).alias("nonpositive_prices"),
            lit(is_temporal(column_types(df).get(date_col))).alias("date_is_timestamp"),
            lit(total_col in df.columns).alias("has_total"),
        )
        .withColumn(
            "passed",
            expr(
                "date_is_timestamp AND has_total AND duplicate_rows + nonpositive_prices = 0"
            ),
        )
    )


def dashboard_kpis(
    raw_df: DataFrame, lines: DataFrame, clean_column_count: int
) -> DataFrame:
    """Return one row of KPIs comparing a raw export with its cleaned, standardized ``lines``.

    ``clean_column_count`` is the number of columns after cleaning but before schema mapping.
    """
    raw_metrics = raw_df.agg(count("*").alias("raw_rows"))
    clean_metrics = lines.agg(
        count("*").alias("clean_rows"),
        count_distinct("customer_id").alias("customer_count"),
        from_cents(sum_cents("total_price")).alias("total_sales"),
    )
    return combine_metrics([raw_metrics, clean_metrics]).select(
        "raw_rows",
        "clean_rows",
        (col("clean_rows") - col("raw_rows")).alias("row_change"),
        zeroifnull(try_divide("clean_rows", "raw_rows")).alias("retention"),
        lit(clean_column_count - len(raw_df.columns)).alias("column_change"),
        "customer_count",
        "total_sales",
    )
