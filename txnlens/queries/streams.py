"""Streaming jobs configured for the known exports.

Each function takes a stream of raw export rows and the job's root directory, processes the data
that arrived since the last run in that directory, and returns the updated table. ``options`` are
passed through to the job.
"""

from pyspark.sql import DataFrame

from txnlens.operators import rfm
from txnlens.operators.mapping import Aliases, to_standard_schema
from txnlens.plans.standard import MARKET_MAPPING, MARKET_STREAM_RECIPE
from txnlens.plans.steps import ConvertDate
from txnlens.sources.catalog import LEDGER_MAPPING
from txnlens.streaming import analytics, cleaning, uploads


def clean_orders(market_orders: DataFrame, root: str, **options) -> DataFrame:
    """Return the marketplace's deduplicated paid order lines in the standard schema."""
    job = cleaning.CleanLines(
        market_orders.sparkSession,
        root,
        MARKET_STREAM_RECIPE,
        MARKET_MAPPING,
        **options
    )
    return job.catch_up(market_orders).select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        "stock_code",
        "quantity",
        "unit_price",
        "total_price",
    )


def best_sellers(market_orders: DataFrame, root: str, **options) -> DataFrame:
    """Return the marketplace's top ten products by units and by revenue."""
    cleaned = MARKET_STREAM_RECIPE.without(ConvertDate).apply(market_orders)
    job = analytics.BestSellers(market_orders.sparkSession, root, **options)
    rankings = job.catch_up(to_standard_schema(cleaned, MARKET_MAPPING))
    return rankings.selectExpr("ranking", "rank_no", "product AS sku_id", "figure")


def standing_sales(invoice_lines: DataFrame, root: str, **options) -> DataFrame:
    """Return the wholesaler's deduplicated sales, excluding cancelled ones."""
    job = cleaning.UncancelledSales(invoice_lines.sparkSession, root, **options)
    return job.catch_up(invoice_lines)


def monthly_sales(ledger_lines: DataFrame, root: str, **options) -> DataFrame:
    """Return the ledger's line count and total sales per month."""
    job = analytics.MonthlySales(ledger_lines.sparkSession, root, **options)
    return job.catch_up(to_standard_schema(ledger_lines, LEDGER_MAPPING))


def weekday_hour_orders(ledger_lines: DataFrame, root: str, **options) -> DataFrame:
    """Return the ledger's order counts by weekday and hour."""
    job = analytics.WeekdayHourOrders(ledger_lines.sparkSession, root, **options)
    return job.catch_up(to_standard_schema(ledger_lines, LEDGER_MAPPING))


def customer_segments(ledger_lines: DataFrame, root: str, **options) -> DataFrame:
    """Return the RFM metrics and segment for each customer in the ledger."""
    job = analytics.CustomerSegments(ledger_lines.sparkSession, root, **options)
    return job.catch_up(to_standard_schema(ledger_lines, LEDGER_MAPPING)).drop(
        *rfm.SCORES, "label"
    )


def ingested_files(
    upload_files: DataFrame, root: str, choices: DataFrame, aliases: Aliases, **options
) -> DataFrame:
    """Return the row count, latest date and sales of the current upload per shop and file name."""
    job = uploads.UploadIngest(
        upload_files.sparkSession, root, choices, aliases, **options
    )
    return uploads.file_summaries(job.catch_up(upload_files))
