"""Sales and top products by customer segment, and segment changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
)

from txnlens.functions.calendar import truncate_to_month, format_month
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators import rfm
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.products import TOP_N
from txnlens.operators.scale import join_lookup, top_n, union_all
from txnlens.workspace import materialize

GUEST_SEGMENT = "guest"
ABSENT_SEGMENT = "none"


def _with_segment(
    totals: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    segments = customers.select("customer_id", "segment")
    return join_lookup(totals, segments, ["customer_id"], origin=lines)


def monthly_sales_by_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly sales and orders by current customer segment, defaulting to 'guest'."""
    orders = (
        lines.filter("invoice_date IS NOT NULL")
        .groupBy(
            "customer_id",
            "invoice_no",
            truncate_to_month("invoice_date").alias("month"),
        )
        .agg(sum_cents("total_price").alias("cents"))
    )
    return (
        _with_segment(orders, lines, customers)
        .groupBy("month", coalesce("segment", lit(GUEST_SEGMENT)).alias("segment"))
        .agg(
            from_cents(F.sum("cents")).alias("total_sales"),
            count_distinct("invoice_no").alias("order_count"),
        )
        .withColumn("sales_month", format_month(col("month")))
        .select("sales_month", "segment", "total_sales", "order_count")
    )


def top_products_by_segment(
    lines: DataFrame, customers: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each segment's top ``n`` products by revenue, with their customer counts."""
    purchases = (
        lines.filter("customer_id IS NOT NULL AND stock_code IS NOT NULL")
        .groupBy("customer_id", "stock_code")
        .agg(sum_cents("total_price").alias("cents"))
    )
    totals = (
        _with_segment(purchases, lines, customers)
        .groupBy("segment", "stock_code")
        .agg(
            from_cents(F.sum("cents")).alias("revenue"),
            count("*").alias("customer_count"),
        )
    )
    ranked = top_n(totals, n, [desc("revenue"), asc("stock_code")], ["segment"])
    return ranked.select(
        "segment", "rank_no", "stock_code", "revenue", "customer_count"
    )


def count_segment_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count customers per segment transition between two customer snapshots.

    A customer missing from a snapshot gets the segment 'none' on that side.
    """
    before = earlier.select("customer_id", col("segment").alias("from_segment"))
    after = later.select("customer_id", col("segment").alias("to_segment"))
    return (
        before.join(after, "customer_id", "full")
        .fillna(ABSENT_SEGMENT, ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customer_count"))
    )


def _monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate activity per customer and month. Each invoice is counted in its earliest month."""
    dated = lines.filter("invoice_date IS NOT NULL").withColumn(
        "month", truncate_to_month("invoice_date")
    )
    spending = dated.select(
        "customer_id", "month", col("invoice_date").alias("seen"), "total_price"
    )
    new_orders = (
        dated.filter("customer_id IS NOT NULL AND invoice_no IS NOT NULL")
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("month").alias("month"))
    )
    return (
        union_all([spending, new_orders])
        .groupBy("customer_id", "month")
        .agg(
            F.max("seen").alias("seen"),
            count("invoice_no").alias("orders"),
            sum_cents("total_price").alias("spent"),
        )
    )


def monthly_history(lines: DataFrame) -> DataFrame:
    """Return customer count and spend per segment as of the end of each month in the data.

    To avoid reprocessing the lines for every month, each customer's running totals are computed
    for months with purchases and forward-filled through inactive months.
    """
    activity = materialize(_monthly_activity(require_analysis_ready(lines, "rfm")))
    # One row per calendar month, so small enough to sort in a single partition and broadcast.
    months = materialize(
        activity.groupBy("month")
        .agg(F.max("seen").alias("latest"))
        .withColumn("month_no", row_number().over(Window.orderBy("month")))
        .withColumn("month_count", count("*").over(Window.partitionBy()))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    valid_through = coalesce(lead("month_no").over(customer_window) - 1, "month_count")
    running_totals = (
        activity.filter("customer_id IS NOT NULL")
        .join(broadcast(months), "month")
        .select(
            "customer_id",
            col("seen").alias("last_seen"),
            F.sum("orders").over(customer_window).alias("frequency"),
            F.sum("spent").over(customer_window).alias("cents"),
            sequence("month_no", valid_through).alias("_months"),
        )
    )
    snapshots = (
        materialize(running_totals)
        .withColumn("month_no", explode("_months"))
        .join(broadcast(months), "month_no")
    )
    return (
        rfm.score_metrics(rfm.with_rfm_metrics(snapshots), ["month"])
        .groupBy("month", "segment")
        .agg(
            count("*").alias("customer_count"),
            from_cents(sum_cents("monetary")).alias("total_monetary"),
        )
        .select(
            format_month(col("month")).alias("as_of_month"),
            "segment",
            "customer_count",
            "total_monetary",
        )
    )
