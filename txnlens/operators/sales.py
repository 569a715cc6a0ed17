"""Sales and order aggregations by month, hour of the week and season, with summary metrics.

``by`` lists the grouping columns; each group is analysed independently. Dense grids are built from
a map column with one entry per cell, which avoids a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from txnlens.functions.calendar import (
    HOURS_PER_DAY,
    SLOTS_PER_WEEK,
    truncate_to_month,
    format_month,
    hour_of_week,
)
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.scale import combine_metrics


def _order_count_map(key_col: str) -> Column:
    entry = when(isnotnull(key_col), struct(key_col, "order_count"))
    return map_from_entries(collect_list(entry))


def _weekday(slot: Column) -> Column:
    return floor(slot / HOURS_PER_DAY).cast("int")


def order_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate by customer, invoice and timestamp, preserving customer and sales metrics."""
    return lines.groupBy(*by, "customer_id", "invoice_no", "invoice_date").agg(
        (sum_cents("total_price") / 100).alias("total_price")
    )


def monthly_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count and sales per month, excluding undated lines. Supports streaming."""
    return (
        lines.filter("invoice_date IS NOT NULL")
        .groupBy(*by, truncate_to_month("invoice_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            from_cents(sum_cents("total_price")).alias("total_sales"),
        )
        .select(
            *by,
            format_month(col("month")).alias("sales_month"),
            "line_count",
            "total_sales",
        )
    )


def count_orders_by_slot(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct invoices per hour of the week. Undated lines get a null ``slot``."""
    return lines.groupBy(*by, hour_of_week("invoice_date").alias("slot")).agg(
        count_distinct("invoice_no").alias("order_count")
    )


def fill_week_grid(slot_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand ``count_orders_by_slot`` output to a dense weekday-by-hour grid (0 is Monday)."""
    slot = col("slot")
    return (
        slot_counts.groupBy(*by)
        .agg(_order_count_map("slot").alias("_orders"))
        .withColumn("slot", explode(sequence(lit(0), lit(SLOTS_PER_WEEK - 1))))
        .select(
            *by,
            _weekday(slot).alias("weekday_no"),
            (slot % HOURS_PER_DAY).alias("hour_no"),
            zeroifnull(try_element_at("_orders", slot)).alias("order_count"),
        )
    )


def weekday_hour_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count orders for each of the 168 hours of the week."""
    return fill_week_grid(count_orders_by_slot(lines, by), by)


def year_month_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count orders for all twelve months of each year in the data.

    ``intensity`` is the order count relative to that year's peak month.
    """
    order_count = zeroifnull(try_element_at("_orders", "month_no"))
    return (
        lines.filter("invoice_date IS NOT NULL")
        .groupBy(
            *by,
            year("invoice_date").alias("year_no"),
            F.month("invoice_date").alias("month_no"),
        )
        .agg(count_distinct("invoice_no").alias("order_count"))
        .groupBy(*by, "year_no")
        .agg(
            _order_count_map("month_no").alias("_orders"),
            F.max("order_count").alias("_best"),
        )
        .withColumn("month_no", explode(sequence(lit(1), lit(12))))
        .select(
            *by,
            "year_no",
            "month_no",
            order_count.alias("order_count"),
            zeroifnull(try_divide(order_count, "_best")).alias("intensity"),
        )
    )


def sales_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total sales and the number of orders, months and hours of the week with orders.

    Three distinct counts in one aggregation would expand the input threefold, so the two calendar
    counts are derived from a pre-aggregation by month and hour.
    """
    require_analysis_ready(lines, "sales")
    order_counts = lines.groupBy(*by).agg(
        count_distinct("invoice_no").alias("order_count")
    )
    month_slot_totals = lines.groupBy(
        *by,
        truncate_to_month("invoice_date").alias("month"),
        hour_of_week("invoice_date").alias("slot"),
    ).agg(
        sum_cents("total_price").alias("cents"), count("invoice_no").alias("invoiced")
    )
    active_slot = when(col("invoiced") > 0, col("slot"))
    calendar_metrics = month_slot_totals.groupBy(*by).agg(
        from_cents(F.sum("cents")).alias("total_sales"),
        size(collect_set("month")).alias("month_count"),
        size(collect_set(active_slot)).alias("active_slots"),
    )
    return combine_metrics([calendar_metrics, order_counts], by).select(
        *by, "total_sales", "order_count", "month_count", "active_slots"
    )


def trend_facts(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``monthly_sales`` output: date range, peak and low months, and trend direction.

    Ties resolve to the earliest month.
    """
    month = col("sales_month")
    sales = col("total_sales")
    first = col("first_sales")
    last = col("last_sales")
    trend = (
        when(last > first, "up").when(last < first, "down").when(last == first, "flat")
    )
    return (
        monthly.groupBy(*by)
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            min_by(month, struct(-sales, month)).alias("peak_month"),
            F.max(sales).alias("peak_sales"),
            min_by(month, struct(sales, month)).alias("low_month"),
            F.min(sales).alias("low_sales"),
            min_by(sales, month).alias("first_sales"),
            max_by(sales, month).alias("last_sales"),
        )
        .withColumn("trend", trend)
    )


def time_slot_facts(slot_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The busiest hour in ``slot_orders``, and whether the data seem to carry no time of day."""
    order_count = col("order_count")
    is_active = isnotnull("slot") & (order_count > 0)
    peak = F.min(when(is_active, struct(-order_count, "slot", order_count)))
    return slot_counts.groupBy(*by).agg(
        _weekday(peak["slot"]).alias("peak_weekday"),
        (peak["slot"] % HOURS_PER_DAY).alias("peak_hour"),
        peak["order_count"].alias("peak_orders"),
        count_if(is_active).cast("int").alias("active_slots"),
        (count_if(is_active) <= 1).alias("lacks_hours"),
    )


def season_facts(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the peak and low calendar months across all years of ``year_month_orders`` output."""
    order_count = col("_orders")
    month = col("month_no")
    month_totals = grid.groupBy(*by, month).agg(
        F.sum("order_count").alias("_orders"),
        F.min("year_no").alias("_first"),
        F.max("year_no").alias("_last"),
        count("*").cast("int").alias("_years"),
    )
    metrics = {
        "first_year": F.min("_first"),
        "last_year": F.max("_last"),
        "year_count": F.max("_years"),
        "high_month": min_by(month, struct(-order_count, month)),
        "high_orders": F.max(order_count),
        "low_month": min_by(month, struct(order_count, month)),
        "low_orders": F.min(order_count),
    }
    has_orders = F.max(order_count) > 0
    return (
        month_totals.groupBy(*by)
        .agg(
            *(when(has_orders, metric).alias(name) for name, metric in metrics.items())
        )
        .fillna(0, ["year_count"])
    )


def sales_overview(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine ``sales_kpis`` and ``trend_facts`` into one row per group."""
    trend = trend_facts(monthly_sales(lines, by), by).drop("month_count")
    overview = combine_metrics([sales_kpis(lines, by), trend], by)
    return overview.withColumn("lacks_hours", col("active_slots") <= 1)
