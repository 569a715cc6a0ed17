"""RFM (recency, frequency, monetary) segmentation, thresholded at the mean across customers.

``by`` lists grouping columns, such as shop or country. Each group is analysed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    explode,
    expr,
    find_in_set,
    greatest,
    isnotnull,
    lit,
    log10,
    map_from_entries,
    min_by,
    rint,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from txnlens.functions.calendar import full_days_between
from txnlens.functions.money import from_cents, sum_cents
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.scale import materialize_with_totals, with_group_totals

# The eight segments in display order. Each key concatenates the binary R, F and M scores.
SEGMENT_LABELS = {
    "111": "重要价值客户",
    "011": "重要保持客户",
    "101": "重要发展客户",
    "001": "重要挽留客户",
    "110": "一般价值客户",
    "010": "一般保持客户",
    "100": "一般发展客户",
    "000": "一般挽留客户",
}
IMPORTANT_SEGMENTS = ("111", "011", "101", "001")
AT_RISK_SEGMENTS = ("001", "000")
GROWING_SEGMENTS = ("101", "100")

RFM_METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")


def segment_position(segment: Column | str) -> Column:
    """Return the segment's 1-based position in display order."""
    return find_in_set(segment, lit(",".join(SEGMENT_LABELS)))


def segment_label(segment: Column | str) -> Column:
    return element_at(lit(list(SEGMENT_LABELS.values())), segment_position(segment))


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``last_seen``, ``frequency`` and ``cents`` per customer; guests share a null ID.

    Spark counts distinct invoices by first grouping on customer and invoice, which spreads the
    rows of a skewed customer key across all tasks.
    """
    return lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_seen"),
        count_distinct("invoice_no").alias("frequency"),
        sum_cents("total_price").alias("cents"),
    )


def with_rfm_metrics(totals: DataFrame) -> DataFrame:
    """Add ``recency`` and ``monetary``. Expects the dataset's max date in the ``latest`` column."""
    return totals.withColumns(
        {
            "recency": full_days_between(col("last_seen"), col("latest")) + 1,
            "monetary": from_cents(col("cents")),
        }
    )


def compute_customer_metrics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RFM metrics per customer. Guests count towards the latest date, then are dropped."""
    totals_with_latest = materialize_with_totals(
        totals, by, {"latest": F.max("last_seen")}
    )
    return with_rfm_metrics(totals_with_latest.filter("customer_id IS NOT NULL"))


def score_metrics(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign RFM scores, a segment and a label. Metrics that are null or equal the mean score 0."""
    # Compare in whole cents so that, if all customers spent the same, each equals the mean exactly.
    cents = rint(col("monetary") * 100)
    means = {"_r": avg("recency"), "_f": avg("frequency"), "_m": avg(cents)}
    conditions = (expr("recency < _r"), expr("frequency > _f"), cents > col("_m"))
    scores = [
        when(cond, 1).otherwise(0).alias(name) for name, cond in zip(SCORES, conditions)
    ]
    return (
        with_group_totals(metrics_df, by, means)
        .select(*by, "customer_id", *RFM_METRICS, *scores)
        .withColumn("segment", concat(*SCORES))
        .withColumn("label", segment_label("segment"))
    )


def score_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Segment customers from ``customer_totals``, whether recomputed or updated incrementally."""
    return score_metrics(compute_customer_metrics(totals, by), by)


def segment_customers(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's RFM metrics, scores, segment and label, scanning ``lines`` once."""
    return score_totals(customer_totals(require_analysis_ready(lines, "rfm"), by), by)


def bubble_size(monetary: Column | str = "monetary") -> Column:
    """Return a customer's bubble chart marker size. Negative net spend gets the minimum size."""
    return 8 + 20 * log10(greatest(monetary, lit(0.0)) + 1)


def mean_metric_aggregates() -> list[Column]:
    """Return aggregate expressions for the customer count and the RFM means used as thresholds."""
    return [
        F.count("customer_id").alias("customer_count"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        (avg(rint(col("monetary") * 100)) / 100).alias("avg_monetary"),
    ]


def rfm_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the reference timestamp for recency, the customer count and the mean RFM metrics."""
    totals = customer_totals(require_analysis_ready(lines, "rfm"), by)
    metrics_df = with_rfm_metrics(
        materialize_with_totals(totals, by, {"latest": F.max("last_seen")})
    )
    # Keep the guest row for its date, but null its metrics to exclude it from the means.
    masked_metrics = {
        name: when(isnotnull("customer_id"), col(name)) for name in RFM_METRICS
    }
    snapshot_ts = expr("max(latest) + INTERVAL 24 HOURS AS snapshot_ts")
    return (
        metrics_df.withColumns(masked_metrics)
        .groupBy(*by)
        .agg(snapshot_ts, *mean_metric_aggregates())
    )


def segment_sizes(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count and mean RFM metrics for each non-empty segment."""
    return customers.groupBy(*by, "segment", "label").agg(*mean_metric_aggregates())


def segment_summary(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the size, share and mean spend of all eight segments, zero-filling empty ones."""
    segment_entry = struct("segment", struct("customer_count", "avg_monetary"))
    group_stats = (
        segment_sizes(customers, by)
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(segment_entry)).alias("_sizes"),
            F.sum("customer_count").alias("_all"),
        )
    )
    segment_stats = try_element_at("_sizes", "segment")
    return group_stats.withColumn("segment", explode(lit(list(SEGMENT_LABELS)))).select(
        *by,
        "segment",
        segment_position("segment").alias("position_no"),
        segment_label("segment").alias("label"),
        zeroifnull(segment_stats["customer_count"]).alias("customer_count"),
        zeroifnull(segment_stats["customer_count"] * 100 / col("_all")).alias(
            "share_pct"
        ),
        zeroifnull(segment_stats["avg_monetary"]).alias("avg_monetary"),
    )


def segment_facts(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the largest segment and the shares of important, at-risk and growing customers."""
    count = col("customer_count")

    def percent_of_total(subtotal: Column) -> Column:
        return zeroifnull(subtotal * 100 / F.sum(count))

    def percent_in_segments(segments: Sequence[str]) -> Column:
        return percent_of_total(F.sum(when(col("segment").isin(*segments), count)))

    return (
        segment_sizes(customers, by)
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("segments_present"),
            min_by("segment", struct(-count, segment_position("segment"))).alias(
                "largest_segment"
            ),
            percent_of_total(F.max(count)).alias("largest_pct"),
            percent_in_segments(IMPORTANT_SEGMENTS).alias("important_pct"),
            percent_in_segments(AT_RISK_SEGMENTS).alias("risk_pct"),
            percent_in_segments(GROWING_SEGMENTS).alias("growth_pct"),
        )
    )
