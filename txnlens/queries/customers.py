"""Customer segmentation queries over the wholesaler's ledger."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import clustering, repurchase, rfm, segments
from txnlens.sources.catalog import load_ledger


def rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and spend against the means and assign a segment."""
    return rfm.segment_customers(load_ledger(spark, sf_dir))


def rfm_segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, share and mean spend of all eight segments, in display order."""
    return rfm.segment_summary(rfm_scores(spark, sf_dir))


def rfm_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer count and the three means used as RFM scoring thresholds."""
    return rfm.rfm_kpis(load_ledger(spark, sf_dir))


def rfm_segment_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest segment and the shares of important, at-risk and growth customers."""
    return rfm.segment_facts(rfm_scores(spark, sf_dir))


def rfm_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one scatter plot point per customer, with bubble size based on spend."""
    bubble_size = rfm.bubble_size().alias("bubble_size")
    return rfm_scores(spark, sf_dir).select(
        "customer_id", *rfm.RFM_METRICS, "segment", bubble_size
    )


def rfm_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment customers within each country, using that country's latest date and means."""
    lines_df = load_ledger(spark, sf_dir).filter("country IS NOT NULL")
    return rfm.segment_customers(lines_df, ["country"]).drop(*rfm.SCORES, "label")


def rfm_monthly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return point-in-time segment sizes and spend as of each month end."""
    return segments.monthly_history(load_ledger(spark, sf_dir))


def segment_monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales and order counts by month and segment."""
    return segments.monthly_sales_by_segment(
        load_ledger(spark, sf_dir), rfm_scores(spark, sf_dir)
    )


def segment_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each segment."""
    return segments.top_products_by_segment(
        load_ledger(spark, sf_dir), rfm_scores(spark, sf_dir)
    )


def rfm_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the RFM segments with k-means clustering."""
    return clustering.refine_segments(rfm_scores(spark, sf_dir))


def repurchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's predicted repurchase probability and outcome for the last 90 days."""
    return repurchase.backtest(load_ledger(spark, sf_dir)).predictions
