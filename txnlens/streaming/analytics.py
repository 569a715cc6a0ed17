"""Streaming sales, order, product and customer metrics over standardized order lines."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull

from txnlens.functions.calendar import hour_of_week
from txnlens.functions.money import sum_cents
from txnlens.operators import products, rfm, sales
from txnlens.operators.cleaning import drop_duplicates
from txnlens.operators.scale import group_key, union_all
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import publish_table, read_table
from txnlens.workspace import materialize
from txnlens.streaming.job import PublishingJob


class MonthlySales(PublishingJob):
    """Monthly line counts and sales. Each batch upserts the affected months, regardless of age."""

    output_mode = "update"
    # State is only one row per month, and lines are pre-aggregated before the shuffle.
    state_partitions = 1

    @cached_property
    def months(self) -> KeyedTable:
        return KeyedTable(self.spark, self.result_root, ["sales_month"])

    def transform(self, stream_df):
        return sales.monthly_sales(stream_df)

    def commit(self, batch_df, batch_id):
        self.months.upsert(batch_df, batch_id)

    def result(self):
        return self.months.read()


class WeekdayHourOrders(PublishingJob):
    """Order counts by weekday and hour. An invoice counts once per slot, even across batches."""

    output_mode = "complete"

    def transform(self, stream_df):
        orders_df = stream_df.select(
            hour_of_week("invoice_date").alias("slot"), "invoice_no"
        ).dropna()
        return (
            drop_duplicates(orders_df)
            .groupBy("slot")
            .agg(count("*").alias("order_count"))
        )

    def commit(self, batch_df, batch_id):
        publish_table(
            sales.fill_week_grid(batch_df), self.result_root, batch_id=batch_id
        )

    def result(self):
        return read_table(self.spark, self.result_root)


class BestSellers(PublishingJob):
    """The two top-ten product rankings, updated incrementally.

    Each batch ranks only the updated products and those already in the top ten. All others remain
    below each ranking's cutoff unless returns have lowered it; only then are the rankings
    recomputed from all stored totals.
    """

    output_mode = "update"

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/totals", ["product"])

    def transform(self, stream_df):
        key = products.product_key(stream_df.columns)
        sales_df = stream_df.select(key, "quantity", "total_price").filter(
            isnotnull(key)
        )
        return products.product_totals(sales_df)

    def commit(self, batch_df, batch_id):
        updates_df = materialize(batch_df)
        self.totals.upsert(updates_df, batch_id)
        rankings_df = products.best_sellers(updates_df)
        if self.results.current():
            previous_df = self.result()
            matched_df = updates_df.join(broadcast(previous_df), "product", "left_semi")
            unchanged_df = previous_df.drop("rank_no").join(
                broadcast(matched_df), "product", "left_anti"
            )
            rankings_df = materialize(
                products.rank_by_metric(
                    unchanged_df.unionByName(rankings_df.drop("rank_no"))
                )
            )
            cutoffs = _get_rank_cutoffs(rankings_df)
            if any(
                cutoffs[ranking] > old_cutoff
                for ranking, old_cutoff in _get_rank_cutoffs(previous_df).items()
            ):
                rankings_df = products.best_sellers(self.totals.read())
        publish_table(rankings_df, self.result_root, batch_id=batch_id)

    def result(self):
        return read_table(self.spark, self.result_root)


def _get_rank_cutoffs(rankings_df: DataFrame) -> dict[str, tuple]:
    """Return the sort key of the last entry in each full ranking. Lower keys rank higher."""
    cutoff_rows = rankings_df.filter(col("rank_no") == products.TOP_N).collect()
    return {row.ranking: (-row.figure, row.product) for row in cutoff_rows}


class CustomerSegments(PublishingJob):
    """RFM metrics and segment for each customer.

    Each batch upserts the totals of the affected customers. All customers are then rescored,
    because the latest date and the means have changed.
    """

    output_mode = "update"

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/totals", ["buyer"])

    def transform(self, stream_df):
        # Keep state per invoice, not as a set per customer, so large accounts can't overload a task.
        new_invoices_df = drop_duplicates(
            stream_df.select("customer_id", "invoice_no").dropna()
        )
        spending_df = stream_df.select("customer_id", "invoice_date", "total_price")
        return (
            union_all([spending_df, new_invoices_df])
            .groupBy("customer_id")
            .agg(
                F.max("invoice_date").alias("last_seen"),
                count("invoice_no").alias("frequency"),
                sum_cents("total_price").alias("cents"),
            )
        )

    def commit(self, batch_df, batch_id):
        # Wrap the key in a struct to make it null-safe, since guests have a null customer ID.
        self.totals.upsert(
            batch_df.withColumn("buyer", group_key(["customer_id"])), batch_id
        )
        publish_table(
            rfm.score_totals(self.totals.read()), self.result_root, batch_id=batch_id
        )

    def result(self):
        return read_table(self.spark, self.result_root)
