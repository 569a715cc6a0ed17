"""Streaming jobs that clean order lines."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import bool_or, isnull, lit, struct

from txnlens.operators.cancellations import CancellationRule, match_key_names
from txnlens.operators.cleaning import drop_duplicates, holds
from txnlens.operators.mapping import FieldMapping, to_standard_schema, validate_mapping
from txnlens.operators.scale import join_lookup, union_all
from txnlens.plans.recipe import Recipe
from txnlens.sinks.keyed import KeyedTable
from txnlens.streaming.job import PublishingJob, StreamJob
from txnlens.workspace import materialize

_MATCH = "_cancellation_key"
_UNDONE = "_cancellation_seen"


class CleanLines(StreamJob):
    """Clean raw rows, map them to the standard schema and append each line exactly once.

    The recipe may contain any row-level step, as well as ``DropDuplicates``. ``ConvertDate`` must
    specify the day/month order, since it can't be inferred from an unbounded stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recipe: Recipe,
        mapping: FieldMapping,
        **options
    ):
        super().__init__(spark, root, **options)
        self.recipe = recipe
        self.mapping = mapping

    def transform(self, stream_df):
        cleaned_df = self.recipe.apply(stream_df)
        validate_mapping(cleaned_df.columns, self.mapping)
        return to_standard_schema(cleaned_df, self.mapping)

    def sink(self, writer):
        return writer.format("parquet").option("path", self.result_root)

    def result(self):
        return self.spark.read.parquet(self.result_root)


class UncancelledSales(PublishingJob):
    """Deduplicated sales with no matching cancellation, regardless of arrival order.

    Streaming state tracks whether each (customer, product, price, quantity) key has been cancelled.
    Each batch looks up only its own keys. Cancelled keys are used to delete stored sales and filter
    out incoming ones, so a batch never needs to read the output of earlier batches.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule: CancellationRule = CancellationRule(),
        **options
    ):
        super().__init__(spark, root, **options)
        self.rule = rule
        self.sales = KeyedTable(spark, self.result_root, [_MATCH])

    def transform(self, stream_df):
        keys = match_key_names(stream_df)
        match_key = struct(*keys).alias(_MATCH)
        sales_df = stream_df.filter(~holds(self.rule.is_cancellation(stream_df)))
        key_dfs = [
            self.rule.with_keys(sales_df).select(*keys).dropna(),
            self.rule.undone_keys(stream_df).withColumn(_UNDONE, lit(True)),
        ]
        key_status_df = (
            union_all(key_dfs).groupBy(*keys).agg(bool_or(_UNDONE).alias(_UNDONE))
        )
        new_sales_df = (
            self.rule.with_keys(drop_duplicates(sales_df))
            .select("*", match_key)
            .drop(*keys)
        )
        return union_all(
            [new_sales_df, key_status_df.filter(_UNDONE).select(match_key, _UNDONE)]
        )

    def commit(self, batch_df, batch_id):
        batch_df = materialize(batch_df)
        cancelled_df = batch_df.filter(_UNDONE).select(_MATCH)
        sales_df = batch_df.filter(isnull(_UNDONE))
        uncancelled_df = join_lookup(
            sales_df, cancelled_df, [_MATCH], "left_anti", stored=True, sparse=True
        )
        self.sales.amend(
            add=uncancelled_df.drop(_UNDONE), delete=cancelled_df, batch_id=batch_id
        )

    def result(self):
        return self.sales.read().drop(_MATCH)
