"""Incrementally merge overlapping exports into a history table and a customer table.

A resent invoice replaces all of its earlier lines, so merges are idempotent: merging an export
twice, or retrying after an interruption, produces the same tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from txnlens.fields import FIELD_COLUMNS, NUMERIC_FIELDS, STANDARD_COLUMNS
from txnlens.functions.columns import is_temporal
from txnlens.functions.money import sum_cents
from txnlens.operators import rfm
from txnlens.operators.mapping import (
    FieldMapping,
    require_analysis_ready,
    suggest_mapping,
    to_standard_schema,
    validate_mapping,
)
from txnlens.plans.recipe import Recipe
from txnlens.plans.steps import ConvertDate, DropDuplicates, DropMissing
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import publish_table
from txnlens.sources.exports import Export


def prepare_invoice_lines(
    export: Export, mapping: FieldMapping | None = None
) -> DataFrame:
    """Map to all nine standard columns, dropping duplicates and rows with no invoice number."""
    raw_df = export.rows
    mapping = mapping or suggest_mapping(raw_df.columns)
    validate_mapping(raw_df.columns, mapping)
    invoice_key = (mapping["InvoiceNo"],)
    recipe = Recipe(DropMissing(invoice_key), DropDuplicates(cluster_by=invoice_key))
    if not is_temporal(raw_df.schema[mapping["InvoiceDate"]].dataType):
        recipe = recipe.then(ConvertDate(mapping["InvoiceDate"]))
    lines_df = require_analysis_ready(
        to_standard_schema(recipe.apply(raw_df), mapping), "rfm"
    )
    missing_columns = {
        column: lit(None).cast("double" if field in NUMERIC_FIELDS else "string")
        for field, column in FIELD_COLUMNS.items()
        if column not in lines_df.columns
    }
    return lines_df.withColumns(missing_columns).select(*STANDARD_COLUMNS)


class LineHistory:
    """Invoice lines from all merged exports, keeping the latest version of each invoice."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["invoice_no"])

    def merge(self, export: Export, mapping: FieldMapping | None = None) -> None:
        """Upsert an export. Only its own lines are written, cast to the history table's schema."""
        lines_df = prepare_invoice_lines(export, mapping).withColumn(
            "source_table", lit(export.name)
        )
        self.table.merge(self.table.conform(lines_df))

    def lines(self) -> DataFrame:
        return self.table.read()


class CustomerLedger:
    """Totals per invoice and customer: the minimum state needed to replace a resent invoice."""

    def __init__(self, spark: SparkSession, root: str):
        self.invoices = KeyedTable(spark, f"{root}/invoices", ["invoice_no"])
        self.customers_root = f"{root}/customers"

    def merge(self, export: Export, mapping: FieldMapping | None = None) -> None:
        """Upsert an export's invoices without rereading earlier exports."""
        totals_df = (
            prepare_invoice_lines(export, mapping)
            .groupBy("invoice_no", "customer_id")
            .agg(
                F.max("invoice_date").alias("last_seen"),
                sum_cents("total_price").alias("cents"),
            )
        )
        self.invoices.upsert(self.invoices.conform(totals_df))

    def rescore(self) -> DataFrame:
        """Recompute and publish all RFM segments using the current latest date and means."""
        totals_df = (
            self.invoices.read()
            .groupBy("customer_id")
            .agg(
                F.max("last_seen").alias("last_seen"),
                count("*").alias("frequency"),
                F.sum("cents").alias("cents"),
            )
        )
        return publish_table(rfm.score_totals(totals_df), self.customers_root)
