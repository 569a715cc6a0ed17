"""Catalog of the known Parquet tables in a data directory, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.fields import FIELD_COLUMNS
from txnlens.operators.mapping import to_standard_schema
from txnlens.sources.exports import Export, nullify_nonfinite

SCHEMAS = {
    # A wholesaler's invoice lines, and a later export with different column names and string dates.
    "ledger_lines": """
        invoice string, stock_code string, description string, quantity bigint,
        invoice_date timestamp_ntz, price double, customer_id bigint, country string""",
    "invoice_lines": """
        invoice_no string, stock_code string, description string, quantity bigint,
        invoice_date string, unit_price double, customer_id bigint, country string""",
    # A marketplace's order lines, without product names or line totals.
    "market_orders": """
        order_id string, user_id string, sku_id string, order_date string, order_time string,
        quantity bigint, list_unit_price double, final_unit_price double, depot string""",
    # The union of many small shops' exports, with every exported value stored as a string.
    "shop_orders": """
        row_id bigint, shop_id bigint, order_no string, member_no string, order_time string,
        product_name string, qty string, price string, amount string, region string,
        order_status string, remark string""",
    "upload_files": """
        file_id bigint, shop_id bigint, file_name string, uploaded_at timestamp_ntz,
        file_bytes binary""",
    # User configuration tables.
    "mapping_choices": "file_id bigint, standard_field string, source_column string",
    "field_aliases": "alias_name string, standard_field string, alias_rank int",
    "recipe_steps": """
        recipe_id bigint, step_no int, tool string, column_names array<string>, op string,
        argument string""",
    "saved_filters": "filter_id bigint, from_month date, to_month date, country string",
}

# Standard field to source column mappings for the wholesaler's exports; neither has a line total.
INVOICE_MAPPING = {
    field: name for field, name in FIELD_COLUMNS.items() if field != "TotalPrice"
}
LEDGER_MAPPING = INVOICE_MAPPING | {"InvoiceNo": "invoice", "UnitPrice": "price"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory), replacing NaN and infinities with null."""
    return nullify_nonfinite(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def table_export(spark: SparkSession, data_dir: str, name: str) -> Export:
    """Load a table as an ``Export`` for use as a job's source."""
    return Export(
        name, load_table(spark, data_dir, name), table_path(data_dir, name), "PARQUET"
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``ledger_lines`` in the standard schema without cleaning it.

    Duplicates, guest orders and cancellations are retained.
    """
    return to_standard_schema(
        load_table(spark, data_dir, "ledger_lines"), LEDGER_MAPPING
    )
