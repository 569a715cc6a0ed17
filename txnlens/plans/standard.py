"""Built-in recipes and field mappings for the three supported export types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, when

from txnlens.functions.columns import unique_column_name
from txnlens.operators.cancellations import CancellationRule
from txnlens.operators.mapping import FieldMapping
from txnlens.plans.recipe import Recipe
from txnlens.plans.steps import (
    CoerceNumeric,
    ConvertDate,
    DeriveColumn,
    DropByRange,
    DropByText,
    DropCancellationPairs,
    DropDuplicates,
    DropMissing,
    ExpectColumn,
    ExpectNoDuplicates,
    ExpectPositive,
    ExpectTimestamp,
    NormalizeText,
)


def _retail_cancellation_rule(mapping: FieldMapping) -> CancellationRule:
    fields = ("InvoiceNo", "CustomerID", "StockCode", "UnitPrice", "Quantity")
    return CancellationRule(*(mapping.get(field) or field for field in fields))


def retail_recipe(mapping: FieldMapping, free_form_dates: bool = False) -> Recipe:
    """Build the six-step recipe for wholesale invoice lines, using the columns in ``mapping``."""
    rule = _retail_cancellation_rule(mapping)
    date_col = mapping.get("InvoiceDate") or "InvoiceDate"
    return Recipe(
        DropDuplicates(cluster_by=(rule.invoice,)),
        DropMissing((rule.customer, rule.invoice, date_col, rule.quantity, rule.price)),
        DropCancellationPairs(rule),
        DropByRange(rule.quantity, "<=", 0),
        DropByRange(rule.price, "<=", 0),
        ConvertDate(date_col, free_form=free_form_dates),
    )


# Drop reasons for the first five steps of the retail recipe, in step order.
_DROP_REASONS = (
    "duplicate",
    "missing_value",
    "cancelled_sale",
    "quantity_not_positive",
    "price_not_positive",
)


def get_retail_rejects(raw_df: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Return the rows removed by the retail recipe, with raw values and a ``drop_reason``."""
    step_col = unique_column_name(raw_df, "step_no")
    removed_df = (
        retail_recipe(mapping).without(ConvertDate).removed_rows(raw_df, step_col)
    )
    reason = element_at(lit(list(_DROP_REASONS)), col(step_col))
    is_cancellation = (reason == "cancelled_sale") & _retail_cancellation_rule(
        mapping
    ).is_cancellation(raw_df)
    rejects_df = removed_df.withColumn(
        "drop_reason", when(is_cancellation, "cancellation").otherwise(reason)
    )
    return rejects_df.drop(step_col)


# Marketplace order lines, where gifts have a zero price. A quality check follows each step.
MARKET_RECIPE = Recipe(
    DropDuplicates(),
    ExpectNoDuplicates(),
    DropByRange("final_unit_price", "<=", 0),
    ExpectPositive("final_unit_price"),
    ConvertDate("order_time"),
    ExpectTimestamp("order_time"),
    DeriveColumn("total_price", "quantity", "*", "final_unit_price"),
    ExpectColumn("total_price"),
)
# Streaming variant: filter gifts first to keep them out of the deduplication state, and set the
# day/month order explicitly.
MARKET_STREAM_RECIPE = Recipe(
    DropByRange("final_unit_price", "<=", 0),
    DropDuplicates(),
    ConvertDate("order_time", day_first=False),
    DeriveColumn("total_price", "quantity", "*", "final_unit_price"),
)
MARKET_MAPPING = {
    "CustomerID": "user_id",
    "InvoiceNo": "order_id",
    "InvoiceDate": "order_time",
    "Quantity": "quantity",
    "UnitPrice": "final_unit_price",
    "StockCode": "sku_id",
    "TotalPrice": "total_price",
}


def shop_recipe(free_form_dates: bool = False) -> Recipe:
    """Build the recipe for combined all-string shop exports, inferring day/month order per shop."""
    return Recipe(
        NormalizeText(),
        DropDuplicates(position="row_id", cluster_by=("shop_id",)),
        DropByText("order_status", "in_list", ("cancelled", "已取消")),
        CoerceNumeric(("qty", "price", "amount")),
        ConvertDate("order_time", by=("shop_id",), free_form=free_form_dates),
        DropMissing(("member_no", "order_no", "order_time", "amount")),
    )


SHOP_RECIPE = shop_recipe()
SHOP_MAPPING = {
    "CustomerID": "member_no",
    "InvoiceNo": "order_no",
    "InvoiceDate": "order_time",
    "Quantity": "qty",
    "UnitPrice": "price",
    "Description": "product_name",
    "Country": "region",
    "TotalPrice": "amount",
}

# Standardized lines from uploaded files, cleaned per shop. Refund invoice numbers start with R.
UPLOAD_RECIPE = Recipe(
    DropDuplicates(),
    DropMissing(("customer_id", "invoice_no", "invoice_date", "total_price")),
    DropCancellationPairs(
        CancellationRule(product="product", prefix="R", within=("shop_id",))
    ),
    DropByRange("quantity", "<=", 0),
    DropByRange("unit_price", "<=", 0),
)
