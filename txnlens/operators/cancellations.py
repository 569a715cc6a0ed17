"""Remove cancellations and the sales they reverse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_subtract, when

from txnlens.functions.columns import is_numeric, named, unique_column_name
from txnlens.operators.cleaning import holds, column_as_number, column_as_text
from txnlens.operators.scale import group_key, join_lookup


def match_key_names(df: DataFrame) -> list[str]:
    """Return names for the temporary join key columns that don't collide with those in ``df``."""
    return [
        unique_column_name(df, base)
        for base in ("customer", "product", "price", "quantity")
    ]


@dataclass(frozen=True)
class CancellationRule:
    """The columns that identify a sale, and the invoice prefix that marks a cancellation.

    A cancellation reverses every row with the same customer, product and price and the opposite
    quantity, regardless of date. Matching is not one-to-one, and nulls never match.
    ``within`` lists the columns that scope customer IDs, such as a shop ID.
    """

    invoice: str = "invoice_no"
    customer: str = "customer_id"
    product: str = "stock_code"
    price: str = "unit_price"
    quantity: str = "quantity"
    prefix: str = "C"
    within: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.invoice,
            self.customer,
            self.product,
            self.price,
            self.quantity,
            *self.within,
        )

    def is_cancellation(self, df: DataFrame) -> Column:
        """Test for the cancellation prefix. Null invoices yield null to allow predicate pushdown."""
        return column_as_text(df, self.invoice).startswith(self.prefix.strip())

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the join key columns named by ``match_key_names``."""
        is_numeric_quantity = is_numeric(df.schema[self.quantity].dataType)
        quantity = (
            named(self.quantity)
            if is_numeric_quantity
            else column_as_number(df, self.quantity)
        )
        customer = named(self.customer)
        if self.within:
            customer = when(
                customer.isNotNull(), group_key([*self.within, self.customer])
            )
        key_exprs = (customer, named(self.product), named(self.price), quantity)
        return df.withColumns(dict(zip(match_key_names(df), key_exprs)))

    def undone_keys(self, df: DataFrame) -> DataFrame:
        """Return the join keys of the sales reversed by the cancellations in ``df``."""
        keys_df = self.with_keys(df.filter(self.is_cancellation(df))).select(
            *match_key_names(df)
        )
        quantity_field = keys_df.schema[-1]
        negated = try_subtract(lit(0), quantity_field.name).try_cast(
            quantity_field.dataType
        )
        return keys_df.withColumn(quantity_field.name, negated).dropna()


def flag_cancellation_pairs(
    df: DataFrame,
    rule: CancellationRule,
    flag_col: str,
    cancellation_filter: Column | str = "true",
) -> DataFrame:
    """Flag all cancellations, plus the sales reversed by those matching ``cancellation_filter``."""
    reversed_keys_df = (
        rule.undone_keys(df.filter(cancellation_filter))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    flagged_df = join_lookup(
        rule.with_keys(df), reversed_keys_df, match_key_names(df), sparse=True
    )
    is_cancelled = holds(col(flag_col) | rule.is_cancellation(df))
    return flagged_df.drop(*match_key_names(df)).withColumn(flag_col, is_cancelled)


def drop_cancellation_pairs(
    df: DataFrame, rule: CancellationRule = CancellationRule()
) -> DataFrame:
    """Drop cancellations and the sales they reverse."""
    # Avoid an anti join: Spark would push it below earlier steps and recompute them in its keys.
    flag_col = unique_column_name(df, "cancelled")
    return (
        flag_cancellation_pairs(df, rule, flag_col)
        .filter(~col(flag_col))
        .drop(flag_col)
    )
