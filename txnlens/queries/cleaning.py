"""Queries that apply each cleaning tool to a relevant export and replay recorded sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnlens.functions.columns import column_types, is_temporal
from txnlens.functions.numbers import finite_or_null
from txnlens.jobs import replay
from txnlens.jobs.cleaning import publish_distinct_rows
from txnlens.operators import cleaning
from txnlens.operators.cancellations import CancellationRule
from txnlens.operators.scale import union_all
from txnlens.plans import sessions, steps
from txnlens.plans.recipe import Recipe
from txnlens.sources.catalog import load_table, table_export
from txnlens.sources.settings import literal_frame
from txnlens.workspace import scratch_path

_REPLAY_COLUMNS = """
    recipe_id bigint, row_id bigint, product_name string, region string, amount double,
    order_time timestamp_ntz"""


def _apply_filters(df: DataFrame, *filters: steps.Step) -> DataFrame:
    return Recipe(*filters).count(df).rows


def drop_duplicate_rows(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the ledger's distinct rows with their occurrence counts."""
    export = table_export(spark, sf_dir, "ledger_lines")
    return publish_distinct_rows(export, output_dir or scratch_path(spark, "distinct"))


def drop_missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop shop orders missing a required value; ``coupon`` is checked only if it exists."""
    required_cols = ("member_no", "order_no", "order_time", "amount", "coupon")
    return _apply_filters(
        load_table(spark, sf_dir, "shop_orders"), steps.DropMissing(required_cols)
    )


def drop_by_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop cancelled shop orders, samples, refunds and orders from two excluded regions."""
    return _apply_filters(
        load_table(spark, sf_dir, "shop_orders"),
        steps.DropByText("order_status", "equals", "cancelled"),
        steps.DropByText("product_name", "contains", "(sample)"),
        steps.DropByText("order_no", "startswith", "R"),
        steps.DropByText("region", "in_list", " Harrowmere, 北屿,,"),
    )


def drop_by_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop shop orders with out-of-range numbers. Non-numeric values pass the filters."""
    return _apply_filters(
        load_table(spark, sf_dir, "shop_orders"),
        steps.DropByRange("qty", "<=", 0),
        steps.DropByRange("qty", ">=", 1000),
        steps.DropByRange("price", "<", 2),
        steps.DropByRange("price", ">", 1000),
        steps.DropByRange("amount", "==", 0),
    )


def coerce_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse shop order quantities, prices and amounts as numbers."""
    columns = ("qty", "price", "amount")
    orders_df = load_table(spark, sf_dir, "shop_orders").select("row_id", *columns)
    return cleaning.coerce_numeric(orders_df, columns)


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize whitespace in shop order text, uppercasing regions and lowercasing statuses."""
    recipe = Recipe(
        steps.NormalizeText(("member_no", "product_name", "remark")),
        steps.NormalizeText(("region",), "upper"),
        steps.NormalizeText(("order_status",), "lower"),
    )
    return recipe.apply(load_table(spark, sf_dir, "shop_orders")).select(
        "row_id",
        "shop_id",
        "member_no",
        "product_name",
        "region",
        "order_status",
        "remark",
    )


def derive_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each marketplace line's total, discount, list total and paid-to-list price ratio."""
    recipe = Recipe(
        steps.DeriveColumn("total_price", "quantity", "*", "final_unit_price"),
        steps.DeriveColumn("discount", "list_unit_price", "-", "final_unit_price"),
        steps.DeriveColumn("discount", "discount", "*", "quantity"),
        steps.DeriveColumn("list_total", "total_price", "+", "discount"),
        steps.DeriveColumn("paid_ratio", "final_unit_price", "/", "list_unit_price"),
    )
    return recipe.apply(load_table(spark, sf_dir, "market_orders")).select(
        "order_id", "sku_id", "total_price", "discount", "list_total", "paid_ratio"
    )


def drop_cancellation_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop cancellations and their matching sales from the ledger."""
    rule = CancellationRule(invoice="invoice", price="price")
    recipe = Recipe(steps.DropCancellationPairs(rule))
    return recipe.run(load_table(spark, sf_dir, "ledger_lines")).rows


def value_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 300 distinct values of each string column in the shop orders."""
    return cleaning.get_value_candidates(
        load_table(spark, sf_dir, "shop_orders"), "row_id"
    )


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten shop orders in load order, with all values as strings."""
    return cleaning.preview(load_table(spark, sf_dir, "shop_orders"), "row_id")


def recipe_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which recorded actions are valid for shop orders and remain after undo and reset."""
    schema = column_types(load_table(spark, sf_dir, "shop_orders"))
    actions_df = load_table(spark, sf_dir, "recipe_steps")
    return sessions.dry_run(actions_df, schema, "row_id").drop("obstacle")


def recipe_replay(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each recorded session's result, and union their main columns in a common schema."""

    def select_replay_columns(recipe_id: int, result_df: DataFrame) -> DataFrame:
        has_timestamp = is_temporal(result_df.schema["order_time"].dataType)
        return result_df.select(
            lit(recipe_id).alias("recipe_id"),
            col("row_id").try_cast("bigint"),
            cleaning.column_as_text(result_df, "product_name").alias("product_name"),
            cleaning.column_as_text(result_df, "region").alias("region"),
            finite_or_null(cleaning.column_as_number(result_df, "amount")).alias(
                "amount"
            ),
            *(["order_time"] if has_timestamp else []),
        )

    results = replay.replay_sessions(
        table_export(spark, sf_dir, "shop_orders"),
        load_table(spark, sf_dir, "recipe_steps"),
        output_dir or scratch_path(spark, "replay"),
        position="row_id",
    )
    empty_df = literal_frame(spark, [], _REPLAY_COLUMNS)
    return union_all(
        [empty_df, *(select_replay_columns(*result) for result in results.items())]
    )


def recipe_step_audit(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the rows removed or restored by each action, and append the run to the history."""
    return replay.audit_sessions(
        table_export(spark, sf_dir, "shop_orders"),
        load_table(spark, sf_dir, "recipe_steps"),
        f"{output_dir or scratch_path(spark, 'audit')}/cleaning_history",
        position="row_id",
    )
