"""Build and publish per-shop reports from uploaded files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, lit

from txnlens.fields import FIELDS, STANDARD_COLUMNS
from txnlens.jobs.ingest import (
    get_latest_accepted_files,
    parse_and_validate_uploads,
    load_log,
)
from txnlens.operators.charts import PRODUCT_CHARTS, build_chart_points
from txnlens.operators.mapping import NO_ALIASES, Aliases
from txnlens.operators.scale import join_lookup, with_group_totals
from txnlens.operators.upload_mapping import standardize_uploads
from txnlens.plans.recipe import CleaningLog, Recipe
from txnlens.plans.standard import UPLOAD_RECIPE
from txnlens.session import run_concurrently
from txnlens.sinks.tables import VersionLog, write_parquet, write_scratch
from txnlens.workspace import materialize

logger = logging.getLogger(__name__)

_PRODUCT_FIELDS = ("Quantity", "UnitPrice", "StockCode", "Description")
_MISSING_FIELDS_SQL = """array_compact(array(
    if(Quantity, NULL, 'Quantity'),
    if(UnitPrice, NULL, 'UnitPrice'),
    if(StockCode OR Description, NULL, 'StockCode|Description')))"""


@dataclass(frozen=True)
class ShopReports:
    """All shops' chart ``points``, ``omitted`` charts with reasons, and load and cleaning logs."""

    points: DataFrame
    omitted: DataFrame
    load_log: DataFrame
    cleaning_log: CleaningLog


def publish_upload_reports(
    uploads_df: DataFrame,
    root: str,
    choices: DataFrame | None = None,
    aliases: Aliases = NO_ALIASES,
    recipe: Recipe = UPLOAD_RECIPE,
) -> ShopReports:
    """Publish ``points``, ``omitted`` and ``load_log``, atomically replacing the previous version.

    The latest accepted versions of a shop's files are combined, then cleaned and analysed
    independently of other shops. The recipe receives the standard columns, ``shop_id`` and
    ``product``: the stock code if any of the shop's files has codes, otherwise the description. A
    shop that lacks quantities, prices or products gets only the customer and sales charts.
    """
    spark = uploads_df.sparkSession
    parsed_df = parse_and_validate_uploads(uploads_df, choices, aliases)
    files_df = _with_shop_fields(materialize(get_latest_accepted_files(parsed_df)))
    lines_df = standardize_uploads(
        join_lookup(
            parsed_df, files_df.drop("shop_id"), ["file_id"], "inner", stored=True
        ),
        ("shop_id", "has_codes", "has_products"),
    ).select(
        "shop_id",
        "has_codes",
        "has_products",
        *STANDARD_COLUMNS,
        expr("if(has_codes, stock_code, description) AS product"),
    )
    run = recipe.run(lines_df, lambda df: write_scratch(_prepare_chart_lines(df)))
    points_df = build_chart_points(run.rows, ["shop_id"]).sortWithinPartitions(
        "chart", "shop_id"
    )
    omitted_df = (
        files_df.filter("NOT has_products")
        .select(
            "shop_id",
            explode(lit(list(PRODUCT_CHARTS))).alias("chart"),
            "missing_fields",
        )
        .distinct()
    )
    with VersionLog(spark, root).publish() as path:
        write_tasks = [
            lambda: write_parquet(points_df, f"{path}/points", ["chart"]),
            lambda: write_parquet(omitted_df, f"{path}/omitted"),
            lambda: write_parquet(load_log(parsed_df), f"{path}/load_log"),
        ]
        reports = ShopReports(*run_concurrently(spark, write_tasks), run.log)
    logger.info(
        "published all shops' reports, their omitted charts and the load log to %s",
        path,
    )
    return reports


def _with_shop_fields(files_df: DataFrame) -> DataFrame:
    """Annotate each file with the product field coverage across all of its shop's files."""
    mapped_flags = {
        f: bool_or(col("sources")[FIELDS.index(f)].isNotNull()) for f in _PRODUCT_FIELDS
    }
    return materialize(
        with_group_totals(files_df, ["shop_id"], mapped_flags).selectExpr(
            "file_id",
            "shop_id",
            "StockCode AS has_codes",
            f"{_MISSING_FIELDS_SQL} AS missing_fields",
            f"size({_MISSING_FIELDS_SQL}) = 0 AS has_products",
        )
    )


def _prepare_chart_lines(lines_df: DataFrame) -> DataFrame:
    """Select the chart inputs, nulling product and price for shops with missing product fields.

    Lines without a product or price don't contribute to the product charts.
    """
    return lines_df.selectExpr(
        "shop_id",
        "customer_id",
        "invoice_no",
        "invoice_date",
        "quantity",
        "total_price",
        "if(has_products, unit_price, NULL) AS unit_price",
        "if(has_products, product, NULL) AS stock_code",
        "if(has_codes, description, NULL) AS description",
    )
