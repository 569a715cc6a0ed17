"""Product aggregates, best-seller rankings and display labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from txnlens.errors import NotReadyError
from txnlens.functions.money import from_cents, sum_cents
from txnlens.functions.text import strip
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.prices import price_quartiles
from txnlens.operators.scale import group_key, join_lookup, combine_metrics, top_n
from txnlens.workspace import materialize

TOP_N = 10
RANKINGS = ("quantity", "revenue")


def product_key(columns: Sequence[str]) -> str:
    """Return the product key column: ``stock_code`` if present, otherwise ``description``."""
    for key in ("stock_code", "description"):
        if key in columns:
            return key
    raise NotReadyError(
        "products need StockCode or Description; add either to the mapping"
    )


def _has_integer_quantity(lines: DataFrame) -> bool:
    """Check for an integer ``quantity``. Other types are summed in hundredths, like money."""
    return isinstance(lines.schema["quantity"].dataType, IntegralType)


def _units_to_quantity(lines: DataFrame, units: Column) -> Column:
    return zeroifnull(units) if _has_integer_quantity(lines) else from_cents(units)


def summed_quantity(lines: DataFrame) -> Column:
    """Return an aggregate expression that sums ``quantity`` when rolling up line items."""
    return (
        F.sum("quantity")
        if _has_integer_quantity(lines)
        else sum_cents("quantity") / 100
    )


def _aggregate_by_product(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate like ``product_totals``, but keep unrounded ``_units`` for further aggregation."""
    units = F.sum("quantity") if _has_integer_quantity(lines) else sum_cents("quantity")
    return lines.groupBy(*by, col(product_key(lines.columns)).alias("product")).agg(
        units.alias("_units"), from_cents(sum_cents("total_price")).alias("revenue")
    )


def product_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``quantity`` and ``revenue`` per ``product``, keeping null keys as their own group."""
    quantity = _units_to_quantity(lines, col("_units")).alias("quantity")
    return _aggregate_by_product(lines, by).select(*by, "product", quantity, "revenue")


def _ranking_order(metric_col: str) -> list[Column]:
    return [desc(metric_col), asc("product")]


def top_products(
    totals: DataFrame, metric_col: str, n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` of ``product_totals`` by quantity or revenue.

    Ties are broken by ascending product key.
    """
    return top_n(
        totals.filter("product IS NOT NULL"), n, _ranking_order(metric_col), by
    )


def best_sellers(
    totals: DataFrame, n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Rank ``product_totals`` by both quantity and revenue in a single pass.

    The result is in long format, with ``ranking``, ``rank_no`` and ``figure`` columns.
    """
    metric_structs = ", ".join(
        f"struct('{r}' AS ranking, double({r}) AS figure)" for r in RANKINGS
    )
    unpivoted_df = totals.filter("product IS NOT NULL").selectExpr(
        "*", f"inline(array({metric_structs}))"
    )
    return rank_by_metric(unpivoted_df.drop(*RANKINGS), n, by)


def rank_by_metric(
    metrics_df: DataFrame, n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``figure`` for each ``ranking``.

    Ties are broken by ascending product key.
    """
    return top_n(metrics_df, n, _ranking_order("figure"), [*by, "ranking"])


def with_labels(
    ranked_df: DataFrame,
    lines: DataFrame,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Add a ``label`` column: the product's most frequent description, falling back to its code.

    Descriptions are trimmed, blanks are ignored, and ties are broken lexicographically. As the
    widest column, they are read in a second scan and shuffled only for the ranked products.
    ``copies`` names an optional weight column holding the number of line items per row.
    """
    product_code = col("product").cast("string")
    if not {"stock_code", "description"} <= set(lines.columns):
        return ranked_df.withColumn("label", product_code)
    join_key = group_key([*by, "product"]) if by else col("product")
    ranked_df = materialize(ranked_df.withColumn("_key", join_key))
    descriptions = lines.withColumn("product", col("stock_code")).select(
        join_key.alias("_key"),
        col("description").cast("string"),
        *filter(None, [copies]),
    )
    name = col("_name")
    labels = (
        join_lookup(
            descriptions, ranked_df.select("_key"), ["_key"], "left_semi", stored=True
        )
        .groupBy("_key", strip(col("description")).alias("_name"))
        .agg(F.sum(copies or lit(1)).alias("count"))
        .groupBy("_key")
        .agg(
            F.min(when(name != "", struct(-col("count"), name)))["_name"].alias("label")
        )
    )
    labelled_df = ranked_df.join(labels, "_key", "left").drop("_key")
    return labelled_df.withColumn("label", coalesce("label", product_code))


def labelled_best_sellers(
    lines: DataFrame, n: int = TOP_N, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Build the quantity and revenue rankings from line items and add product labels."""
    return with_labels(
        best_sellers(product_totals(lines, by), n, by), lines, by, copies
    )


def top_list_facts(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top product, row count and total for each ranking in ``labelled_best_sellers``."""
    return rankings.groupBy(*by, "ranking").agg(
        min_by("label", "rank_no").alias("champion"),
        F.max("figure").alias("champion_figure"),
        count("*").cast("int").alias("list_length"),
        from_cents(sum_cents("figure")).alias("list_total"),
    )


def product_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the product count, units sold, median price and top product by revenue."""
    top_product = F.min(
        when(isnotnull("product"), struct(-col("revenue"), "product", "revenue"))
    )
    metrics_df = (
        _aggregate_by_product(require_analysis_ready(lines, "product"), by)
        .groupBy(*by)
        .agg(
            count("product").alias("product_count"),
            _units_to_quantity(lines, F.sum("_units")).alias("total_quantity"),
            top_product["product"].alias("product"),
            zeroifnull(top_product["revenue"]).alias("best_revenue"),
        )
    )
    median_df = price_quartiles(lines, by).select(*by, "median_price")
    return combine_metrics([with_labels(metrics_df, lines, by), median_df], by).select(
        *by,
        "product_count",
        "total_quantity",
        zeroifnull("median_price").alias("median_price"),
        col("label").alias("best_product"),
        "best_revenue",
    )
