"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from txnlens.functions.calendar import truncate_to_month, format_month
from txnlens.operators.filters import filter_cell_key, match_cells_to_filters
from txnlens.operators.prices import QUARTILES, positive_prices
from txnlens.operators.scale import materialize_with_totals, union_all
from txnlens.sources.settings import literal_frame

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error below 1%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

_DISTINCT_COUNT_COLUMNS = {
    "order": "invoice_no",
    "customer": "customer_id",
    "product": "stock_code",
}


def _build_sketches(
    lines: DataFrame, keys: Sequence[Column | str], entities: Sequence[str]
) -> DataFrame:
    def build_sketch(column: str) -> Column:
        # Hash the values first, since HLL sketches support few types and ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)

    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        *(
            build_sketch(_DISTINCT_COUNT_COLUMNS[entity]).alias(f"{entity}_sketch")
            for entity in entities
        ),
    )


def _estimate_aggregates(entities: Sequence[str]) -> list[Column]:
    merged = {entity: hll_union_agg(f"{entity}_sketch", True) for entity in entities}
    return [
        zeroifnull(F.sum("line_count")).alias("line_count"),
        *(
            hll_sketch_estimate(merged[entity]).alias(f"{entity}_estimate")
            for entity in entities
        ),
    ]


def estimate_distinct_kpis(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month.

    The overall 'all' row is computed by merging the monthly sketches.
    """
    entities = list(_DISTINCT_COUNT_COLUMNS)
    monthly_sketches = _build_sketches(
        lines, [truncate_to_month("invoice_date").alias("month")], entities
    )
    periods = explode(array_compact(array(format_month(col("month")), lit("all"))))
    total_placeholder = literal_frame(
        lines.sparkSession, [{"sales_month": "all"}], "sales_month string"
    )
    summaries = union_all(
        [monthly_sketches.withColumn("sales_month", periods), total_placeholder]
    )
    return summaries.groupBy("sales_month").agg(*_estimate_aggregates(entities))


def filter_summaries(lines: DataFrame) -> DataFrame:
    """Build sketches per month and country, including nulls, that can be merged for any filter."""
    month = truncate_to_month("invoice_date").cast("timestamp_ntz").alias("month")
    return _build_sketches(lines, [month, "country"], ["order", "customer"])


def estimate_filter_counts(summaries: DataFrame, filters: DataFrame) -> DataFrame:
    """Estimate line, order and customer counts per filter using only ``filter_summaries`` output."""
    cells = summaries.select(
        "*", filter_cell_key(summaries.columns, date_column="month")
    )
    matched = union_all(
        [match_cells_to_filters(cells, filters), filters.select("filter_id")]
    )
    return matched.groupBy("filter_id").agg(
        *_estimate_aggregates(["order", "customer"])
    )


def approx_price_quartiles(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate price quartiles. Each is an observed price with a rank error of at most 0.1%."""
    quartiles = percentile_approx("price", list(QUARTILES.values()), RANK_ACCURACY)
    return (
        positive_prices(lines, by)
        .groupBy(*by)
        .agg(
            count("*").alias("line_count"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def find_heavy_hitters(
    lines: DataFrame, min_share: float = 0.005, buckets: int = 2**15
) -> DataFrame:
    """Find products with at least ``min_share`` of units sold, without aggregating every product.

    The first pass sums units into a fixed number of hash buckets. A heavy hitter must fall in a
    heavy bucket, of which there are at most ``1 / min_share``. The second pass aggregates only the
    products in those buckets, so the results are exact (Fang et al., "Computing Iceberg Queries
    Efficiently", 1998).
    """
    sales = lines.filter("stock_code IS NOT NULL AND quantity > 0").select(
        "stock_code",
        "quantity",
        pmod(xxhash64("stock_code"), lit(buckets)).alias("bucket"),
    )
    bucket_totals = sales.groupBy("bucket").agg(F.sum("quantity").alias("units"))
    is_heavy = col("units") / col("all_units") >= min_share
    heavy_buckets = materialize_with_totals(
        bucket_totals, (), {"all_units": F.sum("units")}
    ).filter(is_heavy)
    return (
        sales.join(broadcast(heavy_buckets), "bucket")
        .groupBy("stock_code", "all_units")
        .agg(F.sum("quantity").alias("units"))
        .filter(is_heavy)
        .select("stock_code", col("units").alias("quantity_estimate"), "all_units")
    )
