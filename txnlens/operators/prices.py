"""Unit price distribution over line items with a finite, positive price.

``copies`` names an optional weight column holding the number of line items each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from txnlens.operators.scale import materialize_with_totals, running_total

HISTOGRAM_BINS = 49
QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}


def positive_prices(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    price = col("price")
    prices = lines.select(*by, col("unit_price").cast("double").alias("price"))
    return prices.filter((price > 0) & (price < float("inf")))


def _count_by_price(
    lines: DataFrame, by: Sequence[str], copies: str | None
) -> DataFrame:
    """Pre-aggregate to line counts per distinct price, reducing the rows processed downstream."""
    grouped_prices = positive_prices(lines, [*by, copies] if copies else by).groupBy(
        *by, "price"
    )
    return grouped_prices.agg(F.sum(copies or lit(1)).alias("count"))


def price_quartiles(
    lines: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute exact quartiles per group, interpolating linearly between adjacent prices.

    Spark's ``percentile`` buffers every distinct value in a single task. Instead, this uses a
    cumulative count to find each distinct price's rank range and keeps only the target ranks.
    """
    counts = materialize_with_totals(
        _count_by_price(lines, by, copies), by, {"_all": F.sum("count")}
    )
    cumulative_counts = running_total(counts, "price", col("count"), "_through", by)

    def get_price_at_rank(rank: Column) -> Column:
        contains_rank = (col("_through") - col("count") <= rank) & (
            rank < col("_through")
        )
        return F.max(when(contains_rank, col("price")))

    def compute_quantile(p: float) -> Column:
        rank = (col("_all") - 1) * p
        lower = get_price_at_rank(floor(rank))
        upper = get_price_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank % 1)

    return cumulative_counts.groupBy(*by).agg(
        zeroifnull(F.max("_all")).alias("line_count"),
        *(compute_quantile(p).alias(name) for name, p in QUARTILES.items()),
    )


def price_histogram(
    lines: DataFrame,
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
    copies: str | None = None,
) -> DataFrame:
    """Count line items in log-spaced bins from min to max price, or one bin if they are equal."""

    def build_edge_sql(k: str) -> str:
        t = f"({k}) / {bins}"
        return f"""CASE WHEN {k} >= {bins} THEN hi
                        WHEN hi / lo < double('inf') THEN lo * pow(hi / lo, {t})
                        ELSE pow(lo, 1 - {t}) * pow(hi, {t}) END"""

    counts_with_bounds = materialize_with_totals(
        _count_by_price(lines, by, copies),
        by,
        {"lo": F.min("price"), "hi": F.max("price")},
    )
    # Use logarithms only to find the nearest edge, then compare against it to assign the bin.
    # This keeps the counts consistent with the output edges despite floating-point rounding.
    nearest_edge = f"int(rint({bins} * zeroifnull(try_divide(ln(price) - ln(lo), ln(hi) - ln(lo)))))"
    bin_no = f"least({bins}, _edge + if(price >= {build_edge_sql('_edge')}, 1, 0))"
    return (
        counts_with_bounds.withColumn("_edge", expr(nearest_edge))
        .groupBy(*by, "lo", "hi", expr(bin_no).alias("bin_no"))
        .agg(F.sum("count").alias("_lines"))
        .groupBy(*by, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin_no", "_lines"))).alias("_bins"))
        .withColumn("bin_no", explode(expr(f"sequence(1, if(lo = hi, 1, {bins}))")))
        .select(
            *by,
            "bin_no",
            expr(build_edge_sql("bin_no - 1")).alias("lower_edge"),
            expr(build_edge_sql("bin_no")).alias("upper_edge"),
            zeroifnull(try_element_at("_bins", "bin_no")).alias("line_count"),
        )
    )
