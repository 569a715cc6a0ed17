"""Filter a standardized table by month range and country.

A single filter is a ``LineFilter``. Saved filters are stored in a table and joined to the data's
*cells*: (month, country) buckets whose line items all match the same filters.
"""

import calendar
import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    year,
    zeroifnull,
)

from txnlens.errors import FilterError
from txnlens.functions.calendar import format_month
from txnlens.operators.scale import join_lookup, running_total, union_all
from txnlens.sources.settings import literal_frame
from txnlens.workspace import materialize_and_measure

logger = logging.getLogger(__name__)

FILTER_SCHEMA = "filter_id bigint, from_month date, to_month date, country string"


@dataclass(frozen=True)
class LineFilter:
    """A month range and country filter. The day of month is ignored; None disables a condition.

    The last month ends at exactly 23:59:59; later fractions of that second are excluded.
    """

    from_month: date | None = None
    to_month: date | None = None
    country: str | None = None

    @property
    def is_valid(self) -> bool:
        if self.from_month is None or self.to_month is None:
            return True
        return self.from_month.replace(day=1) <= self.to_month

    def condition(self, columns: Sequence[str]) -> Column:
        """Build a predicate that supports pushdown, skipping conditions on missing columns."""
        if not self.is_valid:
            raise FilterError(f"{self.from_month:%Y-%m} is after {self.to_month:%Y-%m}")
        conditions = []
        if self.from_month and "invoice_date" in columns:
            start_date = self.from_month.replace(day=1)
            conditions.append(
                col("invoice_date") >= expr(f"TIMESTAMP_NTZ '{start_date} 00:00:00'")
            )
        if self.to_month and "invoice_date" in columns:
            _, days_in_month = calendar.monthrange(
                self.to_month.year, self.to_month.month
            )
            end_date = self.to_month.replace(day=days_in_month)
            conditions.append(
                col("invoice_date") <= expr(f"TIMESTAMP_NTZ '{end_date} 23:59:59'")
            )
        if self.country is not None and "country" in columns:
            conditions.append(col("country") == self.country)
        return reduce(operator.and_, conditions, lit(True))


def create_filter_table(
    spark: SparkSession, filters: Mapping[int, LineFilter]
) -> DataFrame:
    """Create a DataFrame of saved filters from a mapping of filter ID to filter."""
    rows = (
        {"filter_id": filter_id, **asdict(line_filter)}
        for filter_id, line_filter in filters.items()
    )
    return literal_frame(spark, rows, FILTER_SCHEMA)


def active_rows(lines: DataFrame, line_filter: LineFilter) -> DataFrame:
    """Return the line items that match the filter."""
    return lines.filter(line_filter.condition(lines.columns))


def _month_index(date_col: Column | str) -> Column:
    return year(date_col) * 12 + month(date_col)


def _has_valid_month_range() -> Column:
    return coalesce(_month_index("from_month") <= _month_index("to_month"), lit(True))


def _drop_inapplicable_conditions(
    filters_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set filter conditions to null when their target column is not in ``columns``."""
    target_cols = {
        "from_month": "invoice_date",
        "to_month": "invoice_date",
        "country": "country",
    }
    inapplicable_cols = [
        name for name, target in target_cols.items() if target not in columns
    ]
    return filters_df.withColumns(
        {c: lit(None).cast(filters_df.schema[c].dataType) for c in inapplicable_cols}
    )


def get_applicable_filters(filters_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Log and drop filters with reversed month ranges, and clear conditions on missing columns."""
    for invalid_filter in filters_df.filter(
        ~_has_valid_month_range()
    ).toLocalIterator():
        logger.warning(
            "filter %s is refused: its first month is after its last",
            invalid_filter.filter_id,
        )
    return _drop_inapplicable_conditions(
        filters_df.filter(_has_valid_month_range()), lines.columns
    )


def push_down_filter_bounds(lines: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Prune rows outside the combined bounds of all filters using predicate pushdown."""

    def build_bound_sql(agg_func: str, column: str) -> str:
        return f"if(every({column} IS NOT NULL), {agg_func}({column}), NULL)"

    min_month, max_month, min_country, max_country = filters_df.selectExpr(
        build_bound_sql("min", "from_month"),
        build_bound_sql("max", "to_month"),
        build_bound_sql("min", "country"),
        build_bound_sql("max", "country"),
    ).first()
    lines = active_rows(lines, LineFilter(min_month, max_month))
    return (
        lines
        if min_country is None
        else lines.filter(col("country").between(min_country, max_country))
    )


def filter_cell_key(
    columns: Sequence[str], date_column: str = "invoice_date"
) -> Column:
    """Build the ``cell`` key. Periods are even within a month and odd after its final 23:59:59."""
    timestamp = (
        col(date_column) if date_column in columns else lit(None).cast("timestamp_ntz")
    )
    period = _month_index(timestamp) + _month_index(
        timestamp + expr("INTERVAL '0.999999' SECOND")
    )
    country = col("country") if "country" in columns else lit(None)
    return struct(
        period.alias("period"), country.cast("string").alias("country")
    ).alias("cell")


def match_cells_to_filters(cells_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return one row per cell and matching filter ID. Expects distinct ``cell`` values."""
    # A cell matches filters on its own country or on no country; structs make the join null-safe.
    cell_country = col("cell.country")
    period = col("cell.period")
    join_keys = (
        struct(country.alias("country"))
        for country in (cell_country, lit(None).cast("string"))
    )
    ranges_df = filters_df.select(
        "filter_id",
        struct("country").alias("_asked"),
        (2 * _month_index("from_month")).alias("_first"),
        (2 * _month_index("to_month")).alias("_last"),
    )
    return (
        cells_df.withColumn("_asked", explode(array_distinct(array(*join_keys))))
        .join(ranges_df, "_asked")
        .filter(isnull("_first") | (period >= col("_first")))
        .filter(isnull("_last") | (period <= col("_last")))
        .drop("_asked", "_first", "_last")
    )


def match_rows_to_filters(df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row once per matching filter ID. Expects materialized rows with a ``cell``."""
    matches_df = match_cells_to_filters(df.select("cell").distinct(), filters_df)
    return join_lookup(df, matches_df, ["cell"], "inner").drop("cell")


def count_selected_lines(cells_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute each filter's ``active_rows`` by summing ``line_count`` over its matching cells."""
    cell_counts_df = cells_df.groupBy("cell").agg(
        F.sum("line_count").alias("line_count")
    )
    matches_df = union_all(
        [
            match_cells_to_filters(cell_counts_df, filters_df),
            filters_df.select("filter_id"),
        ]
    )
    return matches_df.groupBy("filter_id").agg(
        zeroifnull(F.sum("line_count")).alias("active_rows")
    )


def count_rows_per_filter(lines: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each saved filter's matching row count (null if invalid) and the total row count."""
    cell_counts_df = (
        lines.select(filter_cell_key(lines.columns))
        .groupBy("cell.period", "cell.country")
        .count()
    )
    cells_df, metrics = materialize_and_measure(
        cell_counts_df.selectExpr(
            "struct(period, country) AS cell", "count AS line_count"
        ),
        lines=zeroifnull(F.sum("line_count")),
    )
    filter_counts_df = count_selected_lines(
        cells_df,
        _drop_inapplicable_conditions(
            filters_df.filter(_has_valid_month_range()), lines.columns
        ),
    )
    return union_all(
        [
            filter_counts_df,
            filters_df.filter(~_has_valid_month_range()).select("filter_id"),
        ]
    ).select(
        "filter_id",
        isnotnull("active_rows").alias("is_valid"),
        "active_rows",
        lit(metrics["lines"]).cast("long").alias("total_rows"),
    )


def get_filter_options(lines: DataFrame) -> DataFrame:
    """Return the available filter values: first and last month, years in range, and countries."""

    def build_option(kind: str, values: Column) -> Column:
        return struct(lit(kind).alias("option_kind"), values.alias("_values"))

    option_dfs = []
    if "invoice_date" in lines.columns:
        min_date = col("_first")
        max_date = col("_last")
        date_options = array(
            build_option("first_month", array(format_month(min_date))),
            build_option("last_month", array(format_month(max_date))),
            build_option(
                "year", sequence(year(min_date), year(max_date)).cast("array<string>")
            ),
        )
        option_dfs.append(
            lines.agg(
                F.min("invoice_date").alias("_first"),
                F.max("invoice_date").alias("_last"),
            )
            .filter(min_date.isNotNull())
            .select(inline(date_options))
            .select(
                "option_kind", posexplode("_values").alias("_index", "option_value")
            )
            .withColumn("position_no", col("_index") + 1)
        )
    if "country" in lines.columns:
        countries_df = (
            lines.select(col("country").alias("option_value")).dropna().distinct()
        )
        ranked_df = running_total(countries_df, "option_value", lit(1), "position_no")
        option_dfs.append(ranked_df.withColumn("option_kind", lit("country")))
    position = col("position_no").cast("int")
    return union_all(option_dfs).select("option_kind", position, "option_value")
