"""Schema-agnostic cleaning transformations. Each takes the columns to operate on.

These functions don't validate arguments; ``plans.steps`` adds validation, skipping and logging.
"""

import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collate,
    contains,
    count,
    inline,
    isnan,
    lit,
    lower,
    startswith,
    try_divide,
    upper,
)

from txnlens.functions.columns import (
    column_types,
    prevent_inlining,
    is_floating,
    is_numeric,
    is_text,
    named,
    unique_column_name,
)
from txnlens.functions.numbers import as_number, extract_number, finite_or_null
from txnlens.functions.text import WHITE_SPACE, as_text, normalize_whitespace
from txnlens.operators.scale import repartition_and_split_hot_keys, top_n

TEXT_CONDITIONS = ("equals", "contains", "startswith", "in_list")
COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}
ARITHMETIC_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": try_divide,
}
CASE_FUNCTIONS = {"upper": upper, "lower": lower}

CANDIDATE_LIMIT = 300
PREVIEW_ROWS = 10


def column_as_text(df: DataFrame, column: str) -> Column:
    return as_text(named(column), df.schema[column].dataType)


def column_as_number(df: DataFrame, column: str) -> Column:
    return as_number(named(column), df.schema[column].dataType)


def holds(condition: Column) -> Column:
    """Make a condition null-safe by treating null as false."""
    return coalesce(condition, lit(False))


def has_missing_values(df: DataFrame, columns: Iterable[str]) -> Column:
    """Test whether any of the columns is null or NaN. Empty strings don't count as missing."""
    dtypes = column_types(df)
    conditions = [
        (
            named(c).isNull() | isnan(named(c))
            if is_floating(dtypes[c])
            else named(c).isNull()
        )
        for c in columns
    ]
    return reduce(operator.or_, conditions, lit(False))


def matches_text(
    df: DataFrame, column: str, op: str, value: str | Iterable[str]
) -> Column:
    """Build a literal, case-sensitive predicate on the untrimmed column value.

    For ``in_list``, ``value`` is a list or a comma-separated string; items are trimmed and blank
    ones are ignored.
    """
    text = column_as_text(df, column)
    if op == "in_list":
        items = value.split(",") if isinstance(value, str) else value
        return holds(
            text.isin(sorted({str(item).strip(WHITE_SPACE) for item in items} - {""}))
        )
    match_fn = {"equals": operator.eq, "contains": contains, "startswith": startswith}[
        op
    ]
    return holds(match_fn(text, lit(str(value))))


def matches_range(df: DataFrame, column: str, op: str, threshold: float) -> Column:
    """A numeric comparison. A cell that isn't a number matches none, not even ``!=``."""
    return holds(COMPARISONS[op](column_as_number(df, column), float(threshold)))


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``count_col``."""
    return df.groupBy(*map(named, df.columns)).agg(count("*").alias(count_col))


def _deduplicate_map_side(stream_df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, before any shuffle.

    Unlike an aggregation, Spark's streaming deduplication has no map-side step, so it would
    send every duplicate of a heavily repeated row to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def _deduplicate_within_partitions(
    partitioned_df: DataFrame, position_col: str | None
) -> DataFrame:
    """Deduplicate rows whose duplicates are already in the same partition.

    Uses a sort because an aggregation would buffer the partition's rows twice: once in the partial
    aggregate and once in the final one.
    """
    dtypes = column_types(partitioned_df)
    row_number_col = unique_column_name(partitioned_df, "copy")
    dedup_cols = [name for name in dtypes if name != position_col]
    sort_order = named(position_col).asc_nulls_last() if position_col else lit(0)
    row_number = F.row_number().over(
        Window.partitionBy(*map(named, dedup_cols)).orderBy(sort_order)
    )
    deduped_df = (
        partitioned_df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    # Adding zero normalizes -0.0 to 0.0, so the result doesn't depend on which duplicate is kept.
    float_cols = [name for name in dedup_cols if is_floating(dtypes[name])]
    return deduped_df.withColumns(
        {name: named(name) + lit(0).cast(dtypes[name]) for name in float_cols}
    )


def drop_duplicates(
    df: DataFrame,
    position_col: str | None = None,
    cluster_by: Sequence[str] = (),
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows across the whole DataFrame, treating nulls as equal.

    ``position_col`` is excluded from the comparison; its minimum is kept, or its first value when
    streaming. ``cluster_by`` lists the downstream grouping keys, such as the invoice number.
    Duplicates share those keys, so both steps can use the same shuffle. For ``source_df``, see
    ``repartition_and_split_hot_keys``.
    """
    if df.isStreaming:
        return _deduplicate_map_side(df).dropDuplicates(
            [name for name in df.columns if name != position_col]
        )
    # Spark normalizes floating-point keys for grouping, which would trigger a second shuffle.
    eligible_cols = [
        c
        for c, dtype in column_types(df).items()
        if c != position_col and not is_floating(dtype)
    ]
    if partition_keys := [name for name in cluster_by if name in eligible_cols]:
        partitioned_df, skewed_df = repartition_and_split_hot_keys(
            df, partition_keys, source_df
        )
        deduped_df = _deduplicate_within_partitions(partitioned_df, position_col)
        return (
            deduped_df
            if skewed_df is None
            else deduped_df.union(drop_duplicates(skewed_df, position_col))
        )
    if position_col is None:
        return df.distinct()
    dedup_cols = [named(name) for name in df.columns if name != position_col]
    deduped_df = df.groupBy(*dedup_cols).agg(
        F.min(named(position_col)).alias(position_col)
    )
    return deduped_df.select(*map(named, df.columns))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.filter(~has_missing_values(df, columns))


def drop_by_text(
    df: DataFrame, column: str, op: str, value: str | Iterable[str]
) -> DataFrame:
    """Drop rows that satisfy ``matches_text``."""
    return df.filter(~matches_text(df, column, op, value))


def drop_by_range(df: DataFrame, column: str, op: str, threshold: float) -> DataFrame:
    """Drop rows that satisfy ``matches_range``."""
    return df.filter(~matches_range(df, column, op, threshold))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings such as '$1,234.50' or '3 pcs' as numbers. Numeric columns are unchanged."""
    for name in columns:
        if not is_numeric(df.schema[name].dataType):
            df = df.withColumn(
                name, prevent_inlining(extract_number(column_as_text(df, name)))
            )
    return df


def normalize_text(
    df: DataFrame, columns: Sequence[str] = (), case: str | None = None
) -> DataFrame:
    """Normalize whitespace, and optionally case, in the given string columns (default: all)."""

    def normalize_column(name: str) -> Column:
        text = normalize_whitespace(named(name))
        if case is None:
            return text
        # Use the root collation so case conversion doesn't depend on the executors' locale.
        return collate(CASE_FUNCTIONS[case](collate(text, "UNICODE")), "UTF8_BINARY")

    dtypes = column_types(df)
    return df.withColumns(
        {c: normalize_column(c) for c in columns or dtypes if is_text(dtypes[c])}
    )


def derive_column(
    df: DataFrame, name: str, left: str, op: str, right: str
) -> DataFrame:
    """Add or replace ``name = left op right``; null for non-numeric input or division by zero."""
    return df.withColumn(
        name,
        finite_or_null(
            ARITHMETIC_OPERATORS[op](
                column_as_number(df, left), column_as_number(df, right)
            )
        ),
    )


def get_value_candidates(
    df: DataFrame,
    position_col: str,
    columns: Sequence[str] = (),
    limit: int = CANDIDATE_LIMIT,
) -> DataFrame:
    """Return each string column's first ``limit`` distinct values by position, in a single scan."""
    columns = columns or [
        name for name, dtype in column_types(df).items() if is_text(dtype)
    ]
    values = array(*(column_as_text(df, name) for name in columns))
    name_value_pairs = inline(arrays_zip(lit(list(columns)), values))
    first_seen_df = (
        df.select(
            named(position_col).alias("_position"),
            name_value_pairs.alias("column_name", "candidate"),
        )
        .filter("candidate IS NOT NULL")
        .groupBy("column_name", "candidate")
        .agg(F.min("_position").alias("_position"))
    )
    ranked_df = top_n(first_seen_df, limit, [col("_position")], ["column_name"])
    return ranked_df.select(
        "column_name", col("rank_no").alias("position_no"), "candidate"
    )


def preview(
    df: DataFrame, position_col: str | None = None, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by ``position_col`` (arbitrary rows if unset), with values as strings."""
    head_df = (df.orderBy(named(position_col)) if position_col else df).limit(num_rows)
    return head_df.select(
        *(column_as_text(df, name).alias(name) for name in df.columns)
    )
