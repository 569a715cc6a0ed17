"""Parse mixed-format date columns into timestamps and report conversion metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnlens.functions import dates
from txnlens.functions.columns import (
    prevent_inlining,
    is_temporal,
    named,
    unique_column_name,
)
from txnlens.functions.text import strip
from txnlens.operators.scale import (
    group_key,
    join_lookup,
    combine_metrics,
    top_n,
    with_group_totals,
)
from txnlens.workspace import materialize

MAX_FAILURE_SAMPLES = 5


def date_text(column: str) -> Column:
    """Cast a string or numeric column to string for date parsing."""
    return named(column).cast("string")


def unparsed_text(text: Column, parsed: Column) -> Column:
    """Return the trimmed text if it is non-blank and failed to parse, otherwise null."""
    return when(parsed.isNull() & (strip(text) != ""), strip(text))


def read_dates(
    df: DataFrame,
    text: Column,
    into: str,
    day_first: bool | Column = False,
    rule_into: str | None = None,
) -> DataFrame:
    """Parse the trimmed ``text`` as a timestamp in the column ``into``; null if parsing fails.

    Numbers are tried as a compact date, then as Unix time, then as a spreadsheet serial date.
    ``rule_into`` names a column for the matching rule: compact, unix, serial or written.
    Each stage is a separate projection, so no pattern is evaluated twice. Supports streaming.
    """
    base_names = ("spelling", "everyday", "rest", "parts", "written", "micros")
    raw_col, common_ts_col, fallback_col, parts_col, written_col, micros_col = (
        unique_column_name(df, base) for base in base_names
    )
    number = dates.ExactNumber(
        *(unique_column_name(df, base) for base in dates.ExactNumber._fields)
    )
    numeric_rules = {
        unique_column_name(df, "compact"): number.compact_micros(),
        unique_column_name(df, "unix"): number.unix_micros(),
        unique_column_name(df, "serial"): number.serial_micros(),
    }
    stages = [
        {raw_col: text},
        {common_ts_col: dates.parse_common_timestamp(col(raw_col), day_first)},
        {fallback_col: when(isnull(common_ts_col), strip(col(raw_col)))},
        *number.stages(fallback_col),
        {
            parts_col: when(
                isnull(number.digits),
                dates.extract_date_parts(col(fallback_col), day_first),
            )
        },
        {**numeric_rules, written_col: dates.written_micros(parts_col)},
        {micros_col: coalesce(*numeric_rules, written_col)},
    ]
    for stage in stages:
        df = df.withColumns(stage)
    df = df.withColumn(
        into, prevent_inlining(coalesce(common_ts_col, dates.to_timestamp(micros_col)))
    )
    if rule_into:
        rule_labels = [when(isnotnull(name), name.strip("_")) for name in numeric_rules]
        matched_rule = coalesce(*rule_labels, lit("written"))
        df = df.withColumn(rule_into, when(named(into).isNotNull(), matched_rule))
    return df.drop(*(name for stage in stages for name in stage))


def _count_day_order_votes(text: Column) -> tuple[Column, Column]:
    return count_if(dates.is_unambiguous_day_first(text)), count_if(
        dates.is_unambiguous_month_first(text)
    )


def infer_day_order(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Infer each export's day/month order by counting unambiguous dates; ties are month-first."""
    day_first_votes, month_first_votes = _count_day_order_votes(date_text(column))
    return df.groupBy(*by).agg(
        day_first_votes.alias("day_first_votes"),
        month_first_votes.alias("month_first_votes"),
        (day_first_votes > month_first_votes).alias("day_first"),
    )


def could_be_day_first(df: DataFrame, column: str) -> bool:
    """Return whether any subset of the rows could be inferred as day-first."""
    text = date_text(column)
    is_day_first_only = dates.is_unambiguous_day_first(
        text
    ) & ~dates.is_unambiguous_month_first(text)
    return df.isStreaming or not df.filter(is_day_first_only).isEmpty()


def with_day_order(
    df: DataFrame, text: Column, into: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a column that is true for exports that ``infer_day_order`` classifies as day-first."""
    if df.isStreaming:
        raise ValueError(
            "the day order can't be inferred from a stream; pass day_first"
        )
    day_first_votes, month_first_votes = _count_day_order_votes(text)
    if not by:
        return with_group_totals(df, (), {into: day_first_votes > month_first_votes})
    # Exclude month-first exports so the lookup is more likely to fit the broadcast threshold.
    export_key = unique_column_name(df, "export")
    keyed_df = df.withColumn(export_key, group_key(by))
    day_order_df = keyed_df.groupBy(export_key).agg(
        (day_first_votes > month_first_votes).alias(into)
    )
    return join_lookup(keyed_df, day_order_df.filter(into), [export_key]).drop(
        export_key
    )


def parse_dates(
    df: DataFrame,
    text: Column,
    into: str,
    day_first: bool | None = None,
    by: Sequence[str] = (),
    rule_into: str | None = None,
) -> DataFrame:
    """Apply ``read_dates``, inferring day/month order per ``by`` group if ``day_first`` is None."""
    if day_first is not None:
        return read_dates(df, text, into, day_first, rule_into)
    day_first_col = unique_column_name(df, "day_first")
    flagged_df = with_day_order(df, text, day_first_col, by)
    return read_dates(flagged_df, text, into, col(day_first_col), rule_into).drop(
        day_first_col
    )


def convert_date(
    df: DataFrame, column: str, day_first: bool | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Replace a column with its parsed timestamps. Temporal columns are left unchanged."""
    if is_temporal(df.schema[column].dataType):
        return df
    return parse_dates(df, date_text(column), column, day_first, by)


def audit_date_conversion(
    df: DataFrame, column: str, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return date parsing metrics per export, with the first failed values by ``position_col``.

    ``suspect`` counts ten-digit numbers parsed as compact dates that could also be Unix seconds.
    """
    text = col("_text")
    text_df = df.select(*by, position_col, date_text(column).alias("_text"))
    parsed_df = parse_dates(text_df, text, "_parsed", by=by, rule_into="_rule")
    compact_value = when(col("_rule") == "compact", strip(text)).cast("double")
    # One row per export and distinct failed value, plus one for all of the export's other rows.
    outcomes_df = materialize(
        parsed_df.withColumn("_failing", unparsed_text(text, col("_parsed")))
        .groupBy(*by, "_failing")
        .agg(
            count("_parsed").alias("parsed"),
            count("_failing").alias("failed"),
            count_if((compact_value >= 1e9) & (compact_value < 1e10)).alias("suspect"),
            F.min(position_col).alias("_first_seen"),
        )
    )
    counts_df = (
        outcomes_df.groupBy(*by)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("parsed", "failed", "suspect")
            )
        )
        .withColumn("supplied", col("parsed") + col("failed"))
    )
    samples_df = (
        top_n(
            outcomes_df.filter("_failing IS NOT NULL"),
            MAX_FAILURE_SAMPLES,
            [col("_first_seen")],
            by,
        )
        .groupBy(*by)
        .agg(sort_array(collect_list(struct("rank_no", "_failing"))).alias("_samples"))
    )
    return combine_metrics([counts_df, samples_df], by).select(
        *by,
        "supplied",
        "parsed",
        "failed",
        coalesce(try_divide("parsed", "supplied"), lit(1.0)).alias("success_rate"),
        coalesce("_samples._failing", array()).alias("failed_samples"),
        "suspect",
    )
