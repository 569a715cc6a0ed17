"""Recipe steps: parameterized cleaning operations that are validated against a schema.

A step has two execution modes. ``apply`` drops rows. ``trace`` flags them in metric columns
instead, so a single pass produces both the result and the row counts for every step.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, when
from pyspark.sql.types import DoubleType, TimestampNTZType

from txnlens.errors import QualityError
from txnlens.functions.columns import (
    ColumnTypes,
    column_types,
    is_numeric,
    is_temporal,
    is_text,
    named,
    unique_column_name,
)
from txnlens.functions.numbers import NUMBER_PATTERN
from txnlens.operators import cancellations, cleaning, dates, free_dates
from txnlens.operators.cancellations import CancellationRule

METRIC_PREFIX = "_tally_"
# 1 while a traced row is retained, 0 once a step has removed it.
KEPT_COUNT_COLUMN = f"{METRIC_PREFIX}kept"


def metric_column_name(metric: str, step_no: int) -> str:
    """Return the column name for a step's metric: removed, parsed, failed, wrong or sample."""
    return f"{METRIC_PREFIX}{metric}_{step_no}"


def get_metric_columns(traced_df: DataFrame) -> list[str]:
    return [name for name in traced_df.columns if name.startswith(METRIC_PREFIX)]


def start_trace(df: DataFrame) -> DataFrame:
    return df.withColumn(KEPT_COUNT_COLUMN, lit(1).cast("bigint"))


def get_retained_rows(traced_df: DataFrame) -> DataFrame:
    """Return the rows that no step has removed, without the metric columns."""
    return traced_df.filter(f"{KEPT_COUNT_COLUMN} = 1").drop(
        *get_metric_columns(traced_df)
    )


def _mark_removed(traced_df: DataFrame, condition: Column, step_no: int) -> DataFrame:
    kept_count = col(KEPT_COUNT_COLUMN)
    return traced_df.withColumns(
        {
            metric_column_name("removed", step_no): when(
                condition, kept_count
            ).otherwise(0),
            KEPT_COUNT_COLUMN: when(condition, 0).otherwise(kept_count),
        }
    )


def _merge_duplicates(
    traced_df: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Collapse each group of duplicates into one row, aggregating their metrics."""
    schema = column_types(traced_df)
    aggregates = {
        n: F.max(n) if is_text(schema[n]) else F.sum(n)
        for n in get_metric_columns(traced_df)
    }
    if position_col:
        aggregates[position_col] = F.min(
            when(col(KEPT_COUNT_COLUMN) == 1, named(position_col))
        )
    grouped = traced_df.groupBy(
        *(named(name) for name in schema if name not in aggregates)
    )
    return grouped.agg(*(expr.alias(n) for n, expr in aggregates.items())).select(
        *map(named, schema)
    )


def _count_removed_duplicates(merged_df: DataFrame, output_col: str) -> DataFrame:
    kept_count = least(KEPT_COUNT_COLUMN, lit(1))
    return merged_df.withColumns(
        {output_col: col(KEPT_COUNT_COLUMN) - kept_count, KEPT_COUNT_COLUMN: kept_count}
    )


def _missing_columns_error(columns: Iterable[str], schema: ColumnTypes) -> str | None:
    missing_cols = [name for name in columns if name not in schema]
    return (
        f"no column named {', '.join(map(repr, missing_cols))}"
        if missing_cols
        else None
    )


def _unknown_value_error(
    label: str, value: str | None, allowed: Collection
) -> str | None:
    return None if value in allowed else f"unknown {label} {value!r}"


def _blank_value_error(label: str, value: object) -> str | None:
    return f"the {label} is blank" if value is None or not str(value).strip() else None


class Step(ABC):
    """Base class for a cleaning operation and its parameters."""

    @property
    def tool(self) -> str:
        """The tool name used in recorded sessions, such as ``drop_by_text``."""
        return re.sub(r"\B([A-Z])", r"_\1", type(self).__name__).lower()

    def obstacle(self, schema: ColumnTypes) -> str | None:
        """Validate the step against the schema; return an error message, or None if valid."""
        return None

    def rewrites(self, column: str) -> bool:
        """Return whether the step may modify this column's values, rather than only drop rows."""
        return False

    def simplified(self, raw_df: DataFrame, previous_steps: Sequence["Step"]) -> "Step":
        """Return a cheaper equivalent given the raw input and previous steps, or this step."""
        return self

    def would_repeat(self, previous_step: "Step") -> bool:
        """Return whether this step reads its input twice, rerunning a previous step's shuffle."""
        return False

    def yields_to(self, next_step: "Step") -> bool:
        """Return whether running ``next_step`` first gives the same rows at a lower cost."""
        return False

    def ignored_columns(self, schema: ColumnTypes) -> list[str]:
        """Return the requested columns that are skipped because they aren't in the schema."""
        return []

    def types_after(self, schema: ColumnTypes) -> ColumnTypes:
        return schema

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the step and return the resulting DataFrame."""

    def trace(self, traced_df: DataFrame, step_no: int) -> DataFrame:
        """Apply the step to a traced DataFrame, flagging removed rows instead of dropping them."""
        return self.apply(traced_df)


class _RowFilter(Step):
    @abstractmethod
    def unwanted(self, df: DataFrame) -> Column:
        """Return a predicate that is true for the rows to drop and never null."""

    def apply(self, df):
        return df.filter(~self.unwanted(df))

    def trace(self, traced_df, step_no):
        return _mark_removed(traced_df, self.unwanted(traced_df), step_no)


class _MultiColumnStep(Step):
    """A multi-column step that ignores columns missing from the schema."""

    columns: Sequence[str]

    def targets(self, schema: ColumnTypes) -> list[str]:
        return [name for name in self.columns if name in schema]

    def obstacle(self, schema):
        return None if self.targets(schema) else "no column is left to work on"

    def ignored_columns(self, schema):
        return [name for name in self.columns if name not in schema]


@dataclass(frozen=True)
class DropDuplicates(Step):
    """Deduplicate rows, keeping the one with the lowest ``position`` if that column is given.

    ``cluster_by`` doesn't affect the result. It lists the downstream grouping keys, so that
    ``apply`` can keep each group in one partition. ``origin`` is set by the recipe.
    """

    position: str | None = None
    cluster_by: Sequence[str] = field(default=(), repr=False)
    origin: DataFrame | None = field(default=None, repr=False, compare=False)

    def obstacle(self, schema):
        return _missing_columns_error([self.position] if self.position else [], schema)

    def yields_to(self, next_step):
        """Defer clustering until after filters that treat all duplicates of a row the same."""
        commutes = self.position is None and isinstance(
            next_step, (_RowFilter, DropCancellationPairs)
        )
        return commutes and bool(self.cluster_by)

    def simplified(self, raw_df, previous_steps):
        """Set ``origin`` for sizing groups, keeping cancelled sales to avoid a repeated join."""
        if not all(map(self.yields_to, previous_steps)):
            return self
        origin_df = raw_df
        for step in previous_steps:
            if isinstance(step, _RowFilter):
                origin_df = step.apply(origin_df)
        return replace(self, origin=origin_df)

    def apply(self, df):
        return cleaning.drop_duplicates(df, self.position, self.cluster_by, self.origin)

    def trace(self, traced_df, step_no):
        return _count_removed_duplicates(
            _merge_duplicates(traced_df, self.position),
            metric_column_name("removed", step_no),
        )


@dataclass(frozen=True)
class DropMissing(_MultiColumnStep, _RowFilter):
    """Drop rows with a missing value in any of the columns."""

    columns: Sequence[str]

    def unwanted(self, df):
        return cleaning.has_missing_values(df, self.targets(column_types(df)))


@dataclass(frozen=True)
class DropByText(_RowFilter):
    """Drop rows where the column equals, contains or starts with a string, or is in a list."""

    column: str
    op: str
    value: str | Sequence[str]

    def obstacle(self, schema):
        return (
            _unknown_value_error("condition", self.op, cleaning.TEXT_CONDITIONS)
            or _blank_value_error("text to match", self.value)
            or _missing_columns_error([self.column], schema)
        )

    def unwanted(self, df):
        return cleaning.matches_text(df, self.column, self.op, self.value)


@dataclass(frozen=True)
class DropByRange(_RowFilter):
    """Drop rows whose value is numeric and satisfies ``column op threshold``."""

    column: str
    op: str
    threshold: float | str

    def obstacle(self, schema):
        if not re.fullmatch(rf"\s*{NUMBER_PATTERN}\s*", str(self.threshold), re.ASCII):
            return f"the threshold {self.threshold!r} isn't a number"
        op_error = _unknown_value_error("comparison", self.op, cleaning.COMPARISONS)
        return op_error or _missing_columns_error([self.column], schema)

    def unwanted(self, df):
        return cleaning.matches_range(df, self.column, self.op, float(self.threshold))


@dataclass(frozen=True)
class CoerceNumeric(_MultiColumnStep):
    """Parse amounts containing currency symbols, separators or units as doubles."""

    columns: Sequence[str] = ("Quantity", "UnitPrice")

    def targets(self, schema):
        return [
            name for name in super().targets(schema) if not is_numeric(schema[name])
        ]

    def rewrites(self, column):
        return column in self.columns

    def types_after(self, schema):
        return schema | dict.fromkeys(self.targets(schema), DoubleType())

    def apply(self, df):
        return cleaning.coerce_numeric(df, self.targets(column_types(df)))


@dataclass(frozen=True)
class NormalizeText(_MultiColumnStep):
    """Normalize whitespace and, optionally, case. Defaults to all string columns."""

    columns: Sequence[str] = ()
    case: str | None = None

    def targets(self, schema):
        if self.columns:
            return super().targets(schema)
        return [
            n
            for n, dtype in schema.items()
            if is_text(dtype) and not n.startswith(METRIC_PREFIX)
        ]

    def obstacle(self, schema):
        return _unknown_value_error(
            "case", self.case, (None, *cleaning.CASE_FUNCTIONS)
        ) or super().obstacle(schema)

    def rewrites(self, column):
        return not self.columns or column in self.columns

    def apply(self, df):
        return cleaning.normalize_text(df, self.targets(column_types(df)), self.case)


@dataclass(frozen=True)
class DeriveColumn(Step):
    """Add or replace a column computed as ``name = left op right``."""

    name: str
    left: str
    op: str
    right: str

    def obstacle(self, schema):
        return (
            _unknown_value_error("operation", self.op, cleaning.ARITHMETIC_OPERATORS)
            or _blank_value_error("name of the new column", self.name)
            or _missing_columns_error([self.left, self.right], schema)
            or self._case_clash(schema)
        )

    def _case_clash(self, schema: ColumnTypes) -> str | None:
        """Spark would silently replace a column whose name differs only in letter case."""
        collisions = [
            name
            for name in schema
            if name != self.name and name.lower() == self.name.lower()
        ]
        return (
            f"{self.name!r} differs from {collisions[0]!r} only in letter case"
            if collisions
            else None
        )

    def rewrites(self, column):
        return column == self.name

    def types_after(self, schema):
        return schema | {self.name: DoubleType()}

    def apply(self, df):
        return cleaning.derive_column(df, self.name, self.left, self.op, self.right)


@dataclass(frozen=True)
class ConvertDate(Step):
    """Convert a column to timestamps, inferring each export's day/month order unless specified.

    ``free_form`` also enables formats such as 12/1/10, 01.12.2010 and January 5, 2024.
    """

    column: str = "InvoiceDate"
    day_first: bool | None = None
    by: Sequence[str] = ()
    free_form: bool = False

    def rewrites(self, column):
        return column == self.column

    def simplified(self, raw_df, previous_steps):
        """Skip inference if a scan of the raw column finds no day-first dates (the usual case)."""
        if self.day_first is not None or self.free_form:
            return self
        is_unmodified = previous_steps and not any(
            step.rewrites(self.column) for step in previous_steps
        )
        if is_unmodified and not dates.could_be_day_first(raw_df, self.column):
            return replace(self, day_first=False)
        return self

    def would_repeat(self, previous_step):
        # Table-wide day/month inference is a subquery, which reuses a shuffle if it needs all of
        # that shuffle's columns.
        infers_after_dedup = self.day_first is None and isinstance(
            previous_step, DropDuplicates
        )
        return infers_after_dedup and bool(self.by or previous_step.position)

    def obstacle(self, schema):
        if is_temporal(schema.get(self.column)):
            return f"{self.column!r} already holds timestamps"
        return _missing_columns_error([self.column, *self.by], schema)

    def types_after(self, schema):
        return schema | {self.column: TimestampNTZType()}

    def _parse(self, df: DataFrame, text: Column) -> DataFrame:
        parse = free_dates.parse_free_form if self.free_form else dates.parse_dates
        return parse(df, text, self.column, self.day_first, self.by)

    def apply(self, df):
        return self._parse(df, dates.date_text(self.column))

    def trace(self, traced_df, step_no):
        # Exclude removed rows from day/month inference and the parse metrics.
        text = when(col(KEPT_COUNT_COLUMN) == 1, dates.date_text(self.column))
        input_col = unique_column_name(traced_df, "supplied")
        sample_col = metric_column_name("sample", step_no)
        parsed_df = self._parse(traced_df.withColumn(input_col, text), col(input_col))
        parsed = named(self.column)
        counts = {
            metric_column_name("parsed", step_no): parsed.isNotNull().cast("bigint"),
            metric_column_name("failed", step_no): isnotnull(sample_col).cast("bigint"),
        }
        with_samples_df = parsed_df.withColumn(
            sample_col, dates.unparsed_text(col(input_col), parsed)
        )
        return with_samples_df.withColumns(counts).drop(input_col)


@dataclass(frozen=True)
class DropCancellationPairs(Step):
    """Drop cancellations and their matching sales."""

    rule: CancellationRule = CancellationRule()

    def obstacle(self, schema):
        return _blank_value_error("prefix", self.rule.prefix) or _missing_columns_error(
            self.rule.columns, schema
        )

    def apply(self, df):
        return cancellations.drop_cancellation_pairs(df, self.rule)

    def trace(self, traced_df, step_no):
        flag_col = unique_column_name(traced_df, "cancelled")
        flagged_df = cancellations.flag_cancellation_pairs(
            traced_df, self.rule, flag_col, col(KEPT_COUNT_COLUMN) == 1
        )
        return _mark_removed(flagged_df, col(flag_col), step_no).drop(flag_col)


class Check(Step):
    """A data quality check that leaves the data unchanged and fails the recipe on a violation.

    In a traced recipe, violations are counted in the same pass that cleans the data.
    """

    @property
    @abstractmethod
    def complaint(self) -> str:
        """The failure message, including the step that would fix the problem."""

    def accepts(self, schema: ColumnTypes) -> bool:
        """Return whether the schema passes the check, without reading any data."""
        return True

    def count_offenders(self, traced_df: DataFrame, output_col: str) -> DataFrame:
        """Add a violation count column. This is a no-op for schema-only checks."""
        return traced_df

    def apply(self, df):
        traced_df = self.trace(start_trace(df), 0)
        violations_col = metric_column_name("wrong", 0)
        if (
            violations_col in traced_df.columns
            and not traced_df.filter(f"{violations_col} > 0").isEmpty()
        ):
            raise QualityError(self.complaint)
        return df

    def trace(self, traced_df, step_no):
        if not self.accepts(column_types(traced_df)):
            raise QualityError(self.complaint)
        return self.count_offenders(traced_df, metric_column_name("wrong", step_no))


@dataclass(frozen=True)
class ExpectNoDuplicates(Check):
    """Check that rows are unique. Adds no shuffle when run directly after ``DropDuplicates``."""

    complaint = "rows repeat; add a drop_duplicates step"

    def count_offenders(self, traced_df, output_col):
        return _count_removed_duplicates(_merge_duplicates(traced_df), output_col)


@dataclass(frozen=True)
class ExpectPositive(Check):
    """Check that the column contains no zero or negative numbers."""

    column: str

    @property
    def complaint(self):
        return f"{self.column!r} is absent or has values of zero or less; add a drop_by_range step"

    def accepts(self, schema):
        return self.column in schema

    def count_offenders(self, traced_df, output_col):
        is_non_positive = cleaning.matches_range(traced_df, self.column, "<=", 0)
        return traced_df.withColumn(
            output_col, when(is_non_positive, col(KEPT_COUNT_COLUMN)).otherwise(0)
        )


@dataclass(frozen=True)
class ExpectTimestamp(Check):
    """Check that the column holds timestamps."""

    column: str

    @property
    def complaint(self):
        return f"{self.column!r} doesn't hold timestamps; add a convert_date step"

    def accepts(self, schema):
        return is_temporal(schema.get(self.column))


@dataclass(frozen=True)
class ExpectColumn(Check):
    """Check that the column exists."""

    column: str

    @property
    def complaint(self):
        return f"no column named {self.column!r}; add a derive_column step"

    def accepts(self, schema):
        return self.column in schema
