"""Recipes: ordered cleaning steps that can be run with or without per-step metrics."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, expr, lit, posexplode

from txnlens.errors import EmptyInputError, QualityError
from txnlens.functions.columns import ColumnTypes, column_types, unique_column_name
from txnlens.operators.dates import MAX_FAILURE_SAMPLES
from txnlens.operators.scale import repeat_rows
from txnlens.plans.steps import (
    KEPT_COUNT_COLUMN,
    Step,
    get_retained_rows,
    start_trace,
    metric_column_name,
    get_metric_columns,
)
from txnlens.sinks.tables import write_scratch
from txnlens.sources.settings import literal_frame
from txnlens.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DateConversionStats:
    """Parse counts and failure samples for the non-missing values of a date column."""

    parsed: int
    failed: int
    samples: tuple[str, ...]

    @property
    def success_rate(self) -> float:
        return self.parsed / (self.parsed + self.failed) if self.failed else 1.0

    def __str__(self) -> str:
        text = f"{self.parsed} of {self.parsed + self.failed} dates read ({self.success_rate:.1%})"
        return (
            f"{text}, failing values include {list(self.samples)}"
            if self.samples
            else text
        )


@dataclass(frozen=True)
class StepStats:
    """Row counts before and after one step."""

    step_no: int
    step: Step
    rows_before: int
    rows_after: int
    dates: DateConversionStats | None = None

    def __str__(self) -> str:
        text = f"step {self.step_no}, {self.step}: {self.rows_before} -> {self.rows_after} rows"
        text += f" ({self.rows_before - self.rows_after} removed)"
        return f"{text}; {self.dates}" if self.dates else text


@dataclass(frozen=True)
class CleaningLog:
    raw_rows: int
    clean_rows: int
    steps: tuple[StepStats, ...]

    def require_input(self, source_name: str) -> None:
        """Raise if the input was empty. Checking before the run would cost an extra scan."""
        if not self.raw_rows:
            raise EmptyInputError(f"{source_name} has no rows")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per step; date counts are null for steps that don't convert dates."""
        rows = (
            {
                "step_no": stats.step_no,
                "tool": stats.step.tool,
                "rows_before": stats.rows_before,
                "rows_after": stats.rows_after,
                "dates_parsed": stats.dates and stats.dates.parsed,
                "dates_failed": stats.dates and stats.dates.failed,
            }
            for stats in self.steps
        )
        return literal_frame(
            spark,
            rows,
            "step_no int, tool string, rows_before bigint, rows_after bigint, "
            "dates_parsed bigint, dates_failed bigint",
        )


@dataclass(frozen=True)
class CleaningRun:
    rows: DataFrame
    log: CleaningLog


@dataclass(frozen=True, init=False)
class Recipe:
    """An immutable sequence of steps. Undo and reset don't copy any data."""

    steps: tuple[Step, ...]

    def __init__(self, *steps: Step):
        object.__setattr__(self, "steps", steps)

    def then(self, *steps: Step) -> "Recipe":
        return Recipe(*self.steps, *steps)

    @property
    def can_undo(self) -> bool:
        return bool(self.steps)

    def undo(self) -> "Recipe":
        return Recipe(*self.steps[:-1])

    def reset(self) -> "Recipe":
        return Recipe()

    def without(self, step_type: type[Step]) -> "Recipe":
        return Recipe(*(step for step in self.steps if not isinstance(step, step_type)))

    def runnable(self, schema: ColumnTypes) -> dict[int, Step]:
        """Return the steps valid for this schema, keyed by step number, and log skipped ones."""
        valid_steps = {}
        for step_no, step in enumerate(self.steps, start=1):
            if skip_reason := step.obstacle(schema):
                logger.warning("step %d, %s is skipped: %s", step_no, step, skip_reason)
                continue
            for name in step.ignored_columns(schema):
                logger.warning(
                    "step %d, %s ignores the absent column %r", step_no, step, name
                )
            valid_steps[step_no] = step
            schema = step.types_after(schema)
        return valid_steps

    def types_after(self, schema: ColumnTypes) -> ColumnTypes:
        """Return the recipe's output schema without reading any data."""
        for step in self.steps:
            if not step.obstacle(schema):
                schema = step.types_after(schema)
        return schema

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the steps without metrics, preserving predicate pushdown and column pruning."""
        steps = _optimize_step_order(self.runnable(column_types(df)))
        return self._chain(df, steps, lambda input_df, step, _: step.apply(input_df))

    def trace(self, df: DataFrame) -> DataFrame:
        """Return all rows, with metric columns recording which step, if any, removed them."""
        traced_df = start_trace(df)
        steps = self.runnable(column_types(traced_df))
        return self._chain(
            traced_df,
            steps,
            lambda input_df, step, step_no: step.trace(input_df, step_no),
        )

    def count(self, df: DataFrame) -> CleaningRun:
        """Collect per-step metrics in one pass, reading only the columns that the steps check.

        The cleaned rows aren't persisted and are recomputed on use, so prefer ``run`` if a step
        shuffles.
        """
        traced_df = self.trace(df)
        metrics = traced_df.agg(*_metric_aggregates(traced_df)).first()
        return CleaningRun(get_retained_rows(traced_df), self._log(metrics.asDict()))

    def run(
        self, df: DataFrame, write_fn: Callable[[DataFrame], DataFrame] = write_scratch
    ) -> CleaningRun:
        """Clean the data, write it and collect metrics in one pass.

        ``write_fn`` must write its input in a single action without a shuffle, and return the
        written table. Metrics are observed in the write's result tasks, which Spark counts
        exactly once even if they are retried. Row-level check failures are raised after the
        write, so ``write_fn`` should stage the output rather than publish it.
        """
        traced_df = self.trace(df)
        observation = Observation()
        written_df = write_fn(
            get_retained_rows(
                traced_df.observe(observation, *_metric_aggregates(traced_df))
            )
        )
        return CleaningRun(written_df, self._log(observation.get))

    def removed_rows(self, df: DataFrame, output_col: str = "step_no") -> DataFrame:
        """Return every removed row with the number of the step that removed it.

        Values reflect all steps, so omit conversion steps to see the raw values.
        A removed duplicate carries the position of the retained row.
        """
        traced_df = self.trace(df)
        metric_cols = get_metric_columns(traced_df)
        removed_count_cols = [
            metric_column_name("removed", step_no)
            for step_no in range(len(self.steps) + 1)
        ]
        counts = array(
            *(
                col(name) if name in metric_cols else lit(0)
                for name in removed_count_cols
            )
        )
        count_col = unique_column_name(traced_df, "times")
        exploded_df = traced_df.select(
            "*", posexplode(counts).alias(output_col, count_col)
        )
        return repeat_rows(exploded_df.drop(*metric_cols), count_col)

    def _chain(
        self,
        raw_df: DataFrame,
        steps: Mapping[int, Step],
        apply_step: Callable[[DataFrame, Step, int], DataFrame],
    ) -> DataFrame:
        df = raw_df
        previous_steps = []
        num_materialized = 0
        for step_no, step in steps.items():
            step = step.simplified(raw_df, previous_steps)
            if any(map(step.would_repeat, previous_steps[num_materialized:])):
                df = materialize(df)
                num_materialized = len(previous_steps)
            df = apply_step(df, step, step_no)
            previous_steps.append(step)
        return df

    def _log(self, metrics: Mapping[str, object]) -> CleaningLog:
        step_nos = range(1, len(self.steps) + 1)
        removed_counts = [
            metrics.get(metric_column_name("removed", step_no), 0)
            for step_no in step_nos
        ]
        raw_count = row_count = metrics[KEPT_COUNT_COLUMN] + sum(removed_counts)
        step_stats = []
        for step_no, step, removed_count in zip(step_nos, self.steps, removed_counts):
            if metrics.get(metric_column_name("wrong", step_no)):
                raise QualityError(step.complaint)
            date_stats = None
            if metric_column_name("parsed", step_no) in metrics:
                date_stats = DateConversionStats(
                    metrics[metric_column_name("parsed", step_no)],
                    metrics[metric_column_name("failed", step_no)],
                    tuple(metrics[metric_column_name("sample", step_no)]),
                )
            step_stats.append(
                StepStats(
                    step_no, step, row_count, row_count - removed_count, date_stats
                )
            )
            logger.info("%s", step_stats[-1])
            row_count -= removed_count
        return CleaningLog(raw_count, row_count, tuple(step_stats))


def _optimize_step_order(steps: Mapping[int, Step]) -> dict[int, Step]:
    """Reorder steps by ``yields_to``. This preserves the output but changes per-step counts."""
    order = list(steps)
    for i in range(len(order) - 1):
        if steps[order[i]].yields_to(steps[order[i + 1]]):
            order[i], order[i + 1] = order[i + 1], order[i]
    return {step_no: steps[step_no] for step_no in order}


def _metric_aggregates(traced_df: DataFrame) -> list[Column]:
    """Build aggregates that sum the count metrics and collect samples in bounded memory."""

    def build_aggregate_sql(name: str) -> str:
        if dict(traced_df.dtypes)[name] != "string":
            return f"coalesce(sum({name}), 0)"
        # The top-k sketch is complete at low cardinality but returns nothing when there are many
        # rare values. In that case every hash bucket is populated and supplies a sample instead.
        top_k = f"approx_top_k({name}, {MAX_FAILURE_SAMPLES}, 256).item"
        bucket_samples = ", ".join(
            f"min(if(pmod(hash({name}), {MAX_FAILURE_SAMPLES}) = {bucket}, {name}, NULL))"
            for bucket in range(MAX_FAILURE_SAMPLES)
        )
        samples = f"array_compact(array_union({top_k}, array({bucket_samples})))"
        return f"slice({samples}, 1, {MAX_FAILURE_SAMPLES})"

    return [
        expr(build_aggregate_sql(name)).alias(name)
        for name in get_metric_columns(traced_df)
    ]
