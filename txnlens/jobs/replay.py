"""Replay and audit recorded cleaning sessions against a full export."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, max_by, struct

from txnlens.functions.columns import column_types
from txnlens.plans.recipe import Recipe
from txnlens.plans.sessions import Event, load_sessions
from txnlens.plans.steps import Step
from txnlens.session import run_concurrently
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import publish_table
from txnlens.sources.exports import Export
from txnlens.sources.settings import literal_frame

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "recipe_id bigint, step_no int, tool string, "
    "rows_before bigint, rows_after bigint, removed_rows bigint"
)
_RUN_SCHEMA = "source string, recipe_id bigint, raw_rows bigint, clean_rows bigint, step_log string"


def _iter_sessions(
    export: Export, actions_df: DataFrame, position: str | None
) -> Iterator[tuple[int, list[Event]]]:
    for recipe_id, events in load_sessions(
        actions_df, column_types(export.rows), position
    ):
        for event in events:
            if event.obstacle:
                step_no = event.action.step_no
                logger.warning(
                    "recipe %d skips step %d: %s", recipe_id, step_no, event.obstacle
                )
        yield recipe_id, events


def replay_sessions(
    export: Export, actions_df: DataFrame, output_dir: str, position: str | None = None
) -> dict[int, DataFrame]:
    """Publish each session's result as ``recipe_<id>``. Reverted steps are never executed."""

    def replay_session(recipe_id: int, events: list[Event]) -> tuple[int, DataFrame]:
        cleaned_df = events[-1].state.recipe.apply(export.rows)
        return recipe_id, publish_table(cleaned_df, f"{output_dir}/recipe_{recipe_id}")

    tasks = (
        partial(replay_session, *session)
        for session in _iter_sessions(export, actions_df, position)
    )
    return dict(run_concurrently(export.rows.sparkSession, tasks))


def _count_rows_after_steps(
    df: DataFrame, paths: set[tuple[Step, ...]]
) -> dict[tuple[Step, ...], int]:
    """Return the row count after each step sequence. ``paths`` must include every prefix.

    The sequences form a prefix tree. Each segment between branch points is counted in one pass,
    and its output is materialized if it has child branches, so no step runs twice.
    """
    next_steps = defaultdict(set)
    for path in paths - {()}:
        next_steps[path[:-1]].add(path[-1])
    counts_by_path = {}

    def count_segment(
        prefix: tuple[Step, ...], input_df: DataFrame, step: Step
    ) -> None:
        path = (*prefix, step)
        while len(next_steps[path]) == 1:
            path = (*path, *next_steps[path])
        segment = Recipe(*path[len(prefix) :])
        run = segment.run(input_df) if next_steps[path] else segment.count(input_df)
        row_counts = [
            run.log.raw_rows,
            *(outcome.rows_after for outcome in run.log.steps),
        ]
        counts_by_path.update(
            {
                path[: len(prefix) + depth]: count
                for depth, count in enumerate(row_counts)
            }
        )
        count_branches(path, run.rows)

    def count_branches(prefix: tuple[Step, ...], input_df: DataFrame) -> None:
        tasks = [
            partial(count_segment, prefix, input_df, step)
            for step in next_steps[prefix]
        ]
        run_concurrently(df.sparkSession, tasks)

    count_branches((), df)
    return counts_by_path or {(): df.count()}


def audit_sessions(
    export: Export,
    actions_df: DataFrame,
    history_root: str,
    position: str | None = None,
) -> DataFrame:
    """Return row counts before and after each session action, and update the run history.

    Undo and reset turn a session into a tree of states, whose branches share their common steps.
    """

    def count_session_rows(
        recipe_id: int, events: list[Event]
    ) -> tuple[int, list[Event], list[int]]:
        paths = [(), *(event.state.recipe.steps for event in events)]
        counts_by_path = _count_rows_after_steps(export.rows, set(paths))
        return recipe_id, events, [counts_by_path[path] for path in paths]

    spark = export.rows.sparkSession
    tasks = (
        partial(count_session_rows, *session)
        for session in _iter_sessions(export, actions_df, position)
    )
    audit_records, run_records = [], []
    for recipe_id, events, row_counts in run_concurrently(spark, tasks):
        entries = [
            {
                **vars(event.action),
                "recipe_id": recipe_id,
                "skipped_because": event.obstacle,
                "rows_before": rows_before,
                "rows_after": rows_after,
                "removed_rows": row_counts[0] - rows_after,
            }
            for event, rows_before, rows_after in zip(
                events, row_counts, row_counts[1:]
            )
        ]
        audit_records += entries
        run_records.append(
            {
                "source": export.path or export.name,
                "recipe_id": recipe_id,
                "raw_rows": row_counts[0],
                "clean_rows": row_counts[-1],
                "step_log": json.dumps(entries, ensure_ascii=False),
            }
        )
    _append_run_history(
        KeyedTable(spark, history_root), literal_frame(spark, run_records, _RUN_SCHEMA)
    )
    return literal_frame(spark, audit_records, _AUDIT_SCHEMA)


def _append_run_history(history: KeyedTable, runs_df: DataFrame) -> None:
    """Append runs, skipping any whose source and step log match their recipe's latest entry."""
    if history.exists():
        latest_entry = max_by(struct("source", "step_log"), "run_at").alias("_entry")
        latest_df = (
            history.read()
            .groupBy("recipe_id")
            .agg(latest_entry)
            .select("recipe_id", "_entry.*")
        )
        runs_df = runs_df.join(latest_df, latest_df.columns, "left_anti").select(
            *runs_df.columns
        )
        if runs_df.isEmpty():
            return
    history.append(runs_df.withColumn("run_at", current_timestamp()))
