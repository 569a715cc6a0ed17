"""Build recipes from recorded cleaning sessions of tool, undo and reset actions."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.functions.columns import ColumnTypes
from txnlens.operators.cancellations import CancellationRule
from txnlens.plans import steps
from txnlens.plans.recipe import Recipe
from txnlens.session import register_pickle_by_value

UNDO_DEPTH = 15
DAY_ORDERS = {None: None, "dayfirst": True, "monthfirst": False}
# The convert_date argument that enables free-form date parsing.
FREE_FORM = "free_form"


@dataclass(frozen=True)
class Action:
    """One row of a recorded session, holding unvalidated user input."""

    step_no: int
    tool: str
    column_names: Sequence[str] = ()
    op: str | None = None
    argument: str | None = None

    @classmethod
    def of(cls, row: Mapping) -> "Action":
        return cls(
            row["step_no"], row["tool"], row["column_names"], row["op"], row["argument"]
        )

    def as_step(self, position_col: str | None) -> steps.Step | None:
        """Return the matching step, or None if the tool is unknown or its inputs unsupported."""
        match self.tool, list(self.column_names):
            case "drop_duplicates", _:
                return steps.DropDuplicates(position_col)
            case "drop_missing", columns:
                return steps.DropMissing(tuple(columns))
            case "coerce_numeric", columns:
                return steps.CoerceNumeric(tuple(columns))
            case "normalize_text", columns:
                return steps.NormalizeText(tuple(columns), self.op)
            case "drop_by_text", [column]:
                return steps.DropByText(column, self.op, self.argument)
            case "drop_by_range", [column]:
                return steps.DropByRange(column, self.op, self.argument)
            case "convert_date", [column] if self.op in DAY_ORDERS:
                free_form = self.argument == FREE_FORM
                return steps.ConvertDate(
                    column, DAY_ORDERS[self.op], free_form=free_form
                )
            case "derive_column", [left, right]:
                return steps.DeriveColumn(self.argument, left, self.op, right)
            case "drop_cancellation_pairs", [_, _, _, _, _] as columns:
                return steps.DropCancellationPairs(
                    CancellationRule(*columns, self.argument)
                )
        return None


@dataclass(frozen=True)
class SessionState:
    """A session snapshot: the steps in effect and the resulting schema."""

    types: ColumnTypes
    recipe: Recipe = Recipe()
    step_nos: tuple[int, ...] = ()


@dataclass(frozen=True)
class Event:
    """An action, its skip reason (if any) and the resulting session state."""

    action: Action
    obstacle: str | None
    state: SessionState


def resolve_actions(
    actions: Iterable[Action], schema: ColumnTypes, position_col: str | None = None
) -> list[Event]:
    """Resolve one session's actions into events in step order, using only the schema.

    ``undo`` reverts up to ``UNDO_DEPTH`` steps; ``reset`` restores the initial state and can't
    be undone.
    """
    initial_state = state = SessionState(schema)
    undo_stack: list[SessionState] = []
    events = []
    for action in _resolve_name_collisions(
        sorted(actions, key=lambda a: a.step_no), schema
    ):
        skip_reason = None
        if action.tool == "reset":
            state, undo_stack = initial_state, []
        elif action.tool == "undo":
            if undo_stack:
                state = undo_stack.pop()
            else:
                skip_reason = "there is nothing to undo"
        elif (step := action.as_step(position_col)) is None:
            skip_reason = (
                f"there is no tool {action.tool!r} that takes these columns and this op"
            )
        elif not (skip_reason := step.obstacle(state.types)):
            undo_stack = [*undo_stack, state][-UNDO_DEPTH:]
            step_nos = (*state.step_nos, action.step_no)
            state = SessionState(
                step.types_after(state.types), state.recipe.then(step), step_nos
            )
        events.append(Event(action, skip_reason, state))
    return events


def _resolve_name_collisions(
    actions: list[Action], schema: ColumnTypes
) -> list[Action]:
    """Rename derived columns that collide under Spark's case-insensitive name resolution.

    For example, 'Amount' becomes 'Amount_' if 'amount' already exists.
    """
    name_map = {name: name for name in schema}
    referenced_names = {
        name for action in actions for name in (*action.column_names, action.argument)
    }
    for action in actions:
        requested_name = action.argument
        if (
            action.tool == "derive_column"
            and requested_name
            and requested_name not in name_map
        ):
            name, used_names = requested_name, {
                other.lower() for other in name_map.values()
            }
            while name.lower() in used_names or (
                name != requested_name and name in referenced_names
            ):
                name += "_"
            name_map[requested_name] = name

    def rename_columns(action: Action) -> Action:
        if action.tool == "derive_column":
            action = replace(action, argument=name_map.get(action.argument))
        return replace(
            action, column_names=[name_map.get(c, c) for c in action.column_names]
        )

    return [rename_columns(action) for action in actions]


def load_sessions(
    actions_df: DataFrame, schema: ColumnTypes, position_col: str | None = None
) -> Iterator[tuple[int, list[Event]]]:
    """Lazily yield ``(recipe_id, events)`` for each session in a table of recorded actions."""
    rows = (
        actions_df.repartition("recipe_id")
        .sortWithinPartitions("recipe_id")
        .toLocalIterator()
    )
    for recipe_id, actions in groupby(rows, key=lambda row: row.recipe_id):
        yield recipe_id, resolve_actions(map(Action.of, actions), schema, position_col)


def dry_run(
    actions_df: DataFrame, schema: ColumnTypes, position_col: str | None = None
) -> DataFrame:
    """Report whether each action is applied or skipped, and whether it remains in effect.

    Sessions are validated in parallel without reading the source data, so an entire archive can
    be checked against a changed schema.
    """

    def validate_session(session: pa.Table) -> pa.Table:
        events = resolve_actions(
            map(Action.of, session.to_pylist()), schema, position_col
        )
        active_step_nos = set(events[-1].state.step_nos)
        return pa.table(
            {
                "recipe_id": session["recipe_id"],
                "step_no": pa.array(
                    [event.action.step_no for event in events], pa.int32()
                ),
                "tool": [event.action.tool for event in events],
                "outcome": [
                    "skipped" if event.obstacle else "applied" for event in events
                ],
                "in_effect": [
                    event.action.step_no in active_step_nos for event in events
                ],
                "obstacle": pa.array([event.obstacle for event in events], pa.string()),
            }
        )

    register_pickle_by_value()
    return actions_df.groupBy("recipe_id").applyInArrow(
        validate_session,
        "recipe_id bigint, step_no int, tool string, outcome string, in_effect boolean, "
        "obstacle string",
    )
