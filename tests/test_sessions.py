"""Test session replay against a reference implementation that snapshots the table for each undo."""

from datetime import datetime

import pytest
from pyspark.sql.types import LongType, StringType

from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.jobs.replay import audit_sessions, replay_sessions
from txnlens.plans.sessions import UNDO_DEPTH, Action, resolve_actions
from txnlens.queries import cleaning as queries
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import read_table
from txnlens.sources.catalog import SCHEMAS
from txnlens.sources.exports import Export

TYPES = {"row_id": LongType(), "qty": StringType()}


@pytest.fixture(scope="module")
def replayed(data_dir):
    return brute_force.replay(data_dir)


@pytest.mark.parametrize("query", [queries.recipe_dry_run, queries.recipe_step_audit])
def test_action_results_match_reference(spark, data_dir, replayed, query):
    result_df = query(spark, data_dir)
    actions, _ = replayed
    assert_same_rows(
        collect_rows(result_df),
        [[a[name] for name in result_df.columns] for a in actions],
    )


def test_replayed_rows_match_reference(spark, data_dir, replayed):
    expected = [
        (
            recipe_id,
            row["row_id"],
            row["product_name"],
            row["region"],
            brute_force.number(row["amount"]),
            row["order_time"] if isinstance(row["order_time"], datetime) else None,
        )
        for recipe_id, rows in replayed[1].items()
        for row in rows
    ]
    assert_same_rows(collect_rows(queries.recipe_replay(spark, data_dir)), expected)


def test_undo_depth_is_limited_and_reset_clears_all_steps():
    drop_actions = [
        Action(n, "drop_by_range", ["qty"], "==", str(n)) for n in range(UNDO_DEPTH + 2)
    ]
    undo_actions = [Action(100 + n, "undo") for n in range(UNDO_DEPTH + 1)]
    *_, last_undo, reset, undo_after_reset = resolve_actions(
        [*drop_actions, *undo_actions, Action(200, "reset"), Action(201, "undo")], TYPES
    )
    assert last_undo.obstacle and last_undo.state.step_nos == (0, 1)
    assert reset.state.step_nos == () and undo_after_reset.obstacle


def test_undo_removes_derived_column():
    events = resolve_actions(
        [
            Action(1, "derive_column", ["qty", "qty"], "*", "square"),
            Action(2, "undo"),
            Action(3, "drop_by_range", ["square"], "<", "1"),
        ],
        TYPES,
    )
    assert events[-1].obstacle == "no column named 'square'"


@pytest.fixture
def export(spark):
    return Export(
        "orders", create_df(spark, "row_id long, qty string", [(1, "1"), (2, "5")])
    )


def create_recipe_steps_df(spark, threshold):
    rows = [
        (7, 1, "drop_by_range", ["qty"], ">", threshold),
        (7, 2, "fill_down", [], None, None),
    ]
    return create_df(spark, SCHEMAS["recipe_steps"], rows)


def test_replay_writes_directory_per_recipe_and_logs_skipped_steps(
    spark, export, tmp_path, log
):
    replay_sessions(export, create_recipe_steps_df(spark, "3"), str(tmp_path))
    assert collect_rows(read_table(spark, f"{tmp_path}/recipe_7")) == [(1, "1")]
    assert "recipe 7 skips step 2" in log.text


def test_audit_history_skips_consecutive_duplicate_runs(spark, export, tmp_path):
    for threshold in ("3", "3", "9", "3"):
        audit_sessions(export, create_recipe_steps_df(spark, threshold), str(tmp_path))
    history_df = KeyedTable(spark, str(tmp_path)).read().orderBy("run_at")
    assert collect_rows(history_df, "source", "raw_rows", "clean_rows") == [
        ("orders", 2, 1),
        ("orders", 2, 2),
        ("orders", 2, 1),
    ]
