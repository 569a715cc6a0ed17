import random
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.errors import ConfigurationError, SourceError
from txnlens.sinks.keyed import KeyedTable
from txnlens.sinks.tables import VersionLog, publish_table, read_table
from txnlens.sources import filesystem
from txnlens.workspace import scratch_path, shared_dir


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(SourceError):
        read_table(spark, root)
    publish_table(spark.range(1), root)
    with pytest.raises(InterruptedError), VersionLog(spark, root).publish() as path:
        spark.range(2).write.parquet(path)
        raise InterruptedError
    assert read_table(spark, root).count() == 1
    publish_table(spark.range(3), root)
    assert read_table(spark, root).count() == 3
    (superseded,) = VersionLog(spark, root).superseded()
    assert spark.read.parquet(superseded).count() == 1


@pytest.mark.parametrize("fan_in", [2, 3, 100])
def test_changes_apply_in_order(spark, tmp_path, fan_in):
    def make_df(*rows):
        return create_df(spark, "key string, n int", rows)

    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=fan_in)
    table.replace_all(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(make_df(("a", 6), (None, 7)))
    table.amend(add=make_df(("c", 8)), delete=make_df(("b", 0)))
    table.append(make_df(("b", 9)))
    expected = [("a", 6), ("b", 9), ("c", 4), ("c", 8), (None, 5), (None, 7)]
    assert_same_rows(
        collect_rows(KeyedTable(spark, str(tmp_path), ["key"]).read()), expected
    )
    assert len(table.versions.current()) <= fan_in


def test_compaction_preserves_deletes_against_older_versions(
    spark, tmp_path, no_broadcasts
):
    rng, expected = random.Random(1), []
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    for n in range(7):
        added_rows, deleted_keys = [
            (rng.randrange(9), n) for _ in range(5)
        ], rng.sample(range(9), 2)
        table.amend(
            create_df(spark, "key int, n int", added_rows),
            create_df(spark, "key int", zip(deleted_keys)),
        )
        expected = [row for row in expected if row[0] not in deleted_keys] + added_rows
    assert [version.tier for version in table.versions.current()] == [2, 1, 0]
    assert_same_rows(collect_rows(table.read()), expected)


def test_keeps_latest_version_per_key_regardless_of_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2, latest_by=["version"])
    for rows in ([(1, 5), (1, 5), (2, 1)], [(1, 3), (3, 1)], [(1, 4), (2, 2)]):
        table.append(create_df(spark, "key int, version int", rows))
    assert sorted(collect_rows(table.read())) == [(1, 5), (1, 5), (2, 2), (3, 1)]


def test_commit_cost_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path))
    for batch_id in range(100):
        table.append(spark.range(10, numPartitions=1), batch_id)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("*/rows/*.parquet")
    )
    assert (
        table.read().count() == 1000
        and rows_written < 3000
        and len(table.versions.current()) < 10
    )

    exists_spy = MagicMock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    table.append(spark.range(1), 100)
    assert exists_spy.call_count <= 3
    assert (
        VersionLog(spark, str(tmp_path)).has_batch(100) and exists_spy.call_count < 30
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_dir(mock_spark)
