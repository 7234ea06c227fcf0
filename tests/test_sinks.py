"""Tests for keyed table upserts and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import length

from gaugecast.sinks.folders import exists
from gaugecast.sinks.scratch import (
    ensure_checkpoint_folder,
    materialize,
    scratch_tables,
)
from gaugecast.sinks.upserts import REMOVED, KeyedTable


def open_partitioned_table(spark, table_dir):
    """Return a keyed table partitioned by key length."""
    return KeyedTable(
        spark, str(table_dir), ("key",), {"key": length}, snapshot_every=3
    )


@pytest.fixture
def table(spark, tmp_path):
    return open_partitioned_table(spark, tmp_path)


def make_changes_df(spark, **values):
    """Build a DataFrame of changes, where a value of None marks the key for deletion."""
    rows = [(key, value, value is None) for key, value in values.items()]
    return spark.createDataFrame(
        rows, f"key string, value int, {REMOVED} boolean"
    ).coalesce(1)


def test_upserts_match_dict_semantics_across_snapshots(spark, table, tmp_path):
    expected = {}
    for changes in [
        {"a": 1, "b": 1, "z": None},
        {"a": None, "c": 2},
        {"a": 3},
        {"c": None},
        {},
    ]:
        written_df = table.upsert(make_changes_df(spark, **changes))
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert dict(written_df.collect()) == {
            key: value for key, value in changes.items() if value
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    version_types = [
        path.name.partition("-")[2] for path in sorted(tmp_path.glob("0*"))
    ]
    assert version_types == ["snapshot", "changes", "changes"]


def test_repeated_upserts_skip_unaffected_partitions_and_bound_file_count(
    spark, table, tmp_path
):
    def get_file_mtimes(partition="*"):
        return {
            path: path.stat().st_mtime
            for path in tmp_path.glob(f"*/part={partition}/*.parquet")
        }

    table.upsert(make_changes_df(spark, a=1, resting=1))
    initial_mtimes = get_file_mtimes(len("resting"))
    for value in range(40):
        table.upsert(spark.sql(f"SELECT 'a' AS key, {value} AS value"))
        assert len(get_file_mtimes()) <= 5 and len(list(tmp_path.iterdir())) <= 6
    assert get_file_mtimes(len("resting")) == initial_mtimes
    assert sorted(table.read().collect()) == [("a", 39), ("resting", 1)]
    pruned_df = table.read(near=make_changes_df(spark, b=1))
    assert pruned_df.collect() == [("a", 39)]
    assert all("/part=1/" in path for path in pruned_df.inputFiles())


def test_superseded_partitions_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for value in range(1, 5):
        table = open_partitioned_table(spark, tmp_path)
        table.upsert(make_changes_df(spark, a=value))
    assert table.read().collect() == [("a", 4)]
    assert table.superseded() == [
        f"{tmp_path}/{n:012d}-changes/part=1" for n in range(3)
    ]


def test_version_replay_is_idempotent(spark, table):
    table.upsert(make_changes_df(spark, a=1), version=0)
    assert dict(table.upsert(make_changes_df(spark, a=2), version=0).collect()) == {
        "a": 1
    }
    assert table.read().collect() == [("a", 1)]


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, table, tmp_path):
    table.upsert(make_changes_df(spark, a=1))
    table.upsert(make_changes_df(spark, a=2, lost=2))
    max(tmp_path.glob("*-changes/_SUCCESS")).unlink()
    assert (table.version, table.read().collect()) == (0, [("a", 1)])
    table.upsert(make_changes_df(spark, a=3))
    assert (table.version, table.read().collect()) == (1, [("a", 3)])


def test_rejects_stale_version_after_stream_checkpoint_loss(spark, table):
    table.upsert(make_changes_df(spark, a=1), version=7)
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(make_changes_df(spark, a=2), version=0)


def test_read_raises_before_first_upsert(table):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        table.read()


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with scratch_tables(spark) as materialize_scoped:
        (path,) = materialize_scoped(retained_df.coalesce(1)).inputFiles()
        assert exists(spark, path)
    assert not exists(spark, path) and retained_df.count() == 3


def make_unconfigured_session(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(make_unconfigured_session("yarn", []))


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = []
    assert [
        ensure_checkpoint_folder(make_unconfigured_session("local[8]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_read_after_small_upsert_avoids_shuffling_unchanged_rows(
    spark, table, as_if_large
):
    table.upsert(spark.range(5000).selectExpr("string(id) AS key", "1 AS value"))
    table.upsert(make_changes_df(spark, **{"7": 2, "4000": None}))
    current_df = table.read()
    values = dict(current_df.collect())
    assert (len(values), values["7"], "4000" in values) == (4999, 2, False)
    assert count_shuffled_rows(current_df._jdf.queryExecution().executedPlan()) < 50


def test_upserts_are_correct_despite_key_hash_collisions(spark, table, monkeypatch):
    monkeypatch.setattr("gaugecast.operators.joins.BITMAP_WORDS", 1)
    table.upsert(spark.range(2000).selectExpr("string(id) AS key", "1 AS value"))
    table.upsert(spark.range(0, 2000, 2).selectExpr("string(id) AS key", "0 AS value"))
    assert sorted(table.read().collect()) == sorted(
        (str(n), n % 2) for n in range(2000)
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )
