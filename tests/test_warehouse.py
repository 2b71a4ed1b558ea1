"""Test atomic table replacement, partition overwrites and scratch directory handling."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.layouts import BY_AREA, TableLayout
from macroseries.warehouse.scratch import (
    new_scratch_dir,
    temporary_working_dir,
    write_through,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

SCHEMA = {"area_id": "bigint", "note": "string"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", SCHEMA, ("area_id",), BY_AREA)


def notes(spark, *rows):
    return make_df(spark, SCHEMA, (dict(zip(SCHEMA, row)) for row in rows))


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == list(SCHEMA.items()) and table.read().isEmpty()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(notes(spark, (1, "old")))
    snapshot_df = table.read()
    table.replace(notes(spark, (2, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(table.read()) == [(2, "new")]
    [superseded_path] = table.versions.superseded()
    assert collect_sorted_rows(spark.read.parquet(superseded_path)) == [(1, "old")]


def test_failed_or_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    table.replace(notes(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("id AS area_id", "raise_error('lost') AS note")
        )

    def interrupt_before_commit(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(FileSystem, "move", interrupt_before_commit)
        table.update(notes(spark, (1, "half"), (3, "half")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.update(notes(spark, (2, "later")))
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "later")]


def test_updates_replace_rows_by_key_and_read_back_in_single_scan(spark, table):
    rng, keys = Random(7), [None, 1, 2, 3, 4, 5]
    expected = {key: ["first"] for key in keys}
    table.replace(notes(spark, *((key, "first") for key in keys)))
    for step in range(10):
        written_keys, cleared_keys = rng.sample(keys, 2), rng.sample(keys, 1)
        expected |= dict.fromkeys(cleared_keys, []) | dict.fromkeys(
            written_keys, [f"{step}a", f"{step}b"]
        )
        rows = [(key, note) for key in written_keys for note in expected[key]]
        table.update(notes(spark, *rows), clear=notes(spark, (cleared_keys[0], "")))
        expected_rows = [
            (key, note) for key, key_notes in expected.items() for note in key_notes
        ]
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            notes(spark, *expected_rows)
        )
    plan = get_physical_plan(table.read())
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    partition_dirs = {str(path) for path in Path(table.versions.path).glob("*/*=*")}
    active_dirs = partition_dirs - set(table.versions.superseded())
    assert collect_sorted_rows(
        spark.read.option("recursiveFileLookup", True).parquet(*active_dirs)
    ) == collect_sorted_rows(table.read())


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    table.replace(notes(spark, (1, "old")))
    with pytest.raises(ValueError, match="to be kept"):
        table.rewrite(set(), notes(spark, (1, "misplaced")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_arbitrary_string_partition_values_round_trip(spark, warehouse):
    table = warehouse.table("by_note", SCHEMA, layout=TableLayout({"note": "note"}))
    df = notes(spark, *enumerate(["", " psa ", "a/b=c%", "007", "PSA"]))
    assert collect_sorted_rows(table.replace(df)) == collect_sorted_rows(df)


def test_temporary_working_dir_cleanup_preserves_other_scratch_data(spark):
    materialized_df = write_through(notes(spark, (1, "kept")))
    with temporary_working_dir(spark) as temp_dir:
        assert collect_sorted_rows(write_through(materialized_df, temp_dir)) == [
            (1, "kept")
        ]
    assert not FileSystem(spark, temp_dir).exists(temp_dir)
    assert collect_sorted_rows(materialized_df) == [(1, "kept")]


def make_mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_scratch_dir_uses_shared_checkpoint_dir():
    scratch_dir = new_scratch_dir(make_mock_cluster_session("hdfs:///shared/"), "step")
    assert scratch_dir.startswith("hdfs:///shared/step-")


def test_cluster_scratch_dir_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_mock_cluster_session(None), "step")
