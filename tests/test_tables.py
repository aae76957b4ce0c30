"""Tests for table storage: atomic writes, batch tracking and partition-level overwrites."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.session import materialize, get_shared_dir, run_concurrently
from tallyhouse.sources.layout import KEYS_PER_BLOCK, BlockedTable, DatePartitionedTable
from tallyhouse.sources.table import BatchOrderError, Table
from tests.support.compare import to_multiset
from tests.support.tables import day, create_df


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, root):
    table = Table(spark, root)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert to_multiset(Table(spark, root).read()) == to_multiset([(0,), (10,), (11,)])
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, root):
    table = Table(spark, root)
    table.replace(spark.range(2), 1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('no')) AS id"), 2
        )
    reopened = Table(spark, root)
    assert (reopened.batch_no, reopened.read().count()) == (1, 2)


def test_table_tracks_committed_batches_and_rejects_earlier_batch(spark, root):
    table = Table(spark, root)
    for batch_no in (2, None, 5):
        table.append(spark.range(1), batch_no)
    assert [n for n in range(7) if table.holds(n)] == [2, 5]
    with pytest.raises(BatchOrderError):
        table.append(spark.range(1), 4)


def test_second_writer_fails_on_commit_conflict(spark, root):
    first_writer = Table(spark, root)
    second_writer = Table(spark, root)
    assert not second_writer.exists
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert Table(spark, root).read().count() == 1


def test_reading_nonexistent_table_raises(spark, root):
    with pytest.raises(FileNotFoundError):
        Table(spark, root).read()


def test_unused_folders_excludes_current_data_and_in_progress_writes(spark, root):
    table = Table(spark, root)
    table.replace(spark.range(1))
    (stale_dir,) = Path(root, "data").iterdir()
    table.replace(spark.range(1))
    Path(root, "data", "00000003-0123abcd").mkdir()
    assert table.unused_folders() == [str(stale_dir)]


def test_replace_blocks_preserves_files_of_unaffected_blocks(spark, root):
    table = BlockedTable(spark, root)
    initial_df = spark.range(6).selectExpr(
        f"id * {KEYS_PER_BLOCK} AS ordernumber", "'old' AS state"
    )
    table.replace_blocks(table.blocks_of(initial_df), initial_df)
    initial_files = set(table.read().inputFiles())
    updates_df = create_df(
        spark, "ordernumber bigint, state string", [(5 * KEYS_PER_BLOCK, "new")]
    )
    table = BlockedTable(spark, root)
    assert (table.width, table.blocks_near(updates_df)) == (
        5 * KEYS_PER_BLOCK // 12,
        ["12"],
    )
    table.replace_blocks(["12"], updates_df)
    assert to_multiset(table.read(), "state") == to_multiset(
        [("old",)] * 5 + [("new",)]
    )
    assert (
        len(initial_files),
        len(initial_files & set(table.read().inputFiles())),
    ) == (6, 5)


def test_replace_since_preserves_earlier_rows_in_separate_partitions(spark, root):
    table = DatePartitionedTable(spark, root, "day")
    expected = {}
    for write_no, start in enumerate([0, 5, 5, 8, 3, 9]):
        updates = {day(n): write_no for n in range(start, 10)}
        expected |= updates
        table.replace_since(
            day(start), create_df(spark, "day date, write int", updates.items())
        )
        assert to_multiset(table.read()) == to_multiset(expected.items())
        recent_df = table.read_since(day(start))
        assert to_multiset(spark.read.parquet(*recent_df.inputFiles())) == to_multiset(
            updates.items()
        )
    table.replace_since(date.min, create_df(spark, "day date, write int", []))
    assert table.read().isEmpty()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(get_shared_dir(spark) in file for file in files)


def test_run_concurrently_finishes_remaining_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]
