"""Tests for versioned tables, running totals and the shared folder."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from rillet import ConcurrentWriteError, VersionedTable
from rillet.jobs.workspace import Workspace
from rillet.plans.small import create_arrow_table
from rillet.session import get_shared_folder, unless_configured
from rillet.storage.files import FileStore
from rillet.storage.versioned import BatchKey, RunningTotals
from tests.helpers import CommitFailureInjector, to_sorted_rows


def create_id_table(*values):
    return create_arrow_table([(value,) for value in values], "id bigint")


def test_versions_are_immutable(spark, folder):
    table = VersionedTable(spark, folder, "id bigint")
    assert table.version == 0 and to_sorted_rows(table.read()) == []
    table.append(spark.range(2))
    first_version_df = table.read()
    table.append(create_id_table(2))
    table.replace(create_id_table(9))
    assert to_sorted_rows(first_version_df) == [(0,), (1,)]
    assert [table.read(version).count() for version in range(4)] == [0, 2, 3, 1]
    assert VersionedTable(spark, folder).read_small() == [{"id": 9}]
    with pytest.raises(LookupError):
        table.read(4)


def test_append_is_idempotent_per_writer_and_epoch(spark, folder):
    for writer, epoch in [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 0)]:
        VersionedTable(spark, folder).append(
            create_id_table(epoch), BatchKey(writer, epoch)
        )
    assert to_sorted_rows(VersionedTable(spark, folder).read()) == [(0,), (0,), (1,)]


def test_looks_up_versions_by_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "with space"))
    for epoch, batch_id in enumerate([-4, 7]):
        table.replace(create_id_table(10 * epoch), BatchKey("a", epoch, batch_id))
    assert (table.version_of(-4), table.version_of(7)) == (1, 2)
    assert [table.version_before(BatchKey("a", epoch)) for epoch in range(3)] == [
        0,
        1,
        2,
    ]
    assert to_sorted_rows(table.read_by_batch()) == [(0, -4), (10, 7)]
    assert to_sorted_rows(table.read_by_version()) == [(0, 1), (10, 2)]
    with pytest.raises(LookupError):
        table.version_of(0)


def test_schema_can_change_between_batches(spark, folder):
    table = VersionedTable(spark, folder)
    table.append(spark.range(1).selectExpr("id", "'early' AS note"))
    table.append(create_id_table(1))
    assert to_sorted_rows(table.read()) == [(0, "early"), (1, None)]


def test_failed_write_is_not_visible_to_readers(spark, folder):
    table = VersionedTable(spark, folder)
    table.append(create_id_table(1))
    with pytest.raises(PySparkException, match="halfway"):
        table.append(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('halfway')) AS id")
        )
    with CommitFailureInjector() as injector, injector.at_commit(
        folder, 2, after=False
    ):
        table.append(spark.range(5))
    table.append(create_id_table(2))
    assert to_sorted_rows(table.read()) == [(1,), (2,)]


def test_stale_writer_cannot_overwrite_commit(spark, folder):
    writer = VersionedTable(spark, folder)
    stale_writer = VersionedTable(spark, folder)
    stale_version = stale_writer.version
    writer.replace(create_id_table(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(create_id_table(2), parent=stale_version)
    assert to_sorted_rows(stale_writer.read()) == [(1,)]


def test_running_totals_compact_when_max_folders_exceeded(spark, folder):
    def merge(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    totals = RunningTotals(spark, folder, "id bigint, n bigint", merge, max_folders=2)
    for size in (1, 2, 3, 3):
        totals.add(spark.range(size).selectExpr("id", "1L AS n"), BatchKey("a", size))
    assert [totals.commit(version).n_folders for version in range(4)] == [0, 1, 2, 1]
    assert to_sorted_rows(totals.read()) == [(0, 3), (1, 2), (2, 1)]
    assert to_sorted_rows(totals.read(2)) == [(0, 2), (1, 1)]


def test_workspace_uses_configured_shared_folder(spark, awkward_tables):
    assert Workspace(spark, awkward_tables).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_staged_input_is_retained_only_for_resumable_runs(
    spark, awkward_tables, folder
):
    for work_dir, is_retained in ((None, False), (folder, True)):
        workspace = Workspace(spark, awkward_tables, work_dir)
        with workspace.replay("labeled_words"):
            assert any(Path(workspace.root).rglob("*.parquet"))
        assert any(Path(workspace.root).rglob("*.parquet")) == is_retained


def test_tuning_defaults_do_not_override_user_config(spark):
    with unless_configured(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.rillet.trial": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.rillet.trial") == "x"
    assert spark.conf.get("spark.rillet.trial", None) is None


def test_long_commit_log_is_not_read_entry_by_entry(spark, folder):
    writer = VersionedTable(spark, folder)
    for batch_id in range(80):
        writer.append(create_id_table(batch_id), BatchKey("stream", batch_id, batch_id))
    with mock.patch.object(
        FileStore, "read", autospec=True, side_effect=FileStore.read
    ) as read_spy:
        assert VersionedTable(spark, folder).read().count() == 80
        assert VersionedTable(spark, folder).version_of(2) == 3
        assert VersionedTable(spark, folder).version_before(BatchKey("stream", 2)) == 2
    assert read_spy.call_count < 12
