"""Tests for long-running trainers: processing-time triggers and constant per-batch cost."""

import os
from functools import partial
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from rillet import Centers, MicroBatch, replay, run_to_end, train_on_timer
from rillet.functions.vectors import by_position
from rillet.plans.small import create_arrow_table
from rillet.session import unless_configured
from rillet.storage.versioned import BatchKey
from rillet.streaming.bayes import DeduplicatingTrainer
from rillet.streaming.fanout import ReconciledFanOut
from rillet.streaming.kmeans import GroupedKMeansTrainer
from tests.helpers import NAN, NO_BROADCASTS, CommitFailureInjector, to_sorted_rows

BATCHES, BATCH_ROWS = 6, 200


@pytest.fixture
def all_new(spark, folder):
    """Return a stream of equal-sized batches in which no ID, group or token repeats."""
    input_df = spark.range(0, BATCHES * BATCH_ROWS, 1, 1).selectExpr(
        f"id DIV {BATCH_ROWS} AS batch_id",
        "id",
        "0D AS label",
        "array(double(id)) AS features",
    )
    return replay(input_df, f"{folder}/input")


def get_written_row_counts(table):
    data_dirs = sorted(Path(table.path.removeprefix("file:"), "data").iterdir())
    return [pq.read_table(data_dir).num_rows for data_dir in data_dirs]


def test_timed_training_ingests_new_files_across_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    options = {"path": str(tmp_path / "model")}
    input_dir.mkdir()

    def write_input_file(name, values, mtime=None):
        pq.write_table(
            create_arrow_table([([x],) for x in values], "features array<double>"),
            input_dir / "_",
        )
        os.utime(input_dir / "_", mtime and (mtime, mtime))
        (input_dir / "_").rename(input_dir / name)

    initial_centers = Centers.explicit([[0.0], [10.0]], [1.0, 1.0])
    with train_on_timer(
        spark, str(input_dir), "100 milliseconds", initial_centers, **options
    ) as training:
        for i, values in enumerate([[1.0, 2.0], [12.0]]):
            write_input_file(f"early-{i}.parquet", values)
            while training.trainer.state.version < i + 2:
                training.catch_up()
        assert training.query.isActive and training.model().weights.tolist() == [3, 2]
    assert not training.query.isActive

    write_input_file("backfill.parquet", [5.0, 14.0], mtime=1e9)
    with train_on_timer(
        spark, str(input_dir), "100 milliseconds", None, **options
    ) as training:
        training.catch_up()
    assert training.model().weights.tolist() == [4, 3]
    np.testing.assert_allclose(training.model().centers, [[2.0], [12.0]])


def test_deduplication_changelog_size_is_stable_across_batches(
    spark, all_new, tmp_path
):
    trainer = DeduplicatingTrainer(
        spark, f"{tmp_path}/model", 1, "id", quarantine=False
    )
    trainer.run(all_new)
    changelog_sizes = [
        sum(path.stat().st_size for path in tmp_path.rglob(f"{version}.changelog"))
        for version in range(1, BATCHES + 1)
    ]
    assert 0 < max(changelog_sizes) < 1.5 * min(changelog_sizes)
    assert trainer.classifier().n_rows.tolist() == [BATCHES * BATCH_ROWS]


def test_quarantined_record_does_not_block_later_record_with_same_id(spark, folder):
    rows = [
        (0, 1, None),
        (0, 2, 0.0),
        (0, 2, 0.0),
        (0, None, 0.0),
        (1, 1, 0.0),
        (1, 2, 5.0),
    ]
    points_df = spark.createDataFrame(rows, "batch_id int, id int, label double")
    points_df = points_df.selectExpr("*", "array(1D) AS features")
    trainer = DeduplicatingTrainer(spark, f"{folder}/model", 1, "id")
    trainer.run(replay(points_df, f"{folder}/input"))
    assert (trainer.classifier().labels, trainer.classifier().n_rows.tolist()) == (
        [0.0],
        [2],
    )
    assert to_sorted_rows(trainer.quarantine().read().select("reason")) == [
        ("bad_label",),
        ("no_id",),
    ]
    with pytest.raises(TypeError, match="once per stream"):
        trainer.update(points_df)


def test_batch_writes_only_updated_groups(spark, all_new, folder):
    initial_centers = Centers.explicit([[0.0]], [1.0])
    trainer = GroupedKMeansTrainer(
        spark, f"{folder}/model", initial_centers, "id", quarantine=False
    )
    trainer.run(all_new)
    assert get_written_row_counts(trainer.state) == [BATCH_ROWS] * BATCHES
    assert trainer.state.read_keys(spark.range(3), 3).count() == 3


def test_reconciliation_merges_only_current_batch_tokens(
    spark, all_new, folder, monkeypatch
):
    fan_out = ReconciledFanOut(spark, f"{folder}/consumers", 1)
    monkeypatch.setattr(fan_out.tokens.live, "refresh", lambda: None)
    monkeypatch.setattr(
        fan_out.tokens.state, "read", lambda: pytest.fail("merged all tokens")
    )
    run_to_end(fan_out.start(all_new))
    expected_totals = [
        (BATCH_ROWS * n_batches,) * 2 for n_batches in range(1, BATCHES + 1)
    ]
    assert (
        to_sorted_rows(fan_out.table.read().select("token_entries", "token_total"))
        == expected_totals
    )


def test_reconciliation_does_not_recompute_token_counts(spark, all_new, folder):
    fan_out = ReconciledFanOut(spark, f"{folder}/consumers", 1)
    with mock.patch(
        "rillet.operators.tokens.by_position", wraps=by_position
    ) as explode_spy:
        run_to_end(fan_out.start(all_new))
    assert explode_spy.call_count == BATCHES


def test_batch_is_cached_before_concurrent_consumers_run(spark, folder, monkeypatch):
    fan_out = ReconciledFanOut(spark, folder, 1)
    was_cached = []

    def record_cache_state_and_learn(learn, batch):
        cache_builder = (
            batch.rows.select("*")._jdf.queryExecution().optimizedPlan().cacheBuilder()
        )
        was_cached.append(cache_builder.isCachedColumnBuffersLoaded())
        learn(batch)

    for trainer in (fan_out.classifier, fan_out.tokens):
        monkeypatch.setattr(
            trainer, "learn", partial(record_cache_state_and_learn, trainer.learn)
        )
    points_df = spark.range(9).selectExpr(
        "0D AS label", "array(double(id)) AS features"
    )
    fan_out(MicroBatch(points_df, BatchKey("stream", 0, 0)))
    assert was_cached == [True, True]


@pytest.mark.parametrize("join", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_edge_case_batches_are_reconciled_across_compaction_and_crash(
    spark, folder, monkeypatch, join
):
    invalid_rows = [
        (None, [1.0]),
        (NAN, [1.0]),
        (0.0, None),
        (0.0, []),
        (0.0, [None]),
        (0.0, [-1.0]),
    ]
    batches = [
        invalid_rows,
        [(0.0, [0.0]), (0.0, [0.0]), (0.0, [2.0])],
        [(-0.0, [-0.0]), (1.0, [2.0])],
        [(0.0, [0.0]), *invalid_rows],
        [(1.0, [2.0]), (1.0, [3.0])],
        invalid_rows,
        [(1.0, [3.0]), (1.0, [4.0])],
    ]
    rows = [
        (batch_id, *point)
        for batch_id, points in enumerate(batches)
        for point in points
    ]
    input_df = spark.createDataFrame(
        rows, "batch_id int, label double, features array<double>"
    )
    stream = replay(input_df, f"{folder}/input")
    fan_out = ReconciledFanOut(spark, f"{folder}/consumers", 1)
    monkeypatch.setattr(fan_out.tokens.state, "_max_folders", 4)
    with unless_configured(spark, join), CommitFailureInjector() as failure_injector:
        with failure_injector.at_commit(
            f"{folder}/consumers/reconciliation", 3, after=False
        ):
            run_to_end(fan_out.start(stream))
        run_to_end(fan_out.start(stream))
    assert fan_out.tokens.state.commit().n_folders == 3
    assert to_sorted_rows(fan_out.table.read()) == [
        (0, 0, 0, 0, 0, 0.0, 0, 0),
        (1, 3, 2, 1, 3, 2.0, 2, 3),
        (2, 2, 2, 2, 5, 4.0, 3, 5),
        (3, 1, 1, 2, 6, 4.0, 3, 6),
        (4, 2, 2, 2, 8, 9.0, 4, 8),
        (5, 0, 0, 2, 8, 9.0, 4, 8),
        (6, 2, 2, 2, 10, 16.0, 5, 10),
    ]
