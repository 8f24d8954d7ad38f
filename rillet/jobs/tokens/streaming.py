"""Streaming jobs that maintain and query running token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.validity import accepted, label_error, rejected, vector_error
from rillet.jobs.workspace import Workspace
from rillet.operators.features import (
    assemble_features,
    index_error_reason,
    index_strings,
    filter_valid_sparse_counts,
)
from rillet.sources.tables import SPARSE_FEATURES, TERM_COUNT_FEATURES
from rillet.streaming.batches import run_to_end
from rillet.streaming.serving import LiveTokenLookup
from rillet.streaming.tokens import (
    FrequentWordsTrainer,
    SparseTokenTable,
    TokenCountTrainer,
)

HEAVY_HITTER_THRESHOLD = 0.01


def token_stream_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running token counts per label in a live table.

    Returns one row per observed label, position and value. Invalid points are quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = TokenCountTrainer(spark, workspace.path("tokens"), TERM_COUNT_FEATURES)
    with workspace.replay("labeled_points") as points:
        live_counts, query = trainer.train(points)
        run_to_end(query)
    return live_counts.read()


def token_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count tokens on the stream, then look up the per-label counts and totals for every probe.

    Returns one row per valid probe and label. The count at each position is the number of points
    with that label whose value matches the probe's.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = TokenCountTrainer(
        spark, workspace.path("tokens"), TERM_COUNT_FEATURES, quarantine=False
    )
    with workspace.replay("labeled_points", "label", "features") as points:
        trainer.run(points)
    probes_df = workspace.table("probe_points")
    error = vector_error(probes_df, "features", TERM_COUNT_FEATURES)
    workspace.publish("quarantine", rejected(probes_df, error))
    # Use the total row count as an upper bound: it reads no columns, whereas counting only valid
    # probes would validate every vector.
    max_probes = probes_df.count()
    return trainer.live.snapshot().lookup(
        accepted(probes_df, error), ["probe_id"], max_probes
    )


def token_live_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up streaming probes in the current token counts while training is running.

    Returns one row per valid probe and label, using the training batches up to and including the
    probe's batch.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = TokenCountTrainer(
        spark, workspace.path("tokens"), TERM_COUNT_FEATURES, quarantine=False
    )
    lookup = LiveTokenLookup(trainer, workspace.path("lookups"), "probe_id")
    with (
        workspace.replay("labeled_points", "label", "features") as points,
        workspace.replay("probe_points") as probes,
    ):
        lookup.run_in_step(points, probes)
    return lookup.answers.read()


def word_token_stream_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Vectorize and count the stream of labeled words, then look up every vocabulary word.

    Returns one row per label and vocabulary word, with a count of 0 for unseen pairs. Rows with
    out-of-vocabulary words or invalid labels are quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vocab_df = workspace.table("vocabulary")
    trainer = TokenCountTrainer(
        spark, workspace.path("tokens"), 1, screen=index_error_reason()
    )
    with workspace.replay("labeled_words") as words:
        indexed_words = words.map(lambda df: index_strings(df, vocab_df))
        trainer.run(indexed_words.map(lambda df: assemble_features(df, ["word_index"])))
    vocab_features_df = assemble_features(vocab_df, ["word_index"])
    counts_df = trainer.live.snapshot().lookup(
        vocab_features_df, ["word_index", "word"]
    )
    return counts_df.selectExpr(
        "label", "word_index", "word", "token_counts[0] AS token_count", "label_total"
    )


def token_counts_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the sparse points' token counts into a persistent table, and return its change log.

    Returns one row per batch and changed entry, with the cumulative count. Zeros are not stored.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    counts = SparseTokenTable(spark, workspace.path("tokens"))
    with workspace.replay("sparse_points", "label", "indices", "vals") as points:
        labeled_points = points.map(lambda df: accepted(df, label_error()))
        valid_points = labeled_points.map(
            lambda df: filter_valid_sparse_counts(df, SPARSE_FEATURES)
        )
        run_to_end(counts.start(valid_points, batch_col="batch_id"))
    return counts.upserts().select(
        "batch_id", "label", "pos", "token_value", "token_count", "change_type"
    )


def token_frequent_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the stream's heavy hitters (words in at least 1% of a label's rows) with bounded state.

    Returns one row per label and word. There are no false negatives, and counts are underestimated
    by at most 0.125% of the label's row count.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = FrequentWordsTrainer(spark, workspace.path("frequent"), quarantine=False)
    with workspace.replay("labeled_words", "label", "word") as words:
        trainer.run(words)
    return trainer.frequent(HEAVY_HITTER_THRESHOLD)
