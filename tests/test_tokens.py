"""Tests for token counts, streaming count tables and the frequent-words summary."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit, spark_partition_id

from rillet import (
    TokenCounts,
    TokenCountTrainer,
    UntrainedModelError,
    replay,
    run_to_end,
)
from rillet.operators.tokens import count_sparse_tokens, count_tokens, with_zero_tokens
from rillet.plans.bounds import BROADCAST_SETTING
from rillet.session import unless_configured
from rillet.sources.inbox import Inbox
from rillet.streaming.tokens import FrequentWordsTrainer, SparseTokenTable
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    get_executed_plan,
    to_sorted_rows,
)

LOOKUP_BYTES_KEY = "spark.rillet.lookupBytes"

parametrize_join_strategy = pytest.mark.parametrize(
    "join", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"]
)


@pytest.fixture
def shared_tokens(spark):
    """Return counts for three labels that share ten tokens, each seen once per label."""
    points = spark.range(15).selectExpr(
        "double(id % 3) AS label", "double(id % 5) AS x"
    )
    return TokenCounts(
        count_tokens(points.selectExpr("label", "array(x, x) AS features"))
    )


def create_identical_probes(spark, n_probes):
    return spark.range(n_probes).selectExpr(
        "int(id) AS id", "array(1D, 9D) AS features"
    )


def test_words_are_indexed_counted_and_looked_up_while_the_stream_runs(spark, folder):
    schema = "label int, word string"
    words = ["ebb", "flow", "neap", "spring"]
    inbox = Inbox(spark, f"{folder}/inbox", schema)
    indexer = StringIndexerModel.from_labels(words, "word", "index")
    assembler = VectorAssembler(inputCols=["index"], outputCol="features")
    stream = inbox.watch("0 seconds").map(indexer.transform).map(assembler.transform)
    live_counts, query = TokenCountTrainer(spark, f"{folder}/tokens", 1).train(stream)
    assert query.isActive and live_counts.counts([0.0]) == []

    inbox.deliver(spark.createDataFrame(zip([0, 1, 0, 1], words), schema), "first")
    query.processAllAvailable()
    snapshot = live_counts.snapshot()
    assert live_counts.counts(Vectors.dense(0.0)) == [(0.0, [1], 2), (1.0, [0], 2)]

    inbox.deliver(spark.createDataFrame([(1, "ebb")], schema), "second")
    query.processAllAvailable()
    assert spark.sql(f"SELECT sum(token_count) FROM {live_counts.name}").first()[0] == 5
    query.stop()
    assert live_counts.counts([0.0]) == [(0.0, [1], 2), (1.0, [1], 3)]
    assert snapshot.counts([0.0]) == [(0.0, [1], 2), (1.0, [0], 2)]


@pytest.mark.parametrize("width", [3, 40])
def test_counts_tokens_by_position_with_totals_per_label(spark, width):
    padding = [7.0] * (width - 3)
    rows = [
        (0.0, [0.0, -1.0, 2.0, *padding]),
        (0.0, [-0.0, 2.0, 2.0, *padding]),
        (5.0, [2.0] * width),
    ]
    counts = TokenCounts(
        count_tokens(spark.createDataFrame(rows, ["label", "features"]))
    )
    assert counts.counts([-0.0, 2.0, 99.0, *padding]) == [
        (0.0, [2, 1, 0] + [2] * len(padding), 2 * width),
        (5.0, [0, 1, 0] + [0] * len(padding), width),
    ]
    with pytest.raises(ValueError, match=f"expected {width} features"):
        counts.counts([0.0])


@parametrize_join_strategy
def test_partition_size_stays_bounded_as_probe_count_grows(spark, shared_tokens, join):
    def get_max_partition_size(n_probes):
        result_df = shared_tokens.lookup(
            create_identical_probes(spark, n_probes), ["id"]
        )
        rows = result_df.withColumn("task", spark_partition_id()).collect()
        assert [row.token_counts for row in rows] == [[1, 0]] * 3 * n_probes
        return max(Counter(row.task for row in rows).values())

    base_probe_count = 200 * spark.sparkContext.defaultParallelism
    with unless_configured(spark, {**join, LOOKUP_BYTES_KEY: "48000"}):
        assert get_max_partition_size(
            5 * base_probe_count
        ) < 1.5 * get_max_partition_size(base_probe_count)


def test_probes_are_shuffled_before_explode_when_counts_are_broadcast(
    spark, shared_tokens
):
    # The broadcast limit fits the ten distinct tokens, but not ten per label.
    with unless_configured(spark, {BROADCAST_SETTING: "2000"}):
        plan = get_executed_plan(
            shared_tokens.lookup(create_identical_probes(spark, 9), ["id"])
        )
    assert plan.index("Generate posexplode") < plan.index(
        "Exchange hashpartitioning(id"
    )


@parametrize_join_strategy
@pytest.mark.parametrize(
    "sizing", [{}, {LOOKUP_BYTES_KEY: "50"}], ids=["default", "tiny tasks"]
)
def test_edge_case_probes_return_one_row_per_key_and_label(spark, join, sizing):
    points = [(0.0, [1.0, 2.0]), (0.0, [1.0, 3.0])]
    counts_df = count_tokens(spark.createDataFrame(points, ["label", "features"]))
    rows = [
        (None, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (2, [5.0, 3.0]),
    ]
    rows += [(3, [None, 3.0]), (4, [1.0]), (5, []), (6, None)]
    probes = spark.createDataFrame(rows, "id int, features array<double>")
    expected = {None: [2, 1], 1: [2, 2], 2: [0, 2], 3: [0, 1], 4: [2, 0]}
    with unless_configured(spark, {**join, **sizing}):
        result_df = TokenCounts(counts_df).lookup(probes, ["id"])
        assert to_sorted_rows(result_df) == [
            (key, 0.0, counts, 4) for key, counts in expected.items()
        ]
        assert TokenCounts(counts_df).lookup(probes.limit(0), ["id"]).isEmpty()
        assert TokenCounts(counts_df.limit(0)).lookup(probes, ["id"]).isEmpty()


def test_lookup_accepts_streaming_probes_without_counting_rows(
    spark, shared_tokens, folder
):
    probes = replay(
        create_identical_probes(spark, 2).withColumn("batch_id", lit(0)), folder
    )
    assert shared_tokens.lookup(probes.rows, ["id"]).isStreaming


def test_lookup_bytes_must_be_positive(spark, shared_tokens):
    with unless_configured(spark, {LOOKUP_BYTES_KEY: "0"}), pytest.raises(
        ValueError, match="positive"
    ):
        shared_tokens.counts([1.0, 1.0])


def test_classify_rejects_empty_counts_and_zero_smoothing(spark):
    points = spark.createDataFrame([(1, 0.0, [1.0])], ["id", "label", "features"])
    with pytest.raises(UntrainedModelError):
        TokenCounts(count_tokens(points.limit(0))).classify(points, ["id"])
    with pytest.raises(ValueError, match="smoothing"):
        TokenCounts(count_tokens(points)).classify(points, ["id"], smoothing=0)


def test_upserted_table_matches_batch_counts_after_compaction(spark, folder):
    rows = [(batch, 1.0, [0, batch + 1], [2.0, 1.0]) for batch in range(4)] + [
        (2, 1.0, [], [])
    ]
    schema = "batch_id int, label double, indices array<int>, vals array<double>"
    points = spark.createDataFrame(rows, schema)
    counts = SparseTokenTable(spark, f"{folder}/tokens", max_folders=2)
    run_to_end(counts.start(replay(points, f"{folder}/input")))
    assert counts.table.commit().n_folders == 2
    assert_same_rows(counts.read(), count_sparse_tokens(points))
    assert to_sorted_rows(with_zero_tokens(counts.read()).filter("pos = 1")) == [
        (1, 1, 0, 1),
        (1, 1, 2, 4),
    ]
    changelog_df = (
        counts.upserts()
        .filter("pos = 1")
        .select("batch_id", "token_count", "change_type")
    )
    assert to_sorted_rows(changelog_df) == [
        (0, 1, "inserted"),
        *[(b, b + 1, "updated") for b in (1, 2, 3)],
    ]


def test_frequent_words_meet_error_bound_with_bounded_state(spark, folder):
    rng = np.random.default_rng(5)
    exact_counts = Counter()
    trainer = FrequentWordsTrainer(spark, folder, capacity=19)
    for batch in range(4):
        words = [str(n) for n in rng.zipf(1.3, 2000)] + [f"burst {batch}"] * 400 * batch
        exact_counts.update(words)
        trainer.update(
            spark.createDataFrame([(1.0, word) for word in words], ["label", "word"])
        )
        summary = {row.word: row.est_count for row in trainer.state.read().collect()}
        assert summary.pop(None) == exact_counts.total() and len(summary) <= 19
        assert all(
            0 <= n - summary.get(word, 0) <= exact_counts.total() / 20
            for word, n in exact_counts.items()
        )
    frequent_words = {row.word for row in trainer.frequent(0.1).collect()}
    frequencies = {word: n / exact_counts.total() for word, n in exact_counts.items()}
    assert {
        word for word, frequency in frequencies.items() if frequency >= 0.1
    } <= frequent_words
    assert all(frequencies[word] >= 0.049 for word in frequent_words)
    with pytest.raises(ValueError):
        trainer.frequent(0.01)


def test_word_seen_once_in_short_stream_is_not_frequent(spark, folder):
    words = ["common"] * 216 + ["just enough"] * 3 + ["once"]
    trainer = FrequentWordsTrainer(spark, folder)
    trainer.update(
        spark.createDataFrame([(1.0, word) for word in words], ["label", "word"])
    )
    assert to_sorted_rows(trainer.frequent(0.01)) == [
        (1, "common", 216, 220),
        (1, "just enough", 3, 220),
    ]
