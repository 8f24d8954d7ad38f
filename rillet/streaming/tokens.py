"""Running token counts for dense vectors, high-dimensional sparse vectors and open vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.validity import label_error
from rillet.operators.sketches import (
    SUMMARY_SCHEMA,
    get_frequent_words,
    update_frequent_words,
)
from rillet.operators.tokens import (
    COUNTS_SCHEMA,
    ROW_MARKER_POS,
    TOKEN_KEY,
    TokenCounts,
    count_tokens,
    merge_counts,
    sparse_tokens,
)
from rillet.session import unless_configured
from rillet.sources.stream import Stream
from rillet.storage.settings import ImmutableSetting
from rillet.storage.versioned import RunningTotals, VersionedTable
from rillet.streaming.batches import MicroBatch, start_sink
from rillet.streaming.live import LARGE_STATE_SETTINGS, LiveTable, write_stateful
from rillet.streaming.trainer import PointTrainer, Trainer


class LiveTokenCounts(LiveTable):
    """The current token counts, queryable in SQL under ``name`` during training."""

    def snapshot(self, version: int | None = None) -> TokenCounts:
        """Return a consistent snapshot of counts and totals at ``version`` (default: latest)."""
        return TokenCounts(self.table.read(version))

    def counts(self, vector) -> list[Row]:
        """Look up a single vector in the latest version; see ``TokenCounts.counts``."""
        return self.snapshot().counts(vector)


class TokenCountTrainer(PointTrainer):
    """Counts tokens per label. A batch writes only its own counts; nothing is ever evicted."""

    def __init__(
        self, spark: SparkSession, path: str, num_features: int | None = None, **options
    ) -> None:
        super().__init__(spark, path, num_features, **options)
        self.state = RunningTotals(spark, f"{path}/state", COUNTS_SCHEMA, merge_counts)
        self.live = LiveTokenCounts(self.state, "token_counts")

    def learn(self, batch: MicroBatch) -> None:
        self.state.add_merged(count_tokens(batch.rows), batch.key)
        self.live.refresh()

    def train(
        self, source: Stream | DataFrame
    ) -> tuple[LiveTokenCounts, StreamingQuery]:
        """Start training and return the live model and the streaming query."""
        return self.live, self.start(source)


class SparseTokenTable:
    """Non-zero token counts for high-dimensional sparse vectors, too large to fit in memory.

    A streaming aggregation in update mode emits only the entries a batch changed, with their new
    counts. They are upserted in one commit, so per-batch cost is independent of table size. The
    same commit stores each label's row count, from which its zero-token counts are derived.
    """

    def __init__(self, spark: SparkSession, path: str, max_folders: int = 64) -> None:
        self.table = VersionedTable(spark, path, f"{COUNTS_SCHEMA}, change_type string")
        self._max_folders = max_folders

    def start(
        self, source: Stream | DataFrame, batch_col: str | None = None
    ) -> StreamingQuery:
        """Start counting a stream of valid ``label, indices, vals`` rows.

        An entry is an insert if all its rows arrived in one batch. Batches are identified by
        ``batch_col`` if given, otherwise by the batch timestamp, which is stable across replays.
        """
        batch_marker = col(batch_col) if batch_col else current_timestamp()
        counts = Stream.of(source).map(lambda df: _running_counts(df, batch_marker))
        stream = counts.with_settings(LARGE_STATE_SETTINGS)
        checkpoint_path = f"{self.table.path}/checkpoint"
        return start_sink(stream, self._upsert, checkpoint_path, output_mode="update")

    def read(self, version: int | None = None) -> DataFrame:
        """Return the counts at ``version``, with each label's row count at ``ROW_MARKER_POS``."""
        # Counts increase monotonically, so an entry's maximum is its latest value.
        grouped = self.table.read(version).groupBy("label", *TOKEN_KEY)
        return grouped.agg(F.max("token_count").alias("token_count"))

    def upserts(self) -> DataFrame:
        """Return the token changelog: ``batch_id``, running count and ``change_type``."""
        return self.table.read_by_batch().filter(col("pos") != ROW_MARKER_POS)

    def _upsert(self, batch: MicroBatch) -> None:
        write_stateful(batch, self.table, self.table.append)
        latest_commit = self.table.commit()
        if latest_commit.n_folders > self._max_folders:
            compacted_df = self.read(latest_commit.version).withColumn(
                "change_type", lit("unchanged")
            )
            self.table.replace(compacted_df, parent=latest_commit.version)


class FrequentWordsTrainer(Trainer):
    """Tracks frequent words in ``label, word`` rows, using ``capacity`` counters per label."""

    def __init__(
        self, spark: SparkSession, path: str, capacity: int = 800, **options
    ) -> None:
        super().__init__(spark, path, **options)
        self.capacity: int = ImmutableSetting(spark, path, "capacity").fix(capacity)
        self.state = VersionedTable(spark, f"{path}/state", SUMMARY_SCHEMA)

    def problem(self, df: DataFrame) -> Column:
        return coalesce(label_error(), when(isnull("word"), "null_word"))

    def learn(self, batch: MicroBatch) -> None:
        parent_version = self.state.version
        summary_df = update_frequent_words(
            self.state.read(parent_version), batch.rows, self.capacity
        )
        # Spark applies a window rank limit before the shuffle only up to this threshold.
        conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(self.capacity + 2)}
        with unless_configured(summary_df.sparkSession, conf):
            self.state.replace(summary_df, batch.key, parent=parent_version)

    def frequent(self, min_support: float) -> DataFrame:
        """Return all words in at least ``min_support`` of a label's rows, with few false positives."""
        return get_frequent_words(self.state.read(), self.capacity, min_support)


def _running_counts(df: DataFrame, batch_marker: Column) -> DataFrame:
    tokens_df = sparse_tokens(
        df.withColumn("_batch", batch_marker), ["label", "_batch"]
    )
    is_new = F.min("_batch") == F.max("_batch")
    return tokens_df.groupBy("label", *TOKEN_KEY).agg(
        count("*").alias("token_count"),
        when(is_new, "inserted").otherwise("updated").alias("change_type"),
    )
