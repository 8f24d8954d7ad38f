"""Token counts: naive Bayes statistics that treat every feature as categorical.

A *token* pairs a 1-based position with an exact value. Zeros are tokens too, and -0.0 is normalized
to 0.0. The count table has one ``label, pos, token_value, token_count`` row per observed label and
token pair. It grows with feature cardinality, so it is always kept as a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    log,
    log1p,
)

from rillet.errors import UntrainedModelError
from rillet.functions.vectors import build_array, by_position, typed_literal
from rillet.operators.posterior import (
    PREDICTION_OUTPUTS,
    SUMMATION_TOLERANCE,
    posterior,
)
from rillet.operators.sparse_bayes import ROW_MARKER, explode_sparse_entries
from rillet.plans.aggregates import collect_ordered, collect_by_label, sum_vectors
from rillet.plans.bounds import MAX_CLASSES, collect_bounded
from rillet.plans.joins import ROW_OVERHEAD_BYTES, fits_broadcast, lookup_join
from rillet.plans.reuse import spread
from rillet.plans.small import create_small_df

TOKEN_KEY = ["pos", "token_value"]
COUNTS_SCHEMA = "label double, pos int, token_value double, token_count bigint"

# In sparse count tables, the entry at this position holds the label's row count.
ROW_MARKER_POS = ROW_MARKER + 1

LOOKUP_SETTING = "spark.rillet.lookupBytes"
DEFAULT_LOOKUP_BYTES = 64 << 20


def tokens(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``features`` into one ``pos, token_value`` row per element, with ``keep_cols``."""
    exploded_df = by_position(
        df.select(*keep_cols, "features"), "features", "token_value"
    )
    return exploded_df.withColumn("token_value", col("token_value") + 0.0)


def as_counts(tokens_df: DataFrame) -> DataFrame:
    """Convert each labeled token to a row with a count of 1 for merging."""
    return tokens_df.selectExpr("label", *TOKEN_KEY, "1L AS token_count")


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by label and token."""
    return counts.groupBy("label", *TOKEN_KEY).agg(
        F.sum("token_count").alias("token_count")
    )


def count_tokens(points: DataFrame) -> DataFrame:
    """Build the count table from valid labeled points."""
    return merge_counts(as_counts(tokens(points, ["label"])))


def sparse_tokens(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode valid sparse rows into non-zero tokens, plus one per row at ``ROW_MARKER_POS``."""
    entries_df = explode_sparse_entries(df, keep_cols)
    return entries_df.selectExpr(
        *keep_cols, "feature_index + 1 AS pos", "value AS token_value"
    )


def count_sparse_tokens(df: DataFrame) -> DataFrame:
    """Count tokens in valid labeled sparse rows, omitting zeros; see ``with_zero_tokens``."""
    return merge_counts(as_counts(sparse_tokens(df, ["label"])))


def with_zero_tokens(sparse_counts: DataFrame) -> DataFrame:
    """Add counts for implicit zeros to stored or checkpointed sparse counts.

    The zero count at a position is the label's row count minus its non-zero count there, so vectors
    are never densified. Positions that are always zero for a label remain implicit.
    """
    is_row_count = col("pos") == ROW_MARKER_POS
    non_zero_df = sparse_counts.filter(~is_row_count)
    row_counts_df = sparse_counts.filter(is_row_count).selectExpr(
        "label", "token_count AS n_rows"
    )
    non_zero_totals_df = non_zero_df.groupBy("label", "pos").agg(
        F.sum("token_count").alias("n_listed")
    )
    zeros_df = lookup_join(
        non_zero_totals_df, row_counts_df, ["label"], row_bytes=16
    ).selectExpr(
        "label", "pos", "0D AS token_value", "n_rows - n_listed AS token_count"
    )
    return non_zero_df.unionByName(zeros_df.filter("token_count > 0"))


class TokenCounts:
    """Queries over an immutable count table.

    The table should be stored or checkpointed before calling ``lookup``, ``classify`` or
    ``feature_information``, which read it more than once.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @property
    def num_features(self) -> int:
        return max((row.width for row in self._classes), default=1)

    def require_trained(self) -> None:
        if not self._classes:
            raise UntrainedModelError("no token has been counted yet")

    def label_totals(self) -> DataFrame:
        """Return each label's total (``label_total``) and distinct (``n_tokens``) token counts."""
        return self._label_summary().drop("width")

    def needed_by(self, probes_df: DataFrame) -> DataFrame:
        """Return the counts for tokens that occur in at least one of the valid probe vectors."""
        # Aggregate both sides first to avoid join key skew. A semi join would be pushed below
        # the count aggregation and run against every token occurrence.
        probe_tokens_df = tokens(probes_df, []).distinct().hint("merge")
        return self.table.join(probe_tokens_df, TOKEN_KEY).select(*self.table.columns)

    def lookup(
        self,
        probes_df: DataFrame,
        key_cols: Sequence[str],
        max_probes: int | None = None,
    ) -> DataFrame:
        """Return position-ordered ``token_counts`` and ``label_total`` per valid probe and label.

        ``key_cols`` identify each probe (query vector). Tokens not seen with a label count as 0.
        ``max_probes`` is only used to size tasks. If omitted, a batch DataFrame is counted first.
        """
        repartition_by_key = partial(
            spread, by=key_cols, min_tasks=self._lookup_tasks(probes_df, max_probes)
        )
        count = col("token_count")
        default = expr("0L")
        if fits_broadcast(probes_df.sparkSession, **self._lookup_size):
            # Repartition the narrow probe rows now to avoid shuffling the wide join output later.
            joined_df = self._join_tokens(
                repartition_by_key(probes_df), key_cols, count, default
            )
        else:
            joined_df = repartition_by_key(
                self._join_tokens(probes_df, key_cols, count, default)
            )
        per_probe_df = joined_df.groupBy(*key_cols).agg(
            collect_ordered("pos", "by_label").alias("by_pos")
        )
        classes = typed_literal(
            [
                {"index": index, **row.asDict()}
                for index, row in enumerate(self._classes)
            ],
            "array<struct<index: int, label: double, label_total: bigint>>",
        )
        token_counts = build_array(
            self.num_features, lambda j: f"coalesce(get(get(by_pos, {j}), index), 0L)"
        )
        return per_probe_df.select("*", inline(classes)).select(
            *key_cols, "label", token_counts.alias("token_counts"), "label_total"
        )

    def counts(self, vector: Sequence[float]) -> list[Row]:
        """Return ``label, token_counts, label_total`` for one vector, in ascending label order."""
        values = vector.toArray() if hasattr(vector, "toArray") else vector
        if self._classes and len(values) != self.num_features:
            raise ValueError(
                f"expected {self.num_features} features, not {len(values)}"
            )
        probe_df = create_small_df(
            self.table.sparkSession,
            [(0, list(values))],
            "probe int, features array<double>",
        )
        return sorted(
            self.lookup(probe_df, ["probe"], max_probes=1).drop("probe").collect()
        )

    def classify(
        self, probes_df: DataFrame, key_cols: Sequence[str], smoothing: float = 1.0
    ) -> DataFrame:
        """Return ``predicted_label, probability`` per valid probe using categorical naive Bayes.

        If ``c`` of a label's ``n`` rows contain a token and its position has ``V`` distinct values,
        the token's probability is ``(c + smoothing) / (n + V * smoothing)``.
        """
        if not 0 < smoothing < math.inf:
            raise ValueError(f"smoothing must be finite and above 0, not {smoothing}")
        self.require_trained()
        cardinality_df = self.table.groupBy("pos").agg(
            count_distinct("token_value").alias("n")
        )
        n_values = [
            row.n
            for row in collect_bounded(cardinality_df, self.num_features, "positions")
        ]
        n_rows = (
            np.array([row.label_total for row in self._classes]) / self.num_features
        )
        unseen_log_probs = np.log(
            smoothing / (n_rows[:, None] + smoothing * np.array(n_values))
        )
        baseline = np.log(n_rows + smoothing) + unseen_log_probs.sum(axis=1)

        score_delta = log1p(col("token_count") / smoothing)
        deltas_df = self._join_tokens(
            spread(probes_df), key_cols, score_delta, lit(0.0)
        )
        result = posterior(
            col("sums"),
            self._labels,
            PREDICTION_OUTPUTS,
            tolerance=SUMMATION_TOLERANCE,
            pi=baseline,
        )
        delta_sums_df = sum_vectors(deltas_df, key_cols, "by_label", len(self._labels))
        return delta_sums_df.select(*key_cols, result.alias("result")).select(
            *key_cols, "result.*"
        )

    def feature_information(self) -> DataFrame:
        """Return each position's ``n_values`` and ``mutual_information`` with the label in nats."""
        row_counts = [
            (row.label, row.label_total / self.num_features) for row in self._classes
        ]
        total_rows = sum(n_rows for _, n_rows in row_counts)
        row_counts_df = create_small_df(
            self.table.sparkSession, row_counts, "label double, label_rows double"
        )
        token_window = Window.partitionBy(*TOKEN_KEY)
        joint_count = col("token_count").cast("double")
        marginal_product = col("label_rows") * F.sum(joint_count).over(token_window)
        terms_df = self.table.join(broadcast(row_counts_df), "label").select(
            "pos",
            (col("label") == F.min("label").over(token_window)).alias("is_first"),
            (
                joint_count
                / total_rows
                * log(joint_count * total_rows / marginal_product)
            ).alias("term"),
        )
        return terms_df.groupBy("pos").agg(
            count_if("is_first").alias("n_values"),
            F.sum("term").alias("mutual_information"),
        )

    @cached_property
    def _classes(self) -> list[Row]:
        return sorted(collect_bounded(self._label_summary(), MAX_CLASSES, "labels"))

    def _label_summary(self) -> DataFrame:
        return self.table.groupBy("label").agg(
            F.sum("token_count").alias("label_total"),
            F.count("*").alias("n_tokens"),
            F.max("pos").alias("width"),
        )

    @property
    def _labels(self) -> list[float]:
        return [row.label for row in self._classes]

    def _join_tokens(
        self,
        probes_df: DataFrame,
        key_cols: Sequence[str],
        value: Column,
        default: Column,
    ) -> DataFrame:
        """Join each probe token to ``by_label``: one value per label, or null for unseen tokens."""
        by_label = collect_by_label(
            value, typed_literal(self._labels, "array<double>"), default
        )
        lookup_df = self.table.groupBy(*TOKEN_KEY).agg(by_label.alias("by_label"))
        return lookup_join(
            tokens(probes_df, key_cols), lookup_df, TOKEN_KEY, **self._lookup_size
        )

    def _lookup_tasks(self, probes_df: DataFrame, max_probes: int | None) -> int:
        """Estimate the number of tasks needed to look up the probes.

        During aggregation, a task sorts all its probes' tokens, each with one count per label.
        Returns 0 for a stream without ``max_probes``, since it cannot be counted in advance.
        """
        max_task_bytes = int(
            probes_df.sparkSession.conf.get(LOOKUP_SETTING, str(DEFAULT_LOOKUP_BYTES))
        )
        if max_task_bytes < 1:
            raise ValueError(f"{LOOKUP_SETTING} must be positive, not {max_task_bytes}")
        if max_probes is None:
            max_probes = 0 if probes_df.isStreaming else probes_df.count()
        token_bytes = self._lookup_size["row_bytes"] + ROW_OVERHEAD_BYTES
        return math.ceil(max_probes * self.num_features * token_bytes / max_task_bytes)

    @cached_property
    def _lookup_size(self) -> dict[str, int]:
        tokens_per_label = [row.n_tokens for row in self._classes]
        n_tokens = sum(tokens_per_label)
        row_bytes = 8 * len(self._classes) + 32
        can_broadcast = partial(
            fits_broadcast, self.table.sparkSession, row_bytes=row_bytes
        )
        if can_broadcast(max(tokens_per_label, default=0)) and not can_broadcast(
            n_tokens
        ):
            # Broadcast eligibility depends on token overlap between labels, so get an exact count.
            n_tokens = self.table.select(*TOKEN_KEY).distinct().count()
        return {"max_rows": n_tokens, "row_bytes": row_bytes}
