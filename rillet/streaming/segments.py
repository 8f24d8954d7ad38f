"""Streaming user segmentation based on behavioral events."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    when,
    zip_with,
)

from rillet.functions.vectors import build_array, typed_literal
from rillet.operators.centers import (
    CENTERS_SCHEMA,
    DEFAULT_MODEL,
    Centers,
    ClusterTotals,
    centers_from_rows,
    centers_to_table,
)
from rillet.operators.posterior import SUMMATION_TOLERANCE
from rillet.plans.aggregates import sum_vectors
from rillet.plans.reuse import checkpointed, with_pushdown_barrier
from rillet.storage.settings import ImmutableSetting
from rillet.storage.versioned import RunningTotals, VersionedTable
from rillet.streaming.batches import MicroBatch
from rillet.streaming.kmeans import INIT_BATCH_KEY
from rillet.streaming.live import LiveTable
from rillet.streaming.trainer import Trainer

# ``model_version`` is the version of the centers used for the user's latest assignment.
USERS_SCHEMA = (
    "user_id bigint, counts array<bigint>, n_events bigint, profile array<double>, segment int,"
    " n_moves bigint, model_version bigint"
)


class UserSegmenter(Trainer):
    """Clusters users by their cumulative ``event_type`` distribution.

    There is one segment per event type, initialized to that type's one-hot profile. In each batch,
    every active user is assigned once to the nearest segment, and the centers are then updated from
    those profiles. A batch merges and writes only its own users. ``live`` is the table of all
    users, which can be queried while the stream runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, event_types: Sequence[str], **options
    ) -> None:
        super().__init__(spark, path, **options)
        self.types: list[str] = ImmutableSetting(spark, path, "types").fix(
            list(event_types)
        )
        self.users = RunningTotals(
            spark, f"{path}/users", USERS_SCHEMA, _get_latest_per_user
        )
        self.live = LiveTable(self.users, "user_segments")
        self.state = VersionedTable(spark, f"{path}/state", CENTERS_SCHEMA)
        initial_centers = Centers.explicit(
            np.eye(len(event_types)), [1.0] * len(event_types)
        )
        self.state.replace(centers_to_table(initial_centers), INIT_BATCH_KEY)

    def problem(self, df: DataFrame) -> Column:
        is_known_type = coalesce(col("event_type").isin(self.types), lit(False))
        return when(isnull("user_id"), "no_user").when(~is_known_type, "unknown_type")

    def learn(self, batch: MicroBatch) -> None:
        """Commit the user assignments first, then update the centers from the committed rows."""
        parent_commit = self.state.commit()
        if parent_commit.includes(batch.key):
            return
        centers = self.centers(parent_commit.version)
        if not self.users.has(batch.key):
            assigned_df = _assign_segments(self._profiles(batch.rows), centers)
            version_col = lit(parent_commit.version).cast("long")
            self.users.add(
                assigned_df.withColumn("model_version", version_col), batch.key
            )
        self.live.refresh()
        new_centers = centers.moved(self._totals(parent_commit.version))
        self.state.replace(
            centers_to_table(new_centers), batch.key, parent=parent_commit.version
        )

    def centers(self, version: int | None = None) -> Centers:
        return centers_from_rows(self.state.read_small(version))[DEFAULT_MODEL]

    def _profiles(self, events_df: DataFrame) -> DataFrame:
        """Return updated profiles for active users, with their previous segment and move count."""
        type_counts = array(
            *[count_if(col("event_type") == name) for name in self.types]
        )
        user_id = col("user_id").cast("long").alias("user_id")
        active_df = checkpointed(
            events_df.groupBy(user_id).agg(type_counts.alias("added"))
        )
        existing_df = self.users.read_keys(
            active_df.select("user_id"), active_df.count()
        )
        counts = build_array(
            len(self.types), lambda j: f"added[{j}] + coalesce(counts[{j}], 0)"
        )
        return (
            active_df.join(existing_df, "user_id", "left")
            .withColumn("counts", counts)
            .withColumn(
                "n_events", expr("aggregate(counts, 0L, (total, n) -> total + n)")
            )
            .withColumn(
                "profile",
                build_array(len(self.types), lambda j: f"counts[{j}] / n_events"),
            )
        )

    def _totals(self, model_version: int) -> ClusterTotals:
        k = len(self.types)
        assigned_df = self.users.read_parts().filter(
            col("model_version") == model_version
        )
        totals_df = sum_vectors(
            assigned_df, ["segment"], "profile", k, also={"n_users": count("*")}
        )
        n_users = np.zeros(k, np.int64)
        sums = np.zeros((k, k))
        for row in totals_df.collect():
            n_users[row.segment], sums[row.segment] = row.n_users, row.sums
        return ClusterTotals(n_users, np.zeros(k), sums)


def _assign_segments(users: DataFrame, centers: Centers) -> DataFrame:
    """Assign each profile to the nearest segment. Ties within tolerance go to the lowest index."""

    def squared_distance(center: Column) -> Column:
        squared_diffs = zip_with("profile", center, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    coords = typed_literal(centers.coords.tolist(), "array<array<double>>")
    distances_df = with_pushdown_barrier(
        users, "distances", transform(coords, squared_distance)
    )
    threshold = array_min("distances") + SUMMATION_TOLERANCE
    nearest = (
        array_position(transform("distances", lambda dist: dist <= threshold), True) - 1
    )
    return distances_df.withColumn("nearest", nearest.cast("int")).selectExpr(
        "user_id",
        "counts",
        "n_events",
        "profile",
        "nearest AS segment",
        "coalesce(n_moves + int(segment != nearest), 0L) AS n_moves",
    )


def _get_latest_per_user(users: DataFrame) -> DataFrame:
    latest = max_by(struct(*users.columns), "model_version").alias("latest")
    return users.groupBy("user_id").agg(latest).select("latest.*")
