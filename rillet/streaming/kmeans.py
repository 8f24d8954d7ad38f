"""Mini-batch k-means trainers. Each batch is assigned using the centers from the previous batch.

Unlike naive Bayes, the result therefore depends on batch boundaries and order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.errors import InvalidStartError
from rillet.functions.validity import vector_error
from rillet.functions.vectors import as_array
from rillet.ml.kmeans import KMeans, KMeansModel
from rillet.operators.centers import (
    CENTERS_SCHEMA,
    DEFAULT_MODEL,
    Centers,
    centers_from_rows,
    centers_to_table,
    as_named_models,
)
from rillet.operators.grouped_kmeans import (
    assign_by_group,
    compute_group_centers,
    merge_group_totals,
)
from rillet.operators.kmeans import collect_cluster_totals, with_nearest_center
from rillet.plans.aggregates import collect_ordered
from rillet.plans.reuse import checkpointed
from rillet.plans.small import create_small_df
from rillet.sources.inbox import watch_folder
from rillet.storage.versioned import BatchKey, RunningTotals, VersionedTable
from rillet.streaming.batches import MicroBatch, catch_up
from rillet.streaming.sinks import TableSink
from rillet.streaming.trainer import Trainer

INIT_BATCH_KEY = BatchKey("start")
INIT_VERSION = 1


class KMeansTrainer(Trainer):
    """Trains one model, or several named models in a single pass over each batch.

    The initial centers are stored as the first state version, and each batch adds an immutable
    version. Stored initial centers take precedence over any passed to later trainers.

    Args:
        start: The initial centers. Defaults to those of ``estimator``, or the stored ones.
        estimator: Supplies the column names, which the models inherit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: Centers | Mapping[str, Centers] | None = None,
        estimator: KMeans | None = None,
        **options,
    ) -> None:
        super().__init__(spark, path, **options)
        self.estimator = estimator or KMeans()
        self.state = VersionedTable(spark, f"{path}/state", CENTERS_SCHEMA)
        initial_centers = _get_or_store_initial_centers(
            self.state, start or self.estimator.start
        )
        self.dim = next(iter(initial_centers.values())).dim

    def problem(self, df: DataFrame) -> Column:
        return vector_error(df, self.estimator.getFeaturesCol(), self.dim)

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        features = as_array(valid_df, self.estimator.getFeaturesCol(), self.dim)
        return valid_df.withColumn("features", features)

    def learn(self, batch: MicroBatch) -> None:
        parent = self.state.commit()
        if parent.includes(batch.key):
            return
        models = self.all_centers(parent.version)
        totals = collect_cluster_totals(batch.rows, list(models.values()))
        updated_models = {
            name: model.moved(model_totals)
            for (name, model), model_totals in zip(models.items(), totals)
        }
        self.state.replace(
            centers_to_table(updated_models), batch.key, parent=parent.version
        )

    def all_centers(self, version: int | None = None) -> dict[str, Centers]:
        """Return the centers of every model in a state version (the latest by default)."""
        return centers_from_rows(self.state.read_small(version))

    def centers(self, version: int | None = None, name: str = DEFAULT_MODEL) -> Centers:
        return self.all_centers(version)[name]

    def model(
        self, batch_id: int | None = None, name: str = DEFAULT_MODEL
    ) -> KMeansModel:
        """Return a model snapshot after a batch (the latest by default)."""
        version = None if batch_id is None else self.state.version_of(batch_id)
        return self.estimator.model_of(self.centers(version, name))

    def centers_on_arrival(self, name: str = DEFAULT_MODEL) -> DataFrame:
        """Return, per ``batch_id``, the flattened ``centers`` used to assign that batch's points."""
        versions = range(INIT_VERSION + 1, self.state.version + 1)
        version_batch_pairs = [
            (version - 1, self.state.commit(version).batch_id) for version in versions
        ]
        batches_df = create_small_df(
            self.spark, version_batch_pairs, "version bigint, batch_id bigint"
        )
        model_history_df = self.state.read_by_version().filter(col("model") == name)
        centers = flatten(collect_ordered("cluster_id", "center")).alias("centers")
        centers_df = model_history_df.groupBy("version").agg(centers)
        return centers_df.join(batches_df.dropna(), "version").select(
            "batch_id", "centers"
        )


@dataclass(frozen=True)
class TimedTrainingHandle:
    """Handle returned by ``train_on_timer``. As a context manager, it stops the query on exit."""

    trainer: KMeansTrainer
    query: StreamingQuery

    def model(self) -> KMeansModel:
        """Return the current model."""
        return self.trainer.model()

    def catch_up(self) -> None:
        """Wait until all available files have been processed."""
        catch_up(self.query)

    def stop(self) -> None:
        self.query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def train_on_timer(
    spark: SparkSession,
    folder: str,
    interval: str,
    start: Centers | None,
    *,
    path: str,
    schema: str | StructType = "features array<double>",
) -> TimedTrainingHandle:
    """Start a query that trains k-means on new Parquet files in ``folder`` every ``interval``.

    The model and checkpoint are stored under ``path``. Calling again with the same path resumes
    training and does not require ``start``. Each file is processed exactly once.
    """
    trainer = KMeansTrainer(spark, path, start)
    return TimedTrainingHandle(
        trainer, trainer.start(watch_folder(spark, folder, schema, interval))
    )


class AssignmentLog(TableSink):
    """A trainer observer that logs each point's cluster, using the centers from before its batch.

    ``passthrough_schema`` is the DDL schema of the input columns stored with each assignment.
    """

    def __init__(
        self, trainer: KMeansTrainer, path: str, passthrough_schema: str
    ) -> None:
        self.schema = StructType.fromDDL(
            f"{passthrough_schema}, cluster_id int, sq_dist double"
        )
        super().__init__(trainer.spark, path)
        self._trainer = trainer

    def output(self, batch: MicroBatch) -> DataFrame:
        centers = self._trainer.centers(self._trainer.state.version_before(batch.key))
        return with_nearest_center(batch.rows, centers).select(*self.schema.names)


class GroupedKMeansTrainer(Trainer):
    """Trains one model per value of the ``group`` column, all from the same initial centers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: Centers | None,
        group: str,
        group_type: str = "bigint",
        **options,
    ) -> None:
        super().__init__(spark, path, **options)
        self.group = group
        self._start = _get_or_store_initial_centers(
            VersionedTable(spark, f"{path}/start"), start
        )[DEFAULT_MODEL]
        schema = (
            f"{group} {group_type}, cluster_id int, n_points bigint, sums array<double>"
        )
        merge = partial(merge_group_totals, group=group, dim=self._start.dim)
        self.state = RunningTotals(spark, f"{path}/state", schema, merge)

    def problem(self, df: DataFrame) -> Column:
        features_error = vector_error(df, "features", self._start.dim)
        return when(isnull(self.group), "no_group").otherwise(features_error)

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumn(
            "features", as_array(valid_df, "features", self._start.dim)
        )

    def learn(self, batch: MicroBatch) -> None:
        """Train on a batch, merging, joining and writing state only for the groups it contains."""
        if not self.state.has(batch.key):
            groups_df = checkpointed(batch.rows.select(self.group).distinct())
            totals_df = self.state.read_keys(groups_df, n_groups := groups_df.count())
            assigned_df = assign_by_group(
                batch.rows, groups_df, n_groups, totals_df, self._start
            )
            self.state.add(assigned_df, batch.key)

    def models(self) -> DataFrame:
        """Return all models, with ``center`` and ``weight`` per group and ``cluster_id``."""
        return compute_group_centers(self.state.read(), self.group, self._start)


def _get_or_store_initial_centers(
    table: VersionedTable, start: Centers | Mapping[str, Centers] | None
) -> dict[str, Centers]:
    """Return the stored initial centers, first writing ``start`` if there are none."""
    if not table.version:
        if not start:
            raise InvalidStartError(
                f"{table.path} holds no model, and no start was given"
            )
        if len({model.dim for model in as_named_models(start).values()}) > 1:
            raise InvalidStartError(
                "models that train together need the same dimensions"
            )
        table.replace(centers_to_table(start), INIT_BATCH_KEY)
    return centers_from_rows(table.read_small(INIT_VERSION))
