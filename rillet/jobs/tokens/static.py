"""Batch jobs that extract and count tokens in static tables. Negative features are allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rillet.functions.validity import accepted, label_error
from rillet.jobs.workspace import Workspace
from rillet.operators.features import (
    filter_valid_points,
    filter_valid_sparse_counts,
    filter_valid_vectors,
)
from rillet.operators.sketches import estimate_cardinalities
from rillet.operators.tokens import (
    TokenCounts,
    count_sparse_tokens,
    count_tokens,
    tokens,
    with_zero_tokens,
)
from rillet.plans.reuse import checkpointed
from rillet.sources.tables import (
    MEASUREMENT_FEATURES,
    SPARSE_FEATURES,
    TERM_COUNT_FEATURES,
)


def token_explode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode each stored vector into one labeled token per element, including zeros.

    Returns 16 rows per valid labeled vector, whether it is stored as dense or sparse.
    """
    points_df = filter_valid_points(
        Workspace(spark, data_dir, work_dir).table("stored_vectors"),
        TERM_COUNT_FEATURES,
    )
    return tokens(points_df, ["vector_id", "label"]).select(
        "vector_id", "pos", "label", "token_value"
    )


def token_label_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the total and distinct token counts for each label.

    Returns one row per label. The total counts tokens, so it is 16 times the label's point count.
    """
    return TokenCounts(
        _token_count_table(Workspace(spark, data_dir, work_dir))
    ).label_totals()


def token_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Filter the token counts to the rows needed for probe lookups.

    Returns one row per label and token, for tokens that appear in at least one valid probe.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return TokenCounts(_token_count_table(workspace)).needed_by(
        _valid_probes(workspace)
    )


def token_classify(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the probes from the token counts, treating each feature as categorical.

    Returns one row per valid probe, with the predicted label and its probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    counts = TokenCounts(checkpointed(_token_count_table(workspace)))
    return counts.classify(_valid_probes(workspace), ["probe_id"])


def token_feature_information(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the mutual information between each feature and the label, in nats.

    Returns one row per feature position. A value of 0 means the feature alone is uninformative.
    """
    counts = TokenCounts(
        checkpointed(_token_count_table(Workspace(spark, data_dir, work_dir)))
    )
    return counts.feature_information()


def token_sparse_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the high-dimensional sparse points, including implicit zeros.

    Returns one row per label, position and value, for positions with at least one nonzero value
    for that label.
    """
    raw_df = Workspace(spark, data_dir, work_dir).table("sparse_points")
    points_df = filter_valid_sparse_counts(
        accepted(raw_df, label_error()), SPARSE_FEATURES
    )
    return with_zero_tokens(checkpointed(count_sparse_tokens(points_df)))


def token_cardinality_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each feature's cardinality to find those that would inflate the token count table.

    Returns one row per feature position in the labeled and unlabeled points tables. Estimates are
    typically within 1%.
    """
    workspace = Workspace(spark, data_dir, work_dir)

    def estimate_for_table(table_name: str, width: int) -> DataFrame:
        estimates_df = estimate_cardinalities(
            filter_valid_vectors(workspace.table(table_name), width)
        )
        return estimates_df.select(lit(table_name).alias("table_name"), "*")

    labeled_df = estimate_for_table("labeled_points", TERM_COUNT_FEATURES)
    return labeled_df.unionByName(
        estimate_for_table("unlabeled_points", MEASUREMENT_FEATURES)
    )


def _token_count_table(workspace: Workspace) -> DataFrame:
    return count_tokens(
        filter_valid_points(workspace.table("labeled_points"), TERM_COUNT_FEATURES)
    )


def _valid_probes(workspace: Workspace) -> DataFrame:
    return filter_valid_vectors(workspace.table("probe_points"), TERM_COUNT_FEATURES)
