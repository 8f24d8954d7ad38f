"""Input loaders and output reshaping helpers shared by the naive Bayes jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from rillet.functions.validity import accepted
from rillet.functions.vectors import by_position
from rillet.jobs.workspace import Workspace
from rillet.operators.class_stats import delta_error_reason, merge_deltas
from rillet.operators.features import filter_valid_points, filter_valid_vectors
from rillet.operators.naive_bayes import Classifier, fit_classifier
from rillet.sources.tables import TERM_COUNT_FEATURES

N_FOLDS = 5


def training_points(workspace: Workspace) -> DataFrame:
    """Return the labeled points with a finite label and 16 finite, non-negative counts."""
    return filter_valid_points(
        workspace.table("labeled_points"), TERM_COUNT_FEATURES, non_negative=True
    )


def probe_counts(workspace: Workspace) -> DataFrame:
    """Return the probes with 16 finite, non-negative counts."""
    return filter_valid_vectors(
        workspace.table("probe_points"), TERM_COUNT_FEATURES, non_negative=True
    )


def fit_global_classifier(workspace: Workspace) -> Classifier:
    return fit_classifier(training_points(workspace), TERM_COUNT_FEATURES)


def merged_deltas(workspace: Workspace) -> DataFrame:
    """Deduplicate the valid deltas and merge them into class statistics."""
    valid_deltas = accepted(
        workspace.table("class_deltas"), delta_error_reason(TERM_COUNT_FEATURES)
    )
    return merge_deltas(valid_deltas, TERM_COUNT_FEATURES)


def assign_fold(id_col: str) -> Column:
    """Derive the fold from the ID, so that duplicates of a point land in the same fold."""
    return pmod(id_col, lit(N_FOLDS))


def is_held_out(id_col: str) -> Column:
    return assign_fold(id_col) == 0


def explode_theta(model: DataFrame, *columns: str) -> DataFrame:
    """Explode ``theta`` into one row per feature and select the given columns."""
    return by_position(model, "theta", "theta").select(*columns)


def explode_feature_sums(stats: DataFrame, *columns: str) -> DataFrame:
    """Explode ``sums`` into one ``feature_sum`` per row and select the given columns."""
    return by_position(stats, "sums", "feature_sum").select(*columns)
