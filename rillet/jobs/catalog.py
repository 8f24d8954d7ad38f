"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rillet.jobs.bayes import evaluation as bayes_evaluation
from rillet.jobs.bayes import language, scoring, sparse
from rillet.jobs.bayes import static as bayes_static
from rillet.jobs.bayes import streaming as bayes_streaming
from rillet.jobs.ingest import features, sinks, sources
from rillet.jobs.kmeans import applied, embeddings
from rillet.jobs.kmeans import evaluation as kmeans_evaluation
from rillet.jobs.kmeans import static as kmeans_static
from rillet.jobs.kmeans import streaming as kmeans_streaming
from rillet.jobs.tokens import static as token_static
from rillet.jobs.tokens import streaming as token_streaming

JOB_MODULES = (
    sources,
    features,
    sinks,
    bayes_streaming,
    bayes_static,
    scoring,
    bayes_evaluation,
    sparse,
    language,
    token_streaming,
    token_static,
    kmeans_streaming,
    kmeans_static,
    kmeans_evaluation,
    embeddings,
    applied,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
