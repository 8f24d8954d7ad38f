"""Language identification jobs, trained on a stream and evaluated on a 20% holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, isnotnull

from rillet.errors import UntrainedModelError
from rillet.functions.text import extract_vocabulary_words, word_counts
from rillet.functions.vectors import typed_literal
from rillet.jobs.bayes.inputs import is_held_out
from rillet.jobs.workspace import Workspace
from rillet.operators.classifier_metrics import confusion_matrix
from rillet.plans.reuse import spread
from rillet.plans.small import create_empty_df
from rillet.sources.replay import with_hashed_batches
from rillet.sources.tables import stream_table
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.sparse_bayes import TextBayesTrainer

# A language's label is its index in this tuple.
LANGUAGES = ("de", "en", "es", "fr")

# Four common stop words per language. Their counts form the feature vector.
MARKER_WORDS = tuple("der die und das the of and to el los que y le les des et".split())

TRAINING_BATCHES = 3


def document_language_confusion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a four-language classifier on 16 word counts and return its confusion matrix.

    Returns one row per (true language, predicted language) pair in the holdout set. This is the
    library's minimal end-to-end pipeline: feature extraction, streaming, training and scoring.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    documents = workspace.table("documents")
    is_holdout = is_held_out("doc_id")
    path = workspace.path("classifier")
    trainer = NaiveBayesTrainer(spark, path, len(MARKER_WORDS), quarantine=False)
    train_df = _to_labeled_points(documents.filter(~is_holdout))
    batched_df = with_hashed_batches(train_df, "doc_id", TRAINING_BATCHES)
    with workspace.replay_rows(batched_df, "documents") as points:
        trainer.run(points)

    confusion_df = confusion_matrix(
        _to_labeled_points(documents.filter(is_holdout)), trainer.classifier()
    )
    languages = typed_literal(LANGUAGES, "array<string>")
    return confusion_df.select(
        get(languages, col("label").cast("int")).alias("lang"),
        get(languages, col("predicted_label").cast("int")).alias("predicted_lang"),
        col("n_rows").alias("n_docs"),
    )


def document_language_learned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on all words and languages in a document stream, then classify the holdout set.

    Returns one row per holdout document. All state needed to classify new text is persisted in the
    work directory.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    is_holdout = is_held_out("doc_id")
    trainer = TextBayesTrainer(spark, workspace.path("classifier"), quarantine=False)
    stream = stream_table(spark, data_dir, "documents")
    trainer.run(
        stream.map(
            lambda df: df.filter(~is_holdout).selectExpr("lang AS label", "text")
        )
    )

    holdout_df = (
        workspace.table("documents").filter(is_holdout).dropna(subset=["text", "lang"])
    )
    try:
        predictions = trainer.classify(holdout_df, ["doc_id", "lang"])
    except UntrainedModelError:
        return create_empty_df(
            spark, "doc_id bigint, lang string, predicted_lang string"
        )
    return predictions.selectExpr("doc_id", "lang", "predicted_label AS predicted_lang")


def _to_labeled_points(documents: DataFrame) -> DataFrame:
    valid_df = spread(
        documents.filter(isnotnull("text") & col("lang").isin(*LANGUAGES))
    )
    position = array_position(typed_literal(LANGUAGES, "array<string>"), col("lang"))
    return valid_df.withColumn(
        "markers", extract_vocabulary_words("text", MARKER_WORDS)
    ).select(
        "doc_id",
        (position - 1).cast("double").alias("label"),
        word_counts("markers", MARKER_WORDS).alias("features"),
    )
