"""From raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` holds the tables ``documents``, ``labels`` and ``benchmark`` (see ``rillet.llm.jobs``).
Each stage reads the previous stage's full output and is saved as Parquet in the shared directory.

Every stage but the last is a filter that preserves the input schema and leaves retained rows
unchanged. The filters read only ``doc_id`` and ``text``, treat null text as empty, never truncate
text, and return an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rillet.llm.bpe import round_trip
from rillet.llm.decontamination import find_benchmark_matches
from rillet.llm.documents import filter_documents
from rillet.llm.exact_dedup import find_exact_duplicates
from rillet.llm.jobs import TOXICITY_THRESHOLD, multilingual_vocabulary
from rillet.llm.shared_tables import new_checkpoint_path
from rillet.llm.simhash import find_near_duplicates
from rillet.llm.toxicity import fit_toxicity, score_toxicity
from rillet.session import build_session
from rillet.sources.tables import read_table_all_columns
from rillet.storage.versioned import VersionedTable

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_ARROW_BATCH = "2m"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Executors retain the native memory of their largest batch through all later stages. The setting
    does not affect results. It is not restored, as stages are evaluated lazily after they return.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SMALL_ARROW_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop all rows scoring 0.7 or more.

    Texts without words are retained, and nothing is dropped if the labels lack either class.
    Duplicate rows are retained or dropped together.
    """
    use_small_arrow_batches(spark)
    model = fit_toxicity(docs, read_table_all_columns(spark, sf_dir, "labels"))
    return filter_documents(
        docs, score_toxicity(docs, model), col("score") < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest id."""
    return filter_documents(docs, find_exact_duplicates(docs), col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash distance <= 4. Keep one row per cluster, with the smallest id."""
    use_small_arrow_batches(spark)
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return filter_documents(docs, groups, col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains an exact or near match of a benchmark item."""
    matches = find_benchmark_matches(
        docs, read_table_all_columns(spark, sf_dir, "benchmark")
    )
    return filter_documents(docs, matches, lit(False))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, token ``ids`` and decoded text checksum."""
    use_small_arrow_batches(spark)
    return round_trip(docs, multilingual_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the final stage's output.

    Args:
        work_dir: Directory for stage outputs. Reuse it to skip completed stages.
    """
    work_dir = work_dir or new_checkpoint_path(spark, "corpus")
    docs = read_table_all_columns(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = VersionedTable(spark, f"{work_dir}/{name}")
        if not output.version:
            output.replace(stage(spark, docs, sf_dir))
        docs = output.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "output_dir", help="new Parquet folder for the tokenized documents"
    )
    parser.add_argument(
        "--work-dir", help="folder for the stages; give it again to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.work_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
