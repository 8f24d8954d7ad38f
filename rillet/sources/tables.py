"""Schemas and readers for the input tables, limited to the columns that the built-in jobs use.

``batch_id`` identifies a row's micro-batch. Any table may contain invalid labels or vectors.

==================  =========================================================================
labeled_points      the training stream: labeled term counts from many feeds (producers)
probe_points        term counts to score or look up
stored_vectors      a second labeled stream, in dense or sparse storage format
sparse_points       high-dimensional sparse counts; unlabeled rows are to be scored
unlabeled_points    the stream of readings to cluster
point_lines         lines of headerless text files: four counts and a label
labeled_words       a stream of labeled strings; ``vocabulary`` maps known words to indices
class_deltas        class statistics from other trainers, including duplicates
class_thresholds    named sets of decision thresholds
kmeans_starts       raw user-supplied initial centers and weights
documents           texts with their language
embeddings          dense vectors to cluster
events, lineitem    generic records for streaming aggregates, user segments and feature assembly
==================  =========================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.vectors import STORED_VECTOR
from rillet.sources.stream import AVAILABLE_NOW, Stream, create_file_stream_reader

SCHEMAS = {
    "labeled_points": (
        "point_id bigint, feed_id bigint, batch_id bigint, event_ts timestamp_ntz,"
        " label double, features array<double>"
    ),
    "probe_points": "probe_id bigint, feed_id bigint, batch_id bigint, features array<double>",
    "stored_vectors": f"vector_id bigint, batch_id bigint, label int, features {STORED_VECTOR}",
    "sparse_points": (
        "sample_id bigint, batch_id bigint, label double, indices array<int>, vals array<double>"
    ),
    "unlabeled_points": (
        "reading_id bigint, feed_id bigint, batch_id bigint, event_ts timestamp_ntz,"
        " features array<double>"
    ),
    "point_lines": "line_id bigint, file_name string, raw_line string",
    "labeled_words": "message_id bigint, batch_id bigint, label double, word string",
    "class_deltas": (
        "delta_id bigint, trainer string, label double, n_rows bigint, sums array<double>"
    ),
    "vocabulary": "word string, word_index bigint",
    "class_thresholds": "rule_set string, label double, threshold double",
    "kmeans_starts": (
        "start_name string, k int, centers array<array<double>>, weights array<double>"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, event_type string, user_id bigint, ts timestamp_ntz",
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_discount double,"
        " l_tax double, l_returnflag string"
    ),
}

# The number of features in each kind of vector.
TERM_COUNT_FEATURES = 16
MEASUREMENT_FEATURES = 5
CSV_FEATURES = 4
EMBEDDING_SIZE = 64
SPARSE_FEATURES = 262_144

BYTES_PER_CORE_AND_BATCH = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its full inferred schema, for jobs that pass all columns through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> Stream:
    """Stream a table's files in place, scaling the batch size with the cluster's parallelism."""
    batch_bytes = spark.sparkContext.defaultParallelism * BYTES_PER_CORE_AND_BATCH
    reader = create_file_stream_reader(spark, SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    files = tuple(read_table(spark, data_dir, name).inputFiles())
    return Stream(
        reader.parquet(table_glob(data_dir, name)), name, AVAILABLE_NOW, files=files
    )


def table_glob(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, which streaming sources require to read a single file."""
    return f"{data_dir}/{{{name}.parquet}}"
