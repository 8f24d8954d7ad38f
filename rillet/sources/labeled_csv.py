"""Parse headerless ``f1,...,fD,label`` lines into labeled points.

Lines are validated with a strict regex because Spark's CSV reader would also accept quoted fields,
``NaN`` and literals like ``3d``.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    replace,
    sha2,
    size,
    split,
    when,
)

from rillet.functions.validity import element_error
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import with_pushdown_barrier, run_concurrently
from rillet.sources.stream import AVAILABLE_NOW, Stream, create_file_stream_reader
from rillet.storage.settings import ImmutableSetting

# A field: padding, optional sign, ASCII digits, optional fraction, optional exponent, padding.
NUMBER_PATTERN = r"[ \t\r]*+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?[ \t\r]*+"

# Percent-encoding for characters that would not round-trip through a file, and a null sentinel.
ESCAPES = {"%": "%25", "\n": "%0A", "\N{BYTE ORDER MARK}": "%EF%BB%BF"}
NULL_LINE = "%null"


def parse_lines(
    lines_df: DataFrame, num_features: int, line_col: str = "raw_line"
) -> DataFrame:
    """Add ``label``, ``features`` and ``reason`` to a batch or streaming DataFrame of lines.

    Valid lines have a null reason. Invalid lines have a reason, and null label and features.
    """
    line = col(line_col)
    is_well_formed = line.rlike(
        rf"\A{NUMBER_PATTERN}(?:,{NUMBER_PATTERN}){{{num_features}}}+\z"
    )
    fields = split(line, ",")
    parsed_df = with_pushdown_barrier(
        lines_df, "_numbers", when(is_well_formed, fields.cast("array<double>"))
    )
    numbers = col("_numbers")
    reason = (
        when(numbers.isNotNull(), element_error(numbers))
        .when(line.isNull() | line.rlike(r"\A\s*+\z"), "blank")
        .when(size(fields) != num_features + 1, "field_count")
        .otherwise("not_a_number")
    )
    is_valid = col("reason").isNull()
    point_cols = {
        "label": when(is_valid, numbers[num_features]),
        "features": when(is_valid, F.slice(numbers, 1, num_features)),
    }
    return (
        parsed_df.withColumn("reason", reason).withColumns(point_cols).drop("_numbers")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the text files under ``folder`` as ``file`` and ``raw_line`` columns."""
    return _load_lines(spark.read.schema("value string"), folder)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files arriving under ``folder`` as ``file`` and ``raw_line`` columns."""
    reader = create_file_stream_reader(spark, "value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_lines(reader, folder)


def replay_lines(
    lines_df: DataFrame, folder: str, files_per_batch: int, name: str
) -> Stream:
    """Write ``raw_line`` as text per ``file_name`` and stream it back as ``file`` and ``raw_line``.

    Both columns round-trip exactly, including invalid file names, null lines and embedded line
    feeds. Lines are sorted by ``line_id``, and large files are written in multiple parts. Later
    calls reuse the files under ``folder``.
    """
    spark = lines_df.sparkSession
    location = ImmutableSetting(lines_df.sparkSession, folder, "location")
    if location.get() is None:
        attempt_dir = f"lines-{uuid.uuid4().hex[:12]}"
        _write_text(lines_df, f"{folder}/{attempt_dir}")
        location.fix(attempt_dir)
    text_path, names_path = (
        f"{folder}/{location.get()}/{subdir}" for subdir in ("text", "names")
    )

    reader = create_file_stream_reader(spark, "value string, file_key string")
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).text(
        text_path, lineSep="\n"
    )
    names_df = spark.read.schema("file_key string, file string").parquet(names_path)
    joined_df = lookup_join(
        stream_df, names_df, ["file_key"], row_bytes=octet_length("file") + 128
    )
    unescaped_df = joined_df.select(
        "file", _unescape_line(col("value")).alias("raw_line")
    )
    return Stream(
        unescaped_df,
        name,
        AVAILABLE_NOW,
        files=tuple(read_lines(spark, text_path).inputFiles()),
    )


def _write_text(lines_df: DataFrame, path: str) -> None:
    keyed_df = lines_df.withColumn(
        "file_key", concat(lit("sha256-"), sha2("file_name", 256))
    )
    names_writer = keyed_df.selectExpr("file_key", "file_name AS file").distinct().write
    text_writer = (
        keyed_df.select(
            "file_key", "line_id", _escape_line(col("raw_line")).alias("value")
        )
        .repartitionByRange("file_key", "line_id")
        .sortWithinPartitions("file_key", "line_id")
        .drop("line_id")
        .write.partitionBy("file_key")
    )
    writes = partial(text_writer.text, f"{path}/text"), partial(
        names_writer.parquet, f"{path}/names"
    )
    run_concurrently(lines_df.sparkSession, *writes)


def _escape_line(line: Column) -> Column:
    for character, escape in ESCAPES.items():
        line = replace(line, lit(character), lit(escape))
    return coalesce(line, lit(NULL_LINE))


def _unescape_line(line: Column) -> Column:
    line = nullif(line, lit(NULL_LINE))
    for character, escape in reversed(ESCAPES.items()):
        line = replace(line, lit(escape), lit(character))
    return line


def _load_lines(reader, folder: str) -> DataFrame:
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path AS file", "value AS raw_line")
