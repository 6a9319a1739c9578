"""Read and write extract files as DataFrames of raw lines.

Every job accepts extracts in either of two formats:

* a folder of ``;``-separated files named ``<table>.csv`` or ``<batch>-<file id>-<table>.csv``,
  where a large file may be compressed (``.gz``, ``.bz2``) or be a folder of part files ordered
  by name;
* a landing table, whose path ends in ``.parquet`` and which stores one row per line of such files.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.cells import CP866, UTF8, decode
from saldo.operators.skew import skewed_join
from saldo.schemas import DETAIL_TABLES, EXTRACT_LINES, Table
from saldo.sources.scratch import Scratch
from saldo.sources.tables import create_literal_dataframe

# The columns that identify a file. The first two determine the order in which files are applied.
FILE_KEY_COLUMNS = ("batch_no", "file_id", "table_name")
FILE_ORDER_COLUMNS = FILE_KEY_COLUMNS[:2]

_FILE_NAME_PATTERN = (
    r"(?i)/(?:file=)?(?:(-?[0-9]+)-(-?[0-9]+)-)?(\w+)\.csv(?:\.gz|\.bz2|/part-[^/]*)?\z"
)


def is_landing_table(path: str) -> bool:
    """Return whether the path refers to a landing table rather than a folder of files."""
    return path.rstrip("/").endswith(".parquet")


def _matches_tables(tables: Sequence[Table]) -> Column:
    return F.col("table_name").isin([table.name for table in tables])


def file_name() -> Column:
    """Build each row's full file name: ``<batch>-<file id>-<table>.csv``."""
    return F.concat(F.concat_ws("-", *FILE_KEY_COLUMNS), F.lit(".csv"))


def first_matching_pattern(patterns: Sequence[str]) -> Column:
    """Return the first glob pattern that matches a row's :func:`file_name`, or null."""
    matches = [
        file_name().rlike(rf"\A{fnmatch.translate(pattern)}") for pattern in patterns
    ]
    return F.coalesce(*map(F.when, matches, patterns))


def add_file_key_columns(df: DataFrame) -> DataFrame:
    """Add :data:`FILE_KEY_COLUMNS`, parsed case-insensitively from the ``path`` column.

    ``table_name`` is empty if the path does not match the naming pattern.
    """

    def extract_number(group: int) -> Column:
        digits = F.regexp_extract("path", _FILE_NAME_PATTERN, group)
        return F.when(digits != "", digits).otherwise("0")

    table_name = F.lower(F.regexp_extract("path", _FILE_NAME_PATTERN, 3))
    return df.withColumns(
        dict(
            zip(
                FILE_KEY_COLUMNS,
                (
                    extract_number(1).cast("int"),
                    extract_number(2).cast("bigint"),
                    table_name,
                ),
            )
        )
    )


def _list_input_files(text_df: DataFrame) -> DataFrame:
    """List all input files of a text source, including empty files, which produce no rows."""
    paths = ({"path": path} for path in text_df.inputFiles())
    return add_file_key_columns(
        create_literal_dataframe(text_df.sparkSession, paths, "path string")
    )


def find_unmatched_files(
    spark: SparkSession, folder: str, tables: Sequence[Table]
) -> DataFrame:
    """Return the ``path`` of each file whose name matches neither ``tables`` nor a detail table."""
    files_df = _list_input_files(spark.read.text(folder, recursiveFileLookup=True))
    return files_df.where(~_matches_tables([*tables, *DETAIL_TABLES])).select("path")


def read_extracts(
    path: str,
    scratch: Scratch,
    tables: Sequence[Table] = DETAIL_TABLES,
    file_filter: Column | bool = True,
) -> DataFrame:
    """Read the lines of all extracts at ``path`` that target one of the ``tables``.

    ``file_filter`` is an additional predicate on :data:`FILE_KEY_COLUMNS`. An empty file yields a
    single empty header line.
    """
    predicate = _matches_tables(tables) & file_filter
    if is_landing_table(path):
        return (
            scratch.spark.read.schema(EXTRACT_LINES.schema)
            .parquet(path)
            .where(predicate)
        )
    text_df = scratch.spark.read.text(path, recursiveFileLookup=True)
    lines_df = add_file_key_columns(read_lines_with_splits(text_df)).where(predicate)
    return add_line_numbers(
        lines_df, _list_input_files(text_df).where(predicate), scratch
    )


def read_any_files(path: str, scratch: Scratch) -> DataFrame:
    """Read the lines of a file, folder or landing table, regardless of file names.

    Except in a landing table, ``table_name`` is the file's path and ``file_id`` is its hash.
    """
    if is_landing_table(path):
        return scratch.spark.read.schema(EXTRACT_LINES.schema).parquet(path)
    lines_df = read_lines_with_splits(
        scratch.spark.read.text(path, recursiveFileLookup=True)
    )
    file_path = _path_without_part()
    lines_df = lines_df.withColumns(
        dict(zip(FILE_KEY_COLUMNS, (F.lit(0), F.xxhash64(file_path), file_path)))
    )
    return add_line_numbers(lines_df, lines_df.limit(0), scratch)


def _path_without_part() -> Column:
    return F.regexp_replace("path", r"/part-[^/]*\z", "")


def read_lines_with_splits(text_df: DataFrame) -> DataFrame:
    """Return each line of a text source as bytes, with its file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("raw_line"),
    )


def add_line_numbers(
    lines_df: DataFrame, files_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Number the lines of each file and return them in the landing table schema.

    ``lines_df`` is the output of :func:`read_lines_with_splits` with the file key columns added.
    Files in ``files_df`` that have no lines get an empty header.

    A large file is read by many tasks. Each split is numbered separately and offset by the line
    count of the preceding splits, which avoids sorting or shuffling the lines. Lines are
    materialized with their target table name, so a scan for one table can skip the others.
    """
    indexed_df = scratch.store(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS)
    file_path = _path_without_part()
    lines_before = F.sum("lines").over(file_window.orderBy("path", "split")) - F.col(
        "lines"
    )
    offset = F.when(
        file_path == F.min(file_path).over(file_window), lines_before - F.col("first")
    ).otherwise(
        F.raise_error(
            F.concat(F.lit("two extract files share the name of "), file_path)
        )
    )
    splits_df = scratch.store(
        indexed_df.groupBy("path", "split", *FILE_KEY_COLUMNS)
        .agg(F.min("serial").alias("first"), F.count("*").alias("lines"))
        .select("path", "split", *FILE_KEY_COLUMNS, offset.alias("offset"))
    )
    joined_df = skewed_join(
        indexed_df, splits_df.drop(*FILE_KEY_COLUMNS), ["path", "split"], "serial"
    )
    empty_headers_df = (
        files_df.select(*FILE_KEY_COLUMNS)
        .subtract(splits_df.select(*FILE_KEY_COLUMNS))
        .withColumns({"line_no": F.lit(0), "raw_line": F.lit(b"")})
    )
    return (
        joined_df.withColumn("line_no", F.col("serial") + F.col("offset"))
        .select(EXTRACT_LINES.columns)
        .unionByName(scratch.store(empty_headers_df))
    )


def join_file_metadata(df: DataFrame, files_df: DataFrame, how: str) -> DataFrame:
    """Join rows with a ``line_no`` to materialized file metadata, handling skew from huge files."""
    return skewed_join(
        df, files_df, ["file_id", "batch_no", "table_name"], "line_no", how=how
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Compute each file's content ``digest`` and whether all of its lines are valid ``utf8``."""
    return lines_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.bit_xor(F.xxhash64("line_no", "raw_line")).alias("digest"),
        F.bool_and(F.is_valid_utf8(F.col("raw_line").cast("string"))).alias("utf8"),
    )


def decode_lines(
    lines_df: DataFrame,
    scratch: Scratch,
    encoding: str | None = None,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Add each line's ``encoding`` and decoded ``text``.

    Unless ``encoding`` is given, a file is decoded as UTF-8 if all of its lines are valid UTF-8,
    and as CP866 otherwise. Detection takes one pass over the lines, which is skipped if the
    materialized output of :func:`describe_files` is passed as ``files_df``.
    """
    raw_line = F.col("raw_line")
    if encoding:
        return lines_df.withColumns(
            {"encoding": F.lit(encoding), "text": decode(raw_line, encoding)}
        )
    metadata_df = describe_files(lines_df) if files_df is None else files_df
    cp866_files_df = metadata_df.where("NOT utf8").select(
        *FILE_KEY_COLUMNS, F.lit(CP866).alias("encoding")
    )
    text = F.when(F.col("encoding") == CP866, decode(raw_line, CP866)).otherwise(
        raw_line.cast("string")
    )
    return (
        join_file_metadata(
            lines_df,
            scratch.store(cp866_files_df) if files_df is None else cp866_files_df,
            "left",
        )
        .withColumn("encoding", F.coalesce("encoding", F.lit(UTF8)))
        .withColumn("text", text)
    )


def read_decoded_extracts(
    path: str, scratch: Scratch, tables: Sequence[Table] = DETAIL_TABLES
) -> DataFrame:
    """Read extracts with :func:`read_extracts` and decode them with :func:`decode_lines`."""
    return decode_lines(read_extracts(path, scratch, tables), scratch)


def write_files(lines_df: DataFrame, content: Column, folder: str) -> None:
    """Write one ``<batch>-<file id>-<table>.csv`` per file in ``lines_df`` to a new ``folder``.

    Each is a folder of part files holding ``content`` (string or binary) in line order. Range
    partitioning lets many tasks write one large file. A file without a header gets an empty one,
    so that its first data row is not mistaken for the header.
    """
    missing_headers_df = (
        lines_df.groupBy(*FILE_KEY_COLUMNS)
        .agg(F.bool_or(F.col("line_no") == 0).alias("has_header"))
        .where("NOT has_header")
        .select(*FILE_KEY_COLUMNS, F.lit(0).alias("line_no"), F.lit("").alias("value"))
    )
    (
        lines_df.select(
            *FILE_KEY_COLUMNS, "line_no", content.cast("string").alias("value")
        )
        .unionByName(missing_headers_df)
        .withColumn("file", file_name())
        .orderBy("file", "line_no")
        .select("file", "value")
        .write.partitionBy("file")
        .text(folder)
    )
