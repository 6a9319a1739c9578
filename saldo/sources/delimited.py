"""Lossless reading and writing of delimited UTF-8 files with a header.

Null is written as an empty cell and an empty string as ``""``. Whitespace, quotes and line breaks
are preserved, and decimals are written at full precision without scientific notation.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from saldo.functions.cells import field_error, parse_cell
from saldo.operators.counting import RowCounter
from saldo.schemas import Field, Table
from saldo.sources.files import HadoopFileSystem
from saldo.sources.scratch import Scratch

_SINGLE_PART_FILE_NAME = "part-00000.csv"

# Spark reads both quoted and unquoted empty cells as null unless a distinct nullValue is set.
# This sentinel uses Unicode noncharacters, which are not expected in real data.
_NULL_SENTINEL = "\ufdd0null\ufdd1"


def write_delimited(
    df: DataFrame,
    folder: str,
    *,
    separator: str = ",",
    partition_by: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Write a DataFrame to a folder of delimited files, with separate part files per task."""
    decimal_casts = {
        field.name: F.col(field.name).try_cast("string")
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    df.withColumns(decimal_casts).write.partitionBy(*partition_by).csv(
        folder,
        sep=separator,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_single_file(
    df: DataFrame, path: str, order_by: Sequence[str], *, separator: str = ","
) -> int:
    """Overwrite the file at ``path`` with the sorted rows and return the row count.

    To scale to any size, tasks sort and write ranges in parallel; the parts are then concatenated.
    """
    fs = HadoopFileSystem(df.sparkSession)
    header = io.StringIO()
    csv.writer(header, delimiter=separator, lineterminator="\n").writerow(df.columns)
    counter = RowCounter(df.orderBy(*order_by))
    with Scratch(df.sparkSession) as scratch:
        parts_folder = scratch.path("parts")
        write_delimited(counter.rows, parts_folder, separator=separator, header=False)
        fs.concatenate(header.getvalue().encode(), fs.parts_in(parts_folder), path)
    return counter.total()


def write_single_part(
    df: DataFrame, folder: str, order_by: Sequence[str], *, separator: str = ","
) -> int:
    """Write one part file with :func:`write_single_file`. Fails if ``folder`` has other entries."""
    unexpected_names = set(HadoopFileSystem(df.sparkSession).names_in(folder)) - {
        _SINGLE_PART_FILE_NAME
    }
    if unexpected_names:
        raise FileExistsError(
            f"{folder} cannot be replaced, as it holds {min(unexpected_names)}"
        )
    return write_single_file(
        df, f"{folder}/{_SINGLE_PART_FILE_NAME}", order_by, separator=separator
    )


def _parse_or_raise(field: Field) -> Column:
    cell = F.col(field.name)
    value = parse_cell(cell, field.type)
    error = field_error(cell, value, field)
    message = F.concat_ws(" ", error, F.lit(f"in column {field.name}:"), cell)
    return (
        F.when(error.isNull(), value)
        .otherwise(F.raise_error(message))
        .alias(field.name)
    )


def _has_single_line_records(spark: SparkSession, path: str) -> bool:
    """Check that no line ends inside quotes or is whitespace-only, which single-line mode skips."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return (
        lines_df.where((quote_count % 2 == 1) | line.rlike(r"\A[\x00-\x20]+\z")).count()
        == 0
    )


def read_text_cells(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a file, or all files under a folder, with every column as a string.

    ``columns`` defaults to the names in the header. A header mismatch fails when the DataFrame is
    evaluated. Large files are split across tasks. If ``line_breaks`` is true, the input is first
    scanned for multiline records, and only if any are found is each file read by a single task.
    """
    return spark.read.csv(
        path,
        schema=columns
        and StructType([StructField(name, StringType()) for name in columns]),
        sep=separator,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        # The default, the NUL character, would drop NULs from quoted strings.
        charToEscapeQuoteEscaping='"',
        unescapedQuoteHandling="RAISE_ERROR",
        nullValue=_NULL_SENTINEL,
        multiLine=line_breaks and not _has_single_line_records(spark, path),
        recursiveFileLookup=True,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    table: Table,
    *,
    separator: str = ",",
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read files with :func:`read_text_cells` and parse them into the table's column types.

    Evaluation also fails on a wrong column count or a value that violates its field definition.
    Cells are parsed here because Spark's typed reader would read ``1,5`` as 15. ``null_values``
    lists additional strings to treat as null.
    """
    has_strings = any(isinstance(field.type, StringType) for field in table.fields)
    raw_df = read_text_cells(
        spark, path, table.columns, separator=separator, line_breaks=has_strings
    )
    if null_values:
        raw_df = raw_df.replace(dict.fromkeys(null_values))
    return raw_df.select([_parse_or_raise(field) for field in table.fields])
