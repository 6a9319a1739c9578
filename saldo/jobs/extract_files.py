"""Jobs that convert and profile extracts without modifying the source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.plans.extracts import convert_to_csv_lines, parse_header_cells, is_header
from saldo.plans.profiling import profile_by_header, profile_columns, profile_keys
from saldo.schemas import TEXT, Field, Table
from saldo.sources.extracts import (
    FILE_KEY_COLUMNS,
    decode_lines,
    read_lines_with_splits,
    add_line_numbers,
    read_any_files,
    read_decoded_extracts,
    read_extracts,
    write_files,
)
from saldo.sources.scratch import Scratch


def transcode(extracts_path: str, output_dir: str, scratch: Scratch) -> DataFrame:
    """Write a comma-separated UTF-8 copy of every extract file to a new ``output_dir``.

    Returns each line with its file's ``encoding`` and its ``csv_line``. Lines with malformed
    quoting have a null ``csv_line`` and are written as empty lines.
    """
    lines_df = scratch.store(
        convert_to_csv_lines(read_decoded_extracts(extracts_path, scratch))
    )
    write_files(lines_df, F.col("csv_line"), output_dir)
    return lines_df


def unpack_landing_table(landing_table: str, output_dir: str, scratch: Scratch) -> None:
    """Write the files stored in a landing table to a new ``output_dir``, byte for byte."""
    write_files(read_extracts(landing_table, scratch), F.col("raw_line"), output_dir)


def profile_file(
    path: str,
    scratch: Scratch,
    key_columns: Sequence[str] = (),
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Profile a delimited file without a declared schema, taking column names from its header.

    Reports each column's width, value categories and inferred type. For ``key_columns``, or all
    columns by default, also reports the distinct count alongside the file's row count.
    """
    raw_lines_df = read_lines_with_splits(scratch.spark.read.text(path))
    raw_lines_df = raw_lines_df.withColumns(
        dict(zip(FILE_KEY_COLUMNS, map(F.lit, (0, 0, "file"))))
    )
    lines_df = add_line_numbers(raw_lines_df, raw_lines_df.limit(0), scratch)
    lines_df = decode_lines(lines_df, scratch, dialect.encoding)
    (columns,) = lines_df.where(is_header()).select(
        parse_header_cells(dialect)
    ).first() or ([],)
    if (
        not columns
        or len(set(columns)) < len(columns)
        or not set(key_columns) <= set(columns)
    ):
        raise ValueError(
            f"the header of {path} must name every column once, but has {columns}"
        )
    table = Table("", "file", tuple(Field(name, TEXT) for name in columns))
    key_counts_df = profile_keys(lines_df, {table: key_columns or columns}, dialect)
    return (
        profile_columns(lines_df, [table], dialect)
        .join(key_counts_df, F.col("column_name") == F.col("key_column"), "left")
        .drop("table_name", "key_column")
    )


def profile_files(
    path: str, scratch: Scratch, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Profile multiple delimited files without a declared schema, using each file's own header.

    ``path`` is a file, directory or landing table. See :func:`profile_by_header` for the result.
    """
    lines_df = decode_lines(read_any_files(path, scratch), scratch, dialect.encoding)
    return profile_by_header(lines_df, scratch, dialect)
