"""Data profiling for raw extracts, run before loading to decide what cleaning they need."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import cells
from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.functions.money import sum_or_zero
from saldo.plans.extracts import (
    get_declared_columns,
    parse_header_cells,
    is_data_line,
    is_header,
    lookup_by_table,
    explode_cells,
    with_cells,
)
from saldo.schemas import DATE, DETAIL_TABLES, Table
from saldo.sources.extracts import FILE_KEY_COLUMNS, join_file_metadata
from saldo.sources.scratch import Scratch

_WHOLE_ROW_POSITION = -1
_CELL_KINDS = ("empty", "na", "integer", "decimal", "date", "text")


def _null_if_missing(cell: Column) -> Column:
    text = cells.unquote(cell)
    return F.when(~text.isin("", *cells.NULL_MARKERS), text)


def _classify_cell(cell: str, dialect: Dialect) -> Column:
    """Classify a cell's trimmed text as one of ``_CELL_KINDS``."""
    text = F.trim(F.coalesce(cell, F.lit("")))
    return (
        F.when(text == "", "empty")
        .when(text.isin(*cells.NULL_MARKERS), "na")
        .when(text.rlike(cells.INTEGER_PATTERN), "integer")
        .when(text.rlike(cells.DECIMAL_PATTERN), "decimal")
        .when(cells.parse_cell(text, DATE, dialect.date_formats).isNotNull(), "date")
        .otherwise("text")
    )


def _count_cells_by_kind() -> list[Column]:
    """Build expressions that sum the pre-aggregated ``count`` for each cell ``kind``."""
    return [
        sum_or_zero(F.when(F.col("kind") == kind, F.col("count"))).alias(
            f"{kind}_cells"
        )
        for kind in _CELL_KINDS
    ]


def _infer_type() -> Column:
    """Infer a column's narrowest type from the output of :func:`_count_cells_by_kind`."""
    integer_count, decimal_count, date_count, text_count = (
        F.col(f"{kind}_cells") for kind in _CELL_KINDS[2:]
    )
    non_null_count = integer_count + decimal_count + date_count + text_count
    return (
        F.when(non_null_count == 0, "empty")
        .when(non_null_count == integer_count, "integer")
        .when(non_null_count == integer_count + decimal_count, "decimal")
        .when(non_null_count == date_count, "date")
        .otherwise("text")
        .alias("inferred_type")
    )


def _aggregate_value_counts() -> list[Column]:
    """Build distinct, non-null and null counts from the pre-aggregated ``count`` per ``value``."""
    value = F.col("value")
    return [
        F.count(value).alias("distinct_values"),
        sum_or_zero(F.when(value.isNotNull(), F.col("count"))).alias("filled"),
        sum_or_zero(F.when(value.isNull(), F.col("count"))).alias("unfilled"),
    ]


def _build_row_stats(*group_cols: str) -> dict[str, Column]:
    """Build window expressions that attach a group's row statistics to each profiled column.

    The statistics are derived from the whole-row output of :func:`_aggregate_value_counts`.
    """
    row_stats = {
        "row_count": F.col("filled"),
        "duplicate_rows": F.col("filled") - F.col("distinct_values"),
        "skipped_lines": F.col("unfilled"),
    }
    is_whole_row = F.col("position") == _WHOLE_ROW_POSITION
    group_window = Window.partitionBy(*group_cols)
    return {
        name: F.max(F.when(is_whole_row, expr)).over(group_window)
        for name, expr in row_stats.items()
    }


def profile_keys(
    lines: DataFrame,
    candidate_keys: Mapping[Table, Sequence[str]],
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Count rows, duplicate rows and distinct values per candidate key column in each table's files.

    Cells are compared as text. The whole row is treated as an extra column, so row and column
    counts share a single scan and one large shuffle.
    """
    tables = list(candidate_keys)
    positions = lookup_by_table(
        {
            table: [
                _WHOLE_ROW_POSITION,
                *map(table.columns.index, candidate_keys[table]),
            ]
            for table in tables
        }
    )
    position = F.col("position")
    value = F.when(position == _WHOLE_ROW_POSITION, F.to_json("cells")).otherwise(
        F.get("cells", position)
    )
    return (
        with_cells(lines.where(is_data_line()), tables, dialect)
        .withColumn("cells", F.transform("cells", _null_if_missing))
        .select("table_name", "cells", F.explode(positions).alias("position"))
        .groupBy("table_name", position, value.alias("value"))
        .count()
        .groupBy("table_name", position)
        .agg(*_aggregate_value_counts())
        .withColumns(_build_row_stats("table_name"))
        .join(
            get_declared_columns(lines.sparkSession, tables), ["table_name", "position"]
        )
        .select(
            "table_name",
            F.col("column_name").alias("key_column"),
            "row_count",
            "distinct_values",
            "duplicate_rows",
            "skipped_lines",
        )
    )


def profile_columns(
    lines: DataFrame,
    tables: Sequence[Table] = DETAIL_TABLES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return each column's maximum length, cell counts by kind and inferred type."""
    return (
        explode_cells(lines, tables, dialect)
        .groupBy(
            "table_name", "position", _classify_cell("cell_text", dialect).alias("kind")
        )
        .agg(F.count("*").alias("count"), F.max(F.length("cell_text")).alias("longest"))
        .groupBy("table_name", "position")
        .agg(F.max("longest").alias("longest"), *_count_cells_by_kind())
        .join(
            get_declared_columns(lines.sparkSession, tables), ["table_name", "position"]
        )
        .select(
            "table_name",
            "column_name",
            F.col("longest").alias("max_length"),
            *[f"{kind}_cells" for kind in _CELL_KINDS],
            _infer_type(),
        )
    )


def _explode_values_by_position(
    lines: DataFrame, headers: DataFrame, dialect: Dialect
) -> DataFrame:
    """Explode each data line into one ``value`` per ``position``, plus one for the whole row.

    A line with malformed quoting or too many cells yields only a null whole-row value.
    """
    raw_cells = F.col("written")
    width = F.col("width")
    offset = int(dialect.row_numbers)
    pad_count = width + offset - F.array_size(raw_cells)
    values = F.transform(F.slice(raw_cells, 1 + offset, width), _null_if_missing)
    padded_row = F.when(
        pad_count >= 0, F.concat(values, F.array_repeat(F.lit(None), pad_count))
    )
    header_widths = headers.select(*FILE_KEY_COLUMNS, F.size("names").alias("width"))
    row_json = F.to_json("row")
    return (
        join_file_metadata(lines.where(is_data_line()), header_widths, "inner")
        .withColumn("written", cells.split_cells(F.col("text"), dialect.delimiter))
        .withColumn("row", padded_row)
        .select(
            *FILE_KEY_COLUMNS,
            F.posexplode(F.array_prepend(F.coalesce("row", F.array()), row_json)),
        )
        .select(
            *FILE_KEY_COLUMNS,
            (F.col("pos") + _WHOLE_ROW_POSITION).alias("position"),
            F.col("col").alias("value"),
        )
    )


def profile_by_header(
    lines: DataFrame, scratch: Scratch, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Profile the columns named in each file's header, inferring types and candidate keys.

    Columns are identified by their 1-based ``position``. ``is_key`` is true if every row has a
    unique, non-null value in the column. Cells are compared as text; absent cells, empty cells and
    null markers such as ``NA`` are treated as null. Lines with malformed quoting or more cells than
    the header count only towards ``skipped_lines``. Files without a readable header produce no rows.

    All files are profiled in one scan, and values are counted map-side before the shuffle.
    """
    parsed_headers = lines.where(is_header()).select(
        *FILE_KEY_COLUMNS, parse_header_cells(dialect).alias("names")
    )
    headers = scratch.store(parsed_headers)
    column_stats = (
        _explode_values_by_position(lines, headers, dialect)
        .groupBy(*FILE_KEY_COLUMNS, "position", "value")
        .count()
        .withColumn("kind", _classify_cell("value", dialect))
        .groupBy(*FILE_KEY_COLUMNS, "position")
        .agg(*_aggregate_value_counts(), *_count_cells_by_kind())
    )
    row_count = F.col("row_count")
    position = F.col("position")
    return (
        headers.select(*FILE_KEY_COLUMNS, F.posexplode(F.array_prepend("names", "")))
        .withColumn("position", F.col("pos") + _WHOLE_ROW_POSITION)
        .join(column_stats, [*FILE_KEY_COLUMNS, "position"], "left")
        .fillna(0)
        .withColumns(_build_row_stats(*FILE_KEY_COLUMNS))
        .where(position != _WHOLE_ROW_POSITION)
        .select(
            *FILE_KEY_COLUMNS,
            (position + 1).alias("position"),
            F.col("col").alias("column_name"),
            _infer_type(),
            F.col("filled").alias("filled_cells"),
            "distinct_values",
            ((row_count > 0) & (row_count == F.col("distinct_values"))).alias("is_key"),
            row_count,
            "duplicate_rows",
            "skipped_lines",
        )
    )
