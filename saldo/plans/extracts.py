"""Cleaning and validating extract lines against their target tables.

All functions take the decoded lines that :mod:`saldo.sources.extracts` reads. Line 0 of a file is
its header; all other non-empty lines are *data lines*. The first cell of a line is a row number
and is ignored; the remaining cells map to the target table's columns by position. A data line
with no validation errors is *valid*.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType

from saldo.functions import cells
from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.functions.filters import filter_non_empty
from saldo.operators.keyed import last_per_key, union_all
from saldo.operators.skew import skewed_join
from saldo.schemas import DATE, DETAIL_TABLES, Field, DuplicatePolicy, Table
from saldo.sources.extracts import (
    FILE_KEY_COLUMNS,
    FILE_ORDER_COLUMNS,
    join_file_metadata,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import create_literal_dataframe

REPAIRED_NUMBER = DecimalType(27, 8)
# Rejection reasons for lines whose key is still in conflict after deduplication.
SUM_TOO_LARGE = "sum_too_large"
DUPLICATE_KEY = "repeated_key"
SOURCE_ORDER = ("source_batch_no", "source_file_id")

_CELL_TYPES = list(
    dict.fromkeys(field.type for table in DETAIL_TABLES for field in table.fields)
)


def is_header() -> Column:
    """Return whether a line is its file's header."""
    return F.col("line_no") == 0


def is_data_line() -> Column:
    """Return whether a line is neither a header nor empty."""
    return ~is_header() & (F.length("raw_line") > 0)


def _strip_header_bom() -> Column:
    text = F.col("text")
    return F.when(is_header(), cells.strip_bom(text)).otherwise(text)


def lookup_by_table(values: Mapping[Table, object]) -> Column:
    """Look up a constant by the line's target table."""
    pairs = [
        F.lit(part) for table, value in values.items() for part in (table.name, value)
    ]
    return F.create_map(*pairs)[F.col("table_name")]


def with_cells(
    lines: DataFrame,
    tables: Sequence[Table] = DETAIL_TABLES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Add ``cells``: one raw cell per target column, or null if the cell count is wrong.

    For lines from :func:`map_columns_by_header`, cells are reordered using the header mapping.
    """
    raw_cells = F.col("cells")
    offset = int(dialect.row_numbers)
    if "layout" in lines.columns:
        width = F.col("header_size")
        selected = F.transform("layout", lambda i: raw_cells[i + offset])
    else:
        width = lookup_by_table({table: len(table.fields) for table in tables})
        selected = F.slice(raw_cells, 1 + offset, width)
    split_lines = lines.withColumn(
        "cells", cells.split_cells(F.col("text"), dialect.delimiter)
    )
    return split_lines.withColumn(
        "cells", F.when(F.size(raw_cells) == width + offset, selected)
    )


@cache
def _build_parsing_steps(
    fields: tuple[Field, ...], date_formats: tuple[str, ...]
) -> tuple[dict[str, Column], ...]:
    """Build the expressions that unquote ``cells``, parse them and report the first error.

    Cached because building them takes seconds for a wide table, which is too slow to repeat for
    every streaming micro-batch.
    """
    text_cols = {field: f"{field.name}_text" for field in fields}
    errors = [
        F.concat(
            cells.field_error(F.col(col), F.col(f.name), f), F.lit(f" in {f.name}")
        )
        for f, col in text_cols.items()
    ]
    first_error = F.when(F.isnull("cells"), cells.CELL_COUNT).otherwise(
        F.coalesce(*errors)
    )
    return (
        {
            col: cells.unquote(F.col("cells")[i])
            for i, col in enumerate(text_cols.values())
        },
        {
            f.name: cells.parse_cell(F.col(col), f.type, date_formats)
            for f, col in text_cols.items()
        },
        {"is_data": is_data_line(), "flaw": F.when(is_data_line(), first_error)},
    )


def parse_lines(
    lines: DataFrame, table: Table, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Parse all lines of a table's files into typed columns.

    ``flaw`` holds a line's first validation error, if any. Headers and empty lines are kept, with
    ``is_data`` false, so that files without data rows still appear in the result.
    """
    parsed = with_cells(
        lines.where(F.col("table_name") == table.name), [table], dialect
    )
    for step in _build_parsing_steps(table.fields, dialect.date_formats):
        parsed = parsed.withColumns(step)
    return parsed.select(
        *FILE_KEY_COLUMNS, "line_no", "text", "is_data", "flaw", *table.columns
    )


def _is_valid_line() -> Column:
    return F.col("is_data") & F.isnull("flaw")


def _sum_line_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("sound_lines", "flawed_lines")]


def _deduplicate_lines(parsed: DataFrame, table: Table) -> DataFrame:
    """Apply the table's duplicate policy, counting the source lines of each resulting row.

    All but valid data lines get a null key. Sums that overflow their column type set ``conflict``.
    """
    value_cols = [field.name for field in table.values]
    lines = parsed.select(
        *FILE_KEY_COLUMNS,
        "line_no",
        *[F.when(_is_valid_line(), F.col(name)).alias(name) for name in table.key],
        *value_cols,
        _is_valid_line().cast("bigint").alias("sound_lines"),
        F.col("flaw").isNotNull().cast("bigint").alias("flawed_lines"),
    )
    if table.repeats is DuplicatePolicy.REJECT:
        return lines
    line_aggs = [F.min("line_no").alias("line_no"), *_sum_line_counts()]
    if table.repeats is DuplicatePolicy.MERGE:
        return lines.groupBy(*FILE_KEY_COLUMNS, *table.columns).agg(*line_aggs)
    sums = {
        field.name: F.sum(field.name).try_cast(field.type) for field in table.values
    }
    overflows = [
        F.sum(name).isNotNull() & total.isNull() for name, total in sums.items()
    ]
    return lines.groupBy(*FILE_KEY_COLUMNS, *table.key).agg(
        *line_aggs,
        *[total.alias(name) for name, total in sums.items()],
        reduce(or_, overflows).alias("conflict"),
    )


@dataclass(frozen=True)
class ValidatedExtracts:
    """A table's extracts after one pass of parsing, deduplication and validation.

    ``files`` has one row per file with ``accepted``, ``row_count``, ``sound_lines`` and
    ``flawed_lines``. ``rows`` has one row per accepted file and key. ``conflicts`` has the keys
    that deduplication could not resolve.
    """

    table: Table
    files: DataFrame
    rows: DataFrame
    conflicts: DataFrame

    def where(self, condition: Column) -> ValidatedExtracts:
        """Filter the extracts to the files that match ``condition``."""
        dfs = (self.files, self.rows, self.conflicts)
        return ValidatedExtracts(self.table, *[df.where(condition) for df in dfs])

    def union(self, other: ValidatedExtracts) -> ValidatedExtracts:
        """Union these extracts with other extracts of the same table."""
        return ValidatedExtracts(
            self.table,
            self.files.unionByName(other.files),
            self.rows.unionByName(other.rows),
            self.conflicts.unionByName(other.conflicts),
        )

    def sourced_rows(self) -> DataFrame:
        """Return the accepted rows with the table's columns plus source lineage columns."""
        return self.rows.select(
            *self.table.columns,
            F.col("batch_no").alias("source_batch_no"),
            F.col("file_id").alias("source_file_id"),
            F.col("sound_lines").alias("source_lines"),
        )

    def latest_rows(self) -> DataFrame:
        """Deduplicate :meth:`sourced_rows` by key, keeping the row from the latest file."""
        return last_per_key(self.sourced_rows(), self.table.match_key, SOURCE_ORDER)

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Return the result of upserting the accepted files into ``target`` in file order."""
        unmatched = target.join(self.rows, self.table.match_key, "left_anti")
        return self.latest_rows().select(target.columns).unionByName(unmatched)

    def compared_with(self, target: DataFrame) -> DataFrame:
        """Upsert like :meth:`applied_to`, adding ``inserted`` and ``changed`` flags in one join."""
        key = self.table.match_key
        latest = self.latest_rows()
        payload = F.struct(*[name for name in target.columns if name not in key])
        old, new = F.col("old"), F.col("new")
        differences = [~old[f.name].eqNullSafe(new[f.name]) for f in self.table.values]
        changed = (
            old.isNotNull() & new.isNotNull() & reduce(or_, differences, F.lit(False))
        )
        return (
            target.select(*key, payload.alias("old"))
            .join(latest.select(*key, payload.alias("new")), key, "full")
            .withColumn("row", F.coalesce(new, old))
            .select(
                *key, "row.*", old.isNull().alias("inserted"), changed.alias("changed")
            )
        )


def _join_keys(rows: DataFrame, keys: DataFrame, table: Table, how: str) -> DataFrame:
    join_cols = [*table.match_key, *FILE_KEY_COLUMNS]
    return skewed_join(rows, keys.select(join_cols), join_cols, "line_no", how=how)


def validate_extracts(
    lines: DataFrame,
    table: Table,
    scratch: Scratch,
    *,
    tolerate_flaws: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
) -> ValidatedExtracts:
    """Validate a table's files.

    An entire file is rejected if it has an invalid line or a key conflict after deduplication.
    With ``tolerate_flaws`` no file is rejected, and lines with conflicting keys count as invalid.
    Lines are grouped by file and key, never by file alone, so that one very large file is
    distributed across the cluster instead of skewing a partition.
    """
    deduplicated = keys = scratch.store(
        _deduplicate_lines(parse_lines(lines, table, dialect), table)
    )
    if table.repeats is not DuplicatePolicy.SUM:
        is_duplicate = (F.count("*") > 1).alias("conflict")
        keys = deduplicated.groupBy(*FILE_KEY_COLUMNS, *table.key).agg(
            is_duplicate, *_sum_line_counts()
        )
    valid_count = F.col("sound_lines")
    invalid_count = F.col("flawed_lines")
    has_conflict = (valid_count > 0) & F.col("conflict")
    rejected_count = F.when(has_conflict & tolerate_flaws, valid_count).otherwise(0)
    files = scratch.store(
        keys.groupBy(*FILE_KEY_COLUMNS).agg(
            (~F.bool_or(has_conflict | (invalid_count > 0)) | tolerate_flaws).alias(
                "accepted"
            ),
            F.count_if(valid_count > rejected_count).alias("row_count"),
            F.sum(valid_count - rejected_count).alias("sound_lines"),
            F.sum(invalid_count + rejected_count).alias("flawed_lines"),
        )
    )
    rows = deduplicated.where(valid_count > 0)
    conflicts = keys.where(has_conflict).select(*FILE_KEY_COLUMNS, *table.key)
    if tolerate_flaws:
        conflicts = scratch.store(conflicts)
        rows = _join_keys(rows, conflicts, table, "left_anti")
    else:
        rows = join_file_metadata(rows, files.where("NOT accepted"), "left_anti")
    return ValidatedExtracts(table, files, rows, conflicts)


def get_rejected_lines(
    lines: DataFrame, validated: ValidatedExtracts, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return data lines rejected under ``tolerate_flaws``, with the first error as ``reason``."""
    table = validated.table
    parsed = parse_lines(lines, table, dialect).withColumnRenamed("text", "line_text")
    columns = (*FILE_KEY_COLUMNS, "line_no", "line_text")
    invalid_lines = parsed.select(*columns, filter_non_empty("flaw", "reason"))
    if validated.conflicts.isEmpty():
        return invalid_lines
    reason = F.when(
        _is_valid_line(),
        SUM_TOO_LARGE if table.repeats is DuplicatePolicy.SUM else DUPLICATE_KEY,
    )
    valid_lines = parsed.select(
        *columns, *table.key, filter_non_empty(reason, "reason")
    )
    conflicting_lines = _join_keys(valid_lines, validated.conflicts, table, "left_semi")
    return invalid_lines.union(conflicting_lines.select(invalid_lines.columns))


def build_change_history(validated: ValidatedExtracts, target: DataFrame) -> DataFrame:
    """Return the change each accepted row makes when the files are applied to ``target`` in order.

    ``old`` and ``new`` are structs of the non-key columns; ``old`` is null for an insert.
    A key occurs at most once per file, which bounds the size of its window partition.
    """
    table = validated.table
    values = F.struct(*[field.name for field in table.values])
    key_window = Window.partitionBy(table.match_key).orderBy(*FILE_ORDER_COLUMNS)
    old, new = F.col("old"), F.col("new")
    return (
        validated.rows.withColumn("new", values)
        .join(
            target.select(*table.key, values.alias("stored")), table.match_key, "left"
        )
        .withColumn("old", F.coalesce(F.lag(new).over(key_window), "stored"))
        .select(
            *FILE_KEY_COLUMNS,
            "line_no",
            *table.key,
            F.when(old.isNull(), "insert")
            .when(old == new, "same")
            .otherwise("update")
            .alias("change_type"),
            old,
            new,
        )
    )


def summarise_file_changes(
    validated: ValidatedExtracts, target: DataFrame
) -> DataFrame:
    """Return each file's validation status and change counts from :func:`build_change_history`."""
    metrics = {
        "rows_inserted": "insert",
        "rows_updated": "update",
        "rows_repeated": "same",
    }
    change_counts = (
        build_change_history(validated, target)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            *[
                F.count_if(F.col("change_type") == kind).alias(n)
                for n, kind in metrics.items()
            ]
        )
    )
    return (
        validated.files.select(*FILE_KEY_COLUMNS, "accepted", "flawed_lines")
        .join(change_counts, list(FILE_KEY_COLUMNS), "left")
        .fillna(0, list(metrics))
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find duplicate keys among each file's valid lines and report the deduplication outcome."""

    def to_common_schema(table: Table) -> DataFrame:
        """Cast keys and values to strings so that all tables share the downstream shuffles."""
        key = F.concat_ws(";", *table.key)
        return parse_lines(lines, table).select(
            *FILE_KEY_COLUMNS,
            "line_no",
            F.lit(table.repeats.name).alias("rule"),
            F.array(
                *[F.col(field.name).cast("string") for field in table.values]
            ).alias("row"),
            filter_non_empty(F.when(_is_valid_line(), key), "key"),
        )

    policy = F.col("rule")
    return (
        union_all(to_common_schema(table) for table in DETAIL_TABLES)
        .groupBy(*FILE_KEY_COLUMNS, "rule", "key")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("line_count"),
            F.count_distinct("row").alias("distinct_rows"),
        )
        .where(F.col("line_count") > 1)
        .select(
            "file_id",
            "first_line_no",
            "table_name",
            "line_count",
            "distinct_rows",
            F.when(policy == DuplicatePolicy.SUM.name, "summed")
            .when(
                (policy == DuplicatePolicy.MERGE.name) & (F.col("distinct_rows") == 1),
                "merged",
            )
            .otherwise("conflict")
            .alias("outcome"),
        )
    )


def get_declared_columns(
    spark: SparkSession, tables: Sequence[Table] = DETAIL_TABLES
) -> DataFrame:
    """Return the tables' column definitions with zero-based positions.

    The result is broadcast, as it has only a few dozen rows regardless of data volume.
    """
    columns = create_literal_dataframe(
        spark,
        (
            {
                "table_name": table.name,
                "position": position,
                "column_name": field.name,
                "column_type": field.type.simpleString(),
                "required": field.required,
                "max_length": field.max_length,
            }
            for table in tables
            for position, field in enumerate(table.fields)
        ),
        "table_name string, position int, column_name string, column_type string, "
        "required boolean, max_length int",
    )
    return F.broadcast(columns)


def explode_cells(
    lines: DataFrame,
    tables: Sequence[Table] = DETAIL_TABLES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Explode data lines into one row per cell, with ``position`` and ``cell_text``.

    A line whose cells cannot be mapped to the target columns yields one row with both set to null.
    """
    return (
        with_cells(lines.where(is_data_line()), tables, dialect)
        .select(
            *FILE_KEY_COLUMNS,
            "line_no",
            F.posexplode_outer("cells").alias("position", "cell_text"),
        )
        .withColumn("cell_text", cells.unquote(F.col("cell_text")))
    )


def _when_column_type(dtype: DataType, value: Column) -> Column:
    return F.when(F.col("column_type") == dtype.simpleString(), value)


def _find_invalid_cells(lines: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_cells` that fail validation, for all tables in one scan."""
    text = F.col("cell_text")
    is_parseable = F.coalesce(
        *[
            _when_column_type(dtype, cells.parse_cell(text, dtype).isNotNull())
            for dtype in _CELL_TYPES
        ]
    )
    error = F.when(F.isnull("position"), cells.CELL_COUNT).otherwise(
        cells.cell_error(
            text, F.when(is_parseable, text), F.col("required"), F.col("max_length")
        )
    )
    return (
        explode_cells(lines)
        .join(
            get_declared_columns(lines.sparkSession), ["table_name", "position"], "left"
        )
        .select("*", filter_non_empty(error, "flaw"))
    )


def find_constraint_violations(lines: DataFrame) -> DataFrame:
    """Return all validation errors in data lines, with the offending cell for cell-level errors."""
    invalid_cells = _find_invalid_cells(lines)
    return invalid_cells.select(
        "file_id", "line_no", "column_name", "table_name", "flaw", "cell_text"
    )


def repair_values(lines: DataFrame) -> DataFrame:
    """Return each unparseable date or number, with a repaired value where one can be inferred."""
    text = F.col("cell_text")
    repaired_numbers = [
        _when_column_type(dtype, cells.repair_number(text, dtype).cast(REPAIRED_NUMBER))
        for dtype in _CELL_TYPES
        if isinstance(dtype, NumericType)
    ]
    return (
        _find_invalid_cells(lines)
        .where(F.col("flaw") == cells.BAD_VALUE)
        # Run the few repairs in a separate stage so the scan's codegen is small enough to compile.
        .hint("rebalance")
        .select(
            "file_id",
            "line_no",
            "column_name",
            text,
            _when_column_type(DATE, cells.repair_date(text)).alias("repaired_date"),
            F.coalesce(*repaired_numbers).alias("repaired_number"),
        )
    )


def _normalise_column_name(header_cell: Column) -> Column:
    """Trim a name and lowercase only ASCII letters, so Unicode homoglyphs never match a column."""
    return F.translate(
        F.trim(header_cell), string.ascii_uppercase, string.ascii_lowercase
    )


def parse_header_cells(dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Return the column names in a header line, or an empty array if it cannot be parsed."""
    raw_cells = F.coalesce(
        cells.split_cells(_strip_header_bom(), dialect.delimiter), F.array()
    )
    name_cells = F.filter(raw_cells, lambda _, i: i >= int(dialect.row_numbers))
    return F.transform(name_cells, cells.unquote)


def _get_headers(
    lines: DataFrame,
    tables: Sequence[Table] = DETAIL_TABLES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return each file's ``expected`` column names and those ``found`` (empty without a header)."""
    return (
        lines.select(*FILE_KEY_COLUMNS)
        .distinct()
        .join(lines.where(is_header()), list(FILE_KEY_COLUMNS), "left")
        .select(
            *FILE_KEY_COLUMNS,
            parse_header_cells(dialect).alias("found"),
            lookup_by_table({table: table.columns for table in tables}).alias(
                "expected"
            ),
        )
    )


def map_columns_by_header(
    lines: DataFrame,
    tables: Sequence[Table],
    scratch: Scratch,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Attach each file's header layout so that cells map to columns by name instead of position.

    Columns may then appear in any order, and extra ones are ignored. If a target column is missing
    from a header or duplicated in it, every data line in that file fails the cell count check.
    """
    names = F.col("names")

    def find_column_index(column: Column) -> Column:
        is_unique = F.size(names) - F.size(F.array_remove(names, column)) == 1
        return F.when(is_unique, F.array_position(names, column).cast("int") - 1)

    layout = F.transform("expected", find_column_index)
    layouts = (
        _get_headers(lines, tables, dialect)
        .withColumn("names", F.transform("found", _normalise_column_name))
        .where(F.forall(layout, F.isnotnull))
        .select(
            *FILE_KEY_COLUMNS,
            layout.alias("layout"),
            F.size(names).alias("header_size"),
        )
    )
    return join_file_metadata(lines, scratch.store(layouts), "left")


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Return the positions where a file's header differs from the target table's schema."""
    name = _normalise_column_name(F.col("found_name"))
    return (
        _get_headers(lines)
        .select(
            "*", F.posexplode(F.arrays_zip("expected", "found")).alias("index", "pair")
        )
        .withColumns(
            {"expected_name": F.col("pair.expected"), "found_name": F.col("pair.found")}
        )
        .where(~name.eqNullSafe(F.col("expected_name")))
        .select(
            *FILE_KEY_COLUMNS,
            (F.col("index") + 1).alias("position"),
            "expected_name",
            "found_name",
            F.when(F.isnull("found_name"), "missing")
            .when(F.isnull("expected_name"), "extra")
            .when(F.array_contains("expected", name), "moved")
            .otherwise("unknown")
            .alias("problem"),
        )
    )


def preview_lines(lines: DataFrame, line_count: int = 5) -> DataFrame:
    """Return the first data lines of each file. Each task applies the limit before the shuffle."""
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("line_no")
    return (
        lines.where(is_data_line())
        .withColumn("position", F.row_number().over(file_window))
        .where(F.col("position") <= line_count)
        .select(
            "file_id",
            "line_no",
            "table_name",
            "position",
            F.col("text").alias("line_text"),
        )
    )


def convert_to_csv_lines(lines: DataFrame) -> DataFrame:
    """Convert each non-empty line to a ``csv_line``, which is null if its quoting is malformed."""
    return lines.where(F.length("raw_line") > 0).select(
        *FILE_KEY_COLUMNS,
        "line_no",
        "encoding",
        cells.with_commas(_strip_header_bom()).alias("csv_line"),
    )
