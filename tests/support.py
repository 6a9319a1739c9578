"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from saldo.schemas import Table

# Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    DecimalType: Decimal,
    TimestampType: lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
}


def _to_struct_type(schema_spec: Table | StructType | str) -> StructType:
    if isinstance(schema_spec, Table):
        return schema_spec.schema
    return (
        StructType.fromDDL(schema_spec) if isinstance(schema_spec, str) else schema_spec
    )


def cast_rows(
    schema_spec: Table | StructType | str, rows: Iterable[Sequence]
) -> list[tuple]:
    """Convert date, timestamp and decimal literals in each row to the types in the schema."""
    converters = [
        _PARSERS_BY_TYPE.get(type(field.dataType))
        for field in _to_struct_type(schema_spec)
    ]
    return [
        tuple(
            convert(value) if convert and isinstance(value, (str, int)) else value
            for convert, value in zip(converters, row, strict=True)
        )
        for row in rows
    ]


def make_arrow_table(
    schema_spec: Table | StructType | str, rows: Iterable[Sequence]
) -> pa.Table:
    """Build an Arrow table from rows converted with :func:`cast_rows`."""
    schema = _to_struct_type(schema_spec)
    records = [
        dict(zip(schema.names, row, strict=True)) for row in cast_rows(schema, rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema_spec: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows converted with :func:`cast_rows`."""
    return spark.createDataFrame(
        make_arrow_table(schema_spec, rows), _to_struct_type(schema_spec)
    )


def write_table(directory: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Convert rows with :func:`cast_rows` and write them to ``<table name>.parquet``."""
    pq.write_table(make_arrow_table(table, rows), directory / f"{table.name}.parquet")


def write_extract(inbox: Path, name: str, *lines: str, header: str = "ignored") -> None:
    """Write ``<name>.csv`` as an extract file, with a row number before each line."""
    numbered_lines = [
        f"{row_number};{line}" for row_number, line in enumerate([header, *lines])
    ]
    (inbox / f"{name}.csv").write_text(
        "\n".join(numbered_lines) + "\n", encoding="utf-8"
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls last."""
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows (after :func:`cast_rows`), in any order."""
    assert collect_sorted_rows(df) == sort_rows(cast_rows(df.schema, expected))


def run_sql(directory: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(directory).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9)
                if {type(a), type(b)} == {float}
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def read_data_files(directory: str | Path) -> dict[str, bytes]:
    """Return the contents of every data file under a local directory, keyed by path."""
    paths = Path(str(directory).removeprefix("file:")).rglob("[!._]*")
    return {str(path): path.read_bytes() for path in paths if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
