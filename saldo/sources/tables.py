"""Read declared tables from a folder of Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldo.schemas import Table


class TableSource(Protocol):
    """A source of declared tables: a warehouse, a folder, or a view of either."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only folder with one ``<table name>.parquet`` file or dataset per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))


@dataclass(frozen=True)
class OverlaySource:
    """Wraps another source and overrides some of its tables."""

    source: TableSource
    tables: Mapping[Table, DataFrame]

    def read(self, table: Table) -> DataFrame:
        """Return the table's override if there is one, otherwise read from the wrapped source."""
        return self.tables[table] if table in self.tables else self.source.read(table)


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values. Columns missing from a row are null.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and does
    not start a Python worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
