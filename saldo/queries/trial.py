"""Reporting dates and the sandbox that provides temporary warehouses for the queries."""

from __future__ import annotations

import atexit
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import Period, month_starts_of_quarter
from saldo.jobs.audit import to_legacy_logs
from saldo.schemas import (
    EVENTS,
    EXTRACT_LINES,
    RUN_LOG,
    TABLE_LOG,
    Table,
    get_detail_table,
)
from saldo.session import run_concurrently
from saldo.sources.scratch import Scratch
from saldo.sources.tables import ParquetFolder
from saldo.sources.warehouse import Warehouse

RUN_DATE = date(2018, 1, 1)
MONTH = Period.month_of(RUN_DATE)
MID_MONTH = date(2018, 1, 15)
QUARTER_RUN_DATES = month_starts_of_quarter(RUN_DATE)
QUARTER_END = date(2018, 3, 31)


def _unregister_namespaces(spark: SparkSession, prefix: str) -> None:
    """Drop a sandbox's namespaces from a persistent metastore if the session is still active."""
    if SparkSession.getActiveSession():
        for namespace in spark.catalog.listDatabases(f"{prefix}*"):
            spark.sql(f"DROP DATABASE {namespace.name} CASCADE")


class Sandbox(ParquetFolder):
    """A directory of input tables, plus scratch space for the lifetime of the application.

    The directory may also be the root of an existing warehouse, which is treated as read-only.
    """

    @cached_property
    def _given_warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if warehouse.was_created() else None

    def read(self, table: Table) -> DataFrame:
        """Read an input table."""
        source_warehouse = self._given_warehouse
        if source_warehouse is None:
            return super().read(table)
        if table in (RUN_LOG, TABLE_LOG):
            run_log_df, table_log_df = to_legacy_logs(
                source_warehouse.read_files(EVENTS)
            )
            return run_log_df if table == RUN_LOG else table_log_df
        return source_warehouse.read_files(table)

    @cached_property
    def scratch(self) -> Scratch:
        """Scratch space for the sandbox's temporary files."""
        return Scratch(self.spark)

    @property
    def extracts(self) -> str:
        """Path to the pending extracts."""
        return self.path(EXTRACT_LINES)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read the given input tables in order."""
        return [self.read(table) for table in tables]

    def empty_warehouse(self) -> Warehouse:
        """Return an isolated warehouse with no namespaces or tables created yet."""
        prefix = f"trial_{uuid4().hex[:12]}_"
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_unregister_namespaces, self.spark, prefix)
        return Warehouse(self.spark, self.scratch.path(f"{prefix}warehouse"), prefix)

    def warehouse(self, *tables: Table) -> Warehouse:
        """Create an isolated warehouse with the event log and the given tables, all empty."""
        return self.empty_warehouse().create([EVENTS, *tables])

    def warehouse_with_copies(self, *tables: Table) -> Warehouse:
        """Create an isolated warehouse and seed the given detail tables from the inputs."""
        warehouse = self.warehouse(*tables)
        self.copy_into(warehouse, *tables)
        return warehouse

    def copy_into(self, warehouse: Warehouse, *tables: Table) -> None:
        """Append each input table to the warehouse table of the same name."""

        def copy_table(table: Table) -> None:
            warehouse.append(table, self.read(get_detail_table(table.name)))

        run_concurrently(self.spark, copy_table, tables)
