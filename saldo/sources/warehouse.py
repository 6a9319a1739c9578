"""The warehouse: Parquet tables under one root directory, registered in the Spark catalog.

Parquet has no MERGE, and Spark cannot safely overwrite a table from a plan that reads it. Updates
are therefore written in full to a staging directory, marked ready, and only then copied over the
target partitions. If the process fails before the ready marker is written, the table is unchanged.
If it fails afterwards, :meth:`Warehouse.read` returns the staged rows, and the next write or
:meth:`Warehouse.create` completes the copy. Each table supports one writer at a time and any
number of readers in other processes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import is_in_dates
from saldo.operators.counting import RowCounter
from saldo.operators.keyed import last_per_key, upsert
from saldo.schemas import WAREHOUSE_TABLES, Field, Table
from saldo.session import run_concurrently
from saldo.sources.files import HadoopFileSystem
from saldo.sources.tables import create_literal_dataframe

# Number of small files allowed, beyond one per partition, before a table counts as fragmented.
SPARE_FILES = 128

_NAMESPACES = "_namespaces"
_READY = "_READY"
_COPIED = "_COPIED"
_WHOLE_TABLE = "table"
_SOME_PARTITIONS = "partitions"


class _StagedWrite(NamedTuple):
    """Staged data that is ready to overwrite a whole table or the matching partitions."""

    folder: str
    whole: bool


def get_latest_versions(table: Table, df: DataFrame) -> DataFrame:
    """Return the latest version of each row, or all rows if the table is not versioned."""
    if table.versioned_by is None:
        return df
    return last_per_key(df, table.match_key, [table.versioned_by])


def prune_to_matching_partitions(
    table: Table, existing_df: DataFrame, updates_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the existing rows in the date partitions of ``updates_df``, and those dates.

    For an unpartitioned table, return all existing rows and an empty list.
    """
    if not table.partition_by:
        return existing_df, []
    partition_column = table.partition_by[0]
    days = sorted(
        day for (day,) in updates_df.select(partition_column).distinct().collect()
    )
    return existing_df.where(is_in_dates(partition_column, days)), days


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns so that not every task writes to every partition.

    Rebalancing splits large partitions across tasks and coalesces small ones.
    """
    return df.hint("rebalance", *table.partition_by) if table.partition_by else df


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Reads, writes and manages the tables under ``root``.

    ``prefix`` is prepended to every namespace so that several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(f"{prefix!r} is not a lower-case identifier")
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.absolute(root)
        self.prefix = prefix
        # Each table's top-level partition directories known to be registered in the catalog.
        self._in_catalog: dict[str, set[str]] = defaultdict(set)

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.namespace}.{table.name}"

    def location(self, table: Table) -> str:
        """Return the path of the table's data directory."""
        return f"{self.root}/{table.namespace}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def holds(self, table: Table) -> bool:
        """Return whether the table's directory exists, regardless of which session created it."""
        return self._files.exists(self.location(table))

    def reflect(self, namespace: str, name: str) -> Table:
        """Infer a table's schema and partitioning from the catalog, falling back to its files."""
        table = Table(namespace, name, ())
        if self.exists(table):
            schema = self.spark.table(self.name(table)).schema
            columns = self.spark.catalog.listColumns(self.name(table))
            partition_by = [column.name for column in columns if column.isPartition]
        elif entries := self._data_entries(table):
            schema = self.spark.read.parquet(self.location(table)).schema
            partition_by = {
                entry.partition("=")[0] for entry in entries if "=" in entry
            }
        else:
            raise ValueError(
                f"there is no table {self.name(table)} to take the columns from"
            )
        fields = tuple(Field(column.name, column.dataType) for column in schema)
        return Table(namespace, name, fields, partition_by=tuple(partition_by))

    def was_created(self) -> bool:
        """Return whether any session has initialized a warehouse under the root."""
        return self._files.exists(f"{self.root}/{_NAMESPACES}")

    def create(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> Warehouse:
        """:meth:`open` the tables as their only writer and complete any interrupted rewrites."""
        tables = list(tables)
        self.open(tables)
        for table in tables:
            self._complete_stopped_rewrite(table)
        return self

    def open(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> Warehouse:
        """Register the tables and their namespaces in the catalog, including any existing data.

        This writes no rows, so it is safe while other processes are using the tables.
        """
        tables = list(tables)
        for namespace in {table.namespace for table in tables}:
            # Use a dedicated directory, because dropping a namespace deletes its location.
            location = _quote_sql_string(f"{self.root}/{_NAMESPACES}/{namespace}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{namespace} LOCATION {location}"
            )
        for table in tables:
            if self.exists(table):
                self._check_registration(table)
            else:
                self._register(table)
        return self

    def truncate(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Delete all rows from the tables without dropping them."""

        def truncate_table(table: Table) -> None:
            self._complete_stopped_rewrite(table)
            if self._data_entries(table):
                self._overwrite_all(
                    table, create_literal_dataframe(self.spark, [], table.schema)
                )

        run_concurrently(self.spark, truncate_table, tables)

    def drop(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Drop the tables and their data, then drop any of their namespaces that are empty."""
        tables = list(tables)
        registered = [table for table in tables if self.exists(table)]
        for table in registered:
            self._check_registration(table)
        self.truncate(registered)
        for table in registered:
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        for namespace in {self.prefix + table.namespace for table in tables}:
            catalog = self.spark.catalog
            if catalog.databaseExists(namespace) and self._is_empty(namespace):
                self.spark.sql(f"DROP DATABASE {namespace}")

    def refresh(self, table: Table) -> None:
        """Refresh table metadata to pick up files and partitions written by other sessions."""
        name = self.name(table)
        if table.partition_by:
            partition_dirs = self._data_entries(table)
            if partition_dirs - self._in_catalog[name]:
                self.spark.catalog.recoverPartitions(name)
            self._in_catalog[name] = partition_dirs
        self.spark.catalog.refreshTable(name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, with columns in schema order."""
        return get_latest_versions(table, self.read_versions(table))

    def read_versions(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but include superseded row versions."""
        self.refresh(table)
        return self._with_staged(table, self.spark.table(self.name(table)))

    def partitions(self, table: Table) -> list[str]:
        """List the top-level partition values from directory names, without reading any rows."""
        return [name.partition("=")[2] for name in self._data_entries(table)]

    def read_files(self, table: Table) -> DataFrame:
        """:meth:`read` an unregistered table by path, at the cost of listing all its partitions."""
        if not self._data_entries(table):
            return self._with_staged(
                table, create_literal_dataframe(self.spark, [], table.schema)
            )
        reader = self.spark.read.schema(table.schema)
        return get_latest_versions(
            table, self._with_staged(table, reader.parquet(self.location(table)))
        )

    def append(self, table: Table, df: DataFrame, *, regroup: bool = True) -> int:
        """Append rows without deduplicating and return the number written.

        Pass ``regroup=False`` if :func:`rebalance_for_write` has already been applied.
        """
        self._complete_stopped_rewrite(table)
        counter = RowCounter(self._laid_out(table, df, regroup))
        self._insert(table, counter.rows, overwrite=False)
        return counter.total()

    def replace_partitions(
        self, table: Table, df: DataFrame, *, regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, which must not read from the target table.

        The write is not staged: to recover from a failure, recompute and write the rows again.
        If all rows are in one partition, pass ``regroup=False`` to avoid a shuffle.
        """
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        self._complete_stopped_rewrite(table)
        self._insert(table, self._laid_out(table, df, regroup), overwrite=True)

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date],
        *,
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions for ``days``, truncating those with no rows in ``df``."""
        with self._emptying_unwritten(table, days):
            self.replace_partitions(table, df, regroup=regroup and len(days) > 1)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._rewrite(table, self._laid_out(table, df), whole=True)

    def is_fragmented(self, table: Table) -> bool:
        """Return whether appends have left the table with too many files for its size."""
        num_partitions = len(self.partitions(table)) if table.partition_by else 1
        return (
            self._files.surplus_files(self.location(table))
            > num_partitions + SPARE_FILES
        )

    def compact(self, table: Table, df: DataFrame | None = None) -> None:
        """Compact the table's small files. This must not run concurrently with appends.

        If ``df`` is given, only the partitions it was read from are rewritten, and they will
        contain only its rows. The rewrite is staged, so a failure cannot lose or duplicate data.
        """
        whole = df is None or not table.partition_by
        typed_df = self._laid_out(
            table, self.read_versions(table) if df is None else df, False
        )
        self._rewrite(table, typed_df.hint("rebalance", *table.partition_by), whole)

    def complete_replacement(self, table: Table) -> None:
        """Complete an interrupted full-table rewrite, which would otherwise hide new files."""
        if (pending_write := self._stopped_rewrite(table)) and pending_write.whole:
            self._complete_stopped_rewrite(table)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        *,
        regroup: bool = True,
    ) -> list[date]:
        """Replace the existing rows that ``updates_df`` may affect with ``merge_fn(those rows)``.

        If the table is partitioned by a date in its key, only the dates in ``updates_df`` are read
        and rewritten, and those dates are returned. Any other table is rewritten in full, unless
        ``updates_df`` is empty. ``updates_df`` is evaluated more than once, so it should be
        materialized or cheap to compute. Pass ``regroup=False`` if ``merge_fn`` already applies
        :func:`rebalance_for_write`.
        """
        existing_df, days = self.affected_by(table, updates_df)
        if days or not (table.partition_by or updates_df.isEmpty()):
            merged_df = self._laid_out(table, merge_fn(existing_df), regroup)
            self._rewrite(table, merged_df, whole=not table.partition_by)
        return days

    def prune(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[date]:
        """Like :meth:`merge`, for a ``merge_fn`` that deletes rows and may empty a partition.

        Such partitions are truncated last. To recover from a failure, retry the same call.
        """
        _, days = self.affected_by(table, updates_df)
        with self._emptying_unwritten(table, days):
            return self.merge(table, updates_df, merge_fn)

    def upsert(self, table: Table, updates_df: DataFrame) -> list[date]:
        """Update rows with a matching key and insert the rest. See :meth:`merge`."""
        return self.merge(
            table,
            updates_df,
            lambda existing_df: upsert(existing_df, updates_df, table.match_key),
        )

    def affected_by(
        self, table: Table, updates_df: DataFrame
    ) -> tuple[DataFrame, list[date]]:
        """Return the rows that may share a key with ``updates_df``, and any partition dates."""
        return prune_to_matching_partitions(table, self.read(table), updates_df)

    def _data_entries(self, table: Table) -> set[str]:
        """Return the names of the table's data files or top-level partition directories."""
        return {
            name
            for name in self._files.names_in(self.location(table))
            if name[0] not in "._"
        }

    @contextmanager
    def _emptying_unwritten(
        self, table: Table, days: Collection[date]
    ) -> Iterator[None]:
        """Truncate the partitions for ``days`` whose files the ``with`` block leaves unchanged."""
        self._complete_stopped_rewrite(table)

        def list_partition_files(day: date) -> list[str]:
            return self._files.names_in(
                f"{self.location(table)}/{table.partition_by[0]}={day}"
            )

        existing_partitions = set(self.partitions(table))
        files_before = {
            day: list_partition_files(day)
            for day in days
            if str(day) in existing_partitions
        }
        yield
        null_columns = ", ".join(["NULL"] * (len(table.schema) - 1))
        for day, files in files_before.items():
            if files and list_partition_files(day) == files:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name(table)} "
                    f"PARTITION ({table.partition_by[0]} = '{day}') SELECT {null_columns} WHERE false"
                )

    def _with_staged(self, table: Table, df: DataFrame) -> DataFrame:
        if pending_write := self._stopped_rewrite(table):
            staged_df = self._staged_rows(table, pending_write)
            if pending_write.whole:
                return staged_df
            staged_partitions = staged_df.select(*table.partition_by).distinct()
            df = df.join(
                staged_partitions, list(table.partition_by), "left_anti"
            ).unionByName(staged_df)
        return df.select(table.schema.names)

    def _register(self, table: Table) -> None:
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in table.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self._files.ensure_folder(self.location(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            f"LOCATION {_quote_sql_string(self.location(table))} "
            f"TBLPROPERTIES ('saldo.root' = {_quote_sql_string(self.root)})"
        )
        self.refresh(table)

    def _check_registration(self, table: Table) -> None:
        """Raise if the catalog table with this name does not belong to this warehouse."""
        root_property = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name(table)} ('saldo.root')"
        ).first()
        if root_property.value != self.root:
            raise ValueError(
                f"{self.name(table)} is not part of the warehouse at {self.root}; "
                "give this warehouse another prefix"
            )

    def _is_empty(self, namespace: str) -> bool:
        return (
            self.spark.sql(f"SHOW TABLES IN {namespace}")
            .where("NOT isTemporary")
            .isEmpty()
        )

    def _laid_out(self, table: Table, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Conform ``df`` to the table schema and optionally rebalance it for writing."""
        input_columns = set(df.columns)
        metadata_columns = [
            (
                field.name
                if field.name in input_columns
                else F.lit(None).cast(field.type).alias(field.name)
            )
            for field in table.bookkeeping
        ]
        typed_df = df.select(*table.columns, *metadata_columns).to(table.schema)
        return rebalance_for_write(table, typed_df) if regroup else typed_df

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        data_columns = [
            name for name in table.schema.names if name not in table.partition_by
        ]
        reordered_df = df.select(*data_columns, *table.partition_by)
        entries_before = self._data_entries(table)
        reordered_df.write.insertInto(self.name(table), overwrite)
        if table.partition_by:
            self._in_catalog[self.name(table)] |= (
                self._data_entries(table) - entries_before
            )
        self.spark.catalog.refreshTable(self.name(table))

    def _overwrite_all(self, table: Table, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*table.partition_by).parquet(self.location(table))
        if table.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)} SYNC PARTITIONS")
            self._in_catalog[self.name(table)] = self._data_entries(table)
        self.spark.catalog.refreshTable(self.name(table))

    def _staging(self, table: Table) -> str:
        return f"{self.root}/_staging/{table.namespace}.{table.name}"

    def _staged_rows(self, table: Table, staged_write: _StagedWrite) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{staged_write.folder}/rows"
        )

    def _rewrite(self, table: Table, df: DataFrame, whole: bool) -> None:
        self._complete_stopped_rewrite(table)
        scope = _WHOLE_TABLE if whole else _SOME_PARTITIONS
        staging_dir = self._files.new_folder(
            f"{self._staging(table)}/{scope}-{uuid4().hex}"
        )
        try:
            df.write.parquet(f"{staging_dir.path}/rows")
        except Exception:
            staging_dir.remove()
            raise
        self._files.touch(f"{staging_dir.path}/{_READY}")
        self._copy_in(table, _StagedWrite(staging_dir.path, whole))
        # Delete the marker first so that partially deleted data is never treated as ready.
        staging_dir.remove_entry(_READY)
        staging_dir.remove()

    def _copy_in(self, table: Table, staged_write: _StagedWrite) -> None:
        staged_df = self._staged_rows(table, staged_write)
        if staged_write.whole:
            self._overwrite_all(table, staged_df)
        else:
            self._insert(table, staged_df, overwrite=True)

    def _stopped_rewrite(self, table: Table) -> _StagedWrite | None:
        for name in self._files.names_in(self._staging(table)):
            staging_dir = f"{self._staging(table)}/{name}"
            entries = self._files.names_in(staging_dir)
            if _READY in entries and _COPIED not in entries:
                return _StagedWrite(staging_dir, whole=name.startswith(_WHOLE_TABLE))
        return None

    def _complete_stopped_rewrite(self, table: Table) -> None:
        """Complete an interrupted rewrite, if there is one.

        The interrupted run owns the staging directory, so it is marked as copied, not deleted.
        """
        if pending_write := self._stopped_rewrite(table):
            self._copy_in(table, pending_write)
            self._files.touch(f"{pending_write.folder}/{_COPIED}")
