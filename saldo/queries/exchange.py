"""Lossless round trips of tables through CSV files and external databases."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import exchange
from saldo.jobs.load import load_into_database
from saldo.operators.keyed import union_all
from saldo.plans.controls import compute_control_totals
from saldo.plans.deliveries import compute_load_totals
from saldo.plans.turnover import compute_turnover_for_periods
from saldo.queries.form101 import build_warehouse_with_report
from saldo.queries.trial import MONTH, Sandbox
from saldo.schemas import (
    DETAIL_TABLES,
    EVENTS,
    FORM101,
    FORM101_COPY,
    POSTINGS,
    TURNOVER,
)
from saldo.sources.database import Database, in_process_database
from saldo.sources.delimited import read_delimited
from saldo.sources.tables import OverlaySource

# Spark config key for the JDBC URL used by sandbox runs on a cluster.
DATABASE_URL_SETTING = "spark.saldo.jdbc.url"

POSTINGS_COPY = replace(POSTINGS, name="ft_posting_f_copy", partition_by=())


def form101_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January's stored report as a single CSV file and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    path = sandbox.scratch.path("form101.csv")
    exchange.export_report(build_warehouse_with_report(sandbox), path)
    return read_delimited(spark, path, FORM101)


def report_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and re-import January's report, and return the log events for both transfers."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = build_warehouse_with_report(sandbox)
    path = sandbox.scratch.path("form101.csv")
    exchange.export_report(warehouse, path)
    exchange.import_csv(warehouse.create([FORM101_COPY]), path, FORM101_COPY)
    return warehouse.read(EVENTS).select(
        "job", "table_name", "action_type", "row_count"
    )


def postings_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all postings by month, re-import them, and return the copy's daily control totals."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(POSTINGS_COPY)
    export_dir = sandbox.scratch.path("postings")
    exchange.export_by_month(warehouse, POSTINGS, export_dir, source=sandbox)
    exchange.import_csv(warehouse, export_dir, POSTINGS_COPY)
    return compute_control_totals(warehouse.read(POSTINGS_COPY), sandbox.read(POSTINGS))


def _open_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager:
    """Open ``database``, falling back to the configured JDBC URL, then an in-process database."""
    if database is None and (url := spark.conf.get(DATABASE_URL_SETTING, None)):
        database = Database(spark, url)
    return nullcontext(database) if database else in_process_database(spark)


def turnover_database_exchange(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append January's turnover to a database table and read the table back.

    If ``database`` is omitted, the URL in ``spark.saldo.jdbc.url`` is used. If that is also unset,
    the fallback is an in-process database, which only a single-machine session can access.
    """
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    source = OverlaySource(
        sandbox, {TURNOVER: compute_turnover_for_periods(sandbox, MONTH)}
    )
    with _open_database(spark, database) as target:
        exchange.send_to_database(warehouse, TURNOVER, target, source=source)
        return exchange.fetch_from_database(
            warehouse, TURNOVER, target, sandbox.scratch
        )


def load_extracts_into_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the detail layer to a database, upsert the extracts, and return the load totals.

    The database is resolved as in :func:`turnover_database_exchange`.
    """
    sandbox = Sandbox(spark, data_dir)
    warehouse, totals = sandbox.warehouse(), []
    with _open_database(spark, database) as target:
        for table in DETAIL_TABLES:
            target.create_keyed(table)
            exchange.send_to_database(
                warehouse, table, target, source=sandbox, upsert=True
            )
        load_into_database(warehouse, sandbox.extracts, target, sandbox.scratch)
        for table in DETAIL_TABLES:
            loaded = sandbox.scratch.store(target.read(table))
            totals.append(compute_load_totals(loaded, sandbox.read(table), table))
    return union_all(totals)
