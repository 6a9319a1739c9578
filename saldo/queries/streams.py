"""Queries that run each stream over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.queries.trial import RUN_DATE, Sandbox
from saldo.schemas import BALANCES, POSTING_FEED, POSTINGS, RUN_LOG, TABLE_LOG, Table
from saldo.sources.warehouse import Warehouse
from saldo.streaming import extracts, ledger, monitors


def _read_business_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).select(table.columns)


def stream_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert balance extracts as they arrive and return the table with each row's source file."""
    sandbox = Sandbox(spark, data_dir)
    table = extracts.watched(BALANCES)
    warehouse = sandbox.warehouse_with_copies(table)
    extracts.watch_extracts(warehouse, sandbox.extracts, BALANCES).awaitTermination()
    return warehouse.read(table).select(*BALANCES.columns, "source_file_id")


def stream_postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the posting table and return each row with its feed posting count."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(ledger.LIVE_POSTINGS)
    ledger.keep_postings(warehouse, sandbox.path(POSTING_FEED)).awaitTermination()
    postings_df = warehouse.read(ledger.LIVE_POSTINGS).select(
        *POSTINGS.columns, "feed_postings"
    )
    return postings_df.fillna(0, ["feed_postings"])


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily turnover mart from the feed, including backdated postings."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    ledger.keep_turnover(
        warehouse, sandbox.path(POSTING_FEED), source=sandbox
    ).awaitTermination()
    return _read_business_columns(warehouse, ledger.LIVE_TURNOVER)


def stream_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Form 101 for January 2018 from the feed."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    feed_path = sandbox.path(POSTING_FEED)
    ledger.keep_form101(
        warehouse, feed_path, RUN_DATE, source=sandbox
    ).awaitTermination()
    return _read_business_columns(warehouse, ledger.LIVE_FORM101)


def stream_live_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance of each account with year-to-date postings in the feed."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    feed_path = sandbox.path(POSTING_FEED)
    ledger.keep_balances(
        warehouse, feed_path, RUN_DATE, source=sandbox
    ).awaitTermination()
    return _read_business_columns(warehouse, ledger.LIVE_BALANCES)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's posting counts and debit amounts by entry hour and currency."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    feed_path = sandbox.path(POSTING_FEED)
    monitors.watch_hourly_volume(
        warehouse, feed_path, source=sandbox
    ).awaitTermination()
    return _read_business_columns(warehouse, monitors.HOURLY_VOLUME)


def stream_backdated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business dates whose marts are stale because of backdated postings in the feed."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    monitors.watch_delays(warehouse, sandbox.path(POSTING_FEED)).awaitTermination()
    return monitors.days_to_refresh(warehouse)


def stream_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings re-entered under a new ID within ten minutes."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    monitors.watch_double_entries(
        warehouse, sandbox.path(POSTING_FEED)
    ).awaitTermination()
    return _read_business_columns(warehouse, monitors.DOUBLE_ENTRIES)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged run finished loading all six tables within 30 minutes."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    monitors.watch_loads(
        warehouse, sandbox.path(RUN_LOG), sandbox.path(TABLE_LOG)
    ).awaitTermination()
    return _read_business_columns(warehouse, monitors.LOAD_STATUS)
