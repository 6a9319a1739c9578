"""Queries for the daily turnover mart and its supporting reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import Period, is_in_dates
from saldo.jobs import marts
from saldo.jobs.corrections import load_and_refresh
from saldo.jobs.load import run_configured_load
from saldo.plans import turnover
from saldo.queries.trial import MID_MONTH, MONTH, RUN_DATE, Sandbox
from saldo.schemas import ACCOUNTS, POSTINGS, RATES, STALE_DAYS, TURNOVER
from saldo.sources.tables import OverlaySource


def account_turnover_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the turnover mart with credits and debits per active account on 15 January 2018."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(TURNOVER)
    marts.fill_turnover(warehouse, MID_MONTH, source=sandbox)
    return warehouse.read(TURNOVER)


def account_turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the turnover mart for all of January 2018 in one pass over the postings."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(TURNOVER)
    marts.fill_turnover(warehouse, MONTH.first, MONTH.last, source=sandbox)
    return warehouse.read(TURNOVER)


def turnover_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full mart, load corrected postings, and recompute only the affected dates."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(POSTINGS).create([TURNOVER])
    mart_df = turnover.compute_daily_turnover(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), by_day=True
    )
    warehouse.append(TURNOVER, mart_df, regroup=False)
    affected_dates = run_configured_load(warehouse, sandbox.extracts, "postings")
    corrected_source = OverlaySource(sandbox, {POSTINGS: warehouse.read(POSTINGS)})
    marts.refresh_turnover(warehouse, affected_dates, source=corrected_source)
    return warehouse.read(TURNOVER).withColumn(
        "refreshed", is_in_dates("oper_date", affected_dates)
    )


def turnover_refresh_after_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full mart, load corrected accounts and rates, and recompute the affected dates."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(ACCOUNTS, RATES).create(
        [TURNOVER, STALE_DAYS]
    )
    mart_df = turnover.compute_daily_turnover(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), by_day=True
    )
    warehouse.append(TURNOVER, mart_df, regroup=False)
    affected_dates = load_and_refresh(
        warehouse, sandbox.extracts, [ACCOUNTS, RATES], source=sandbox
    )
    return warehouse.read(TURNOVER).withColumn(
        "refreshed", is_in_dates("oper_date", affected_dates)
    )


def turnover_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover, forward-filling missing exchange rates instead of defaulting to 1."""
    input_dfs = Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    return turnover.compute_turnover_at_last_known_rate(*input_dfs)


def posting_legs_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the account version and rate used to convert it, to trace turnover."""
    return turnover.convert_legs_to_roubles(
        *Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    )


def top_accounts_per_ledger(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top ten accounts by monthly turnover per ledger account, with their shares."""
    sandbox = Sandbox(spark, data_dir)
    turnover_df = turnover.compute_turnover_for_periods(
        sandbox, Period.month_of(run_date)
    )
    return turnover.get_top_accounts(turnover_df, sandbox.read(ACCOUNTS), run_date)


def ledger_correspondence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover for each pair of debit and credit ledger accounts."""
    input_dfs = Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    return turnover.build_correspondence_matrix(*input_dfs)
