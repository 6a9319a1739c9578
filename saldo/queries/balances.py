"""Daily and per-leg balances for a month, and balance snapshot reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import Period
from saldo.jobs.marts import fill_daily_balances
from saldo.plans import balances
from saldo.queries.trial import QUARTER_END, RUN_DATE, Sandbox
from saldo.schemas import ACCOUNTS, BALANCES, DAILY_BALANCES, POSTINGS, RATES


def _get_balance_movements(sandbox: Sandbox, month: Period) -> DataFrame:
    return balances.compute_balance_movements(
        *sandbox.read_all(BALANCES, POSTINGS, ACCOUNTS), month
    )


def daily_account_balances(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Populate and return the mart of each account's daily closing balances for the month."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(DAILY_BALANCES)
    fill_daily_balances(warehouse, run_date, source=sandbox)
    return warehouse.read(DAILY_BALANCES)


def average_daily_balances(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month's mean, min and max daily balance per ledger account, side and currency."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return balances.compute_average_balances(
        _get_balance_movements(sandbox, month), month
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's periods of consecutive negative closing balances in the month."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return balances.find_negative_balance_periods(
        _get_balance_movements(sandbox, month), month
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month's FX gain or loss per foreign-currency account, which Form 101 omits."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return balances.compute_fx_revaluation(
        _get_balance_movements(sandbox, month), sandbox.read(RATES), month
    )


def account_statements(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's monthly statement, listing every leg with its running balance."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return balances.statements(
        *sandbox.read_all(BALANCES, POSTINGS, ACCOUNTS), month, sandbox.scratch
    )


def missing_opening_balances(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find accounts with no opening balance and reconstruct it from an earlier snapshot."""
    sandbox = Sandbox(spark, data_dir)
    tables = sandbox.read_all(BALANCES, POSTINGS, ACCOUNTS)
    return balances.find_missing_opening_balances(*tables, run_date, sandbox.scratch)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that do not match the previous snapshot plus the intervening postings."""
    tables = Sandbox(spark, data_dir).read_all(BALANCES, POSTINGS, ACCOUNTS)
    return balances.find_unreconciled_snapshots(*tables)


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank's open position in each currency at every month end."""
    return balances.compute_currency_position(
        *Sandbox(spark, data_dir).read_all(BALANCES, ACCOUNTS, RATES)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, run_date: date = QUARTER_END
) -> DataFrame:
    """Return accounts that are open on the run date and have had no postings for 90 days."""
    tables = Sandbox(spark, data_dir).read_all(BALANCES, POSTINGS, ACCOUNTS)
    return balances.find_dormant_accounts(*tables, run_date)
