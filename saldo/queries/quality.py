"""Data quality checks for stored master data, exchange rates and postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import controls, master_data, rates
from saldo.queries.trial import RUN_DATE, Sandbox
from saldo.schemas import ACCOUNTS, CHART_OF_ACCOUNTS, CURRENCIES, POSTINGS, RATES


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping account versions and merge adjacent identical ones."""
    return master_data.repair_account_history(Sandbox(spark, data_dir).read(ACCOUNTS))


def version_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validity periods in all four dimensions that would drop or duplicate report rows."""
    return master_data.find_version_issues(Sandbox(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary key, not-null and length constraint in the detail layer."""
    return master_data.count_constraint_violations(Sandbox(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing accounts, currencies or load runs."""
    return master_data.orphan_keys(Sandbox(spark, data_dir))


def account_master_mismatches(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find accounts inconsistent with the chart of accounts or currency table on the run date."""
    input_dfs = Sandbox(spark, data_dir).read_all(
        ACCOUNTS, CURRENCIES, CHART_OF_ACCOUNTS
    )
    return master_data.find_account_mismatches(*input_dfs, run_date)


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foreign-currency turnover that the mart leaves unconverted due to missing rates."""
    return rates.compute_missing_rate_exposure(
        *Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    )


def exchange_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that differ from the previous rate by over 20%, with totals for affected legs."""
    return rates.find_rate_jumps(
        *Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    )


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily median rate implied by the bank's conversions with the published rate."""
    sandbox = Sandbox(spark, data_dir)
    return rates.compute_implied_rates(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), sandbox.scratch
    )


def unbalanced_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose debit and credit legs do not balance in roubles."""
    input_dfs = Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS, RATES)
    return controls.find_unbalanced_postings(*input_dfs)


def reversed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings reversed within a week, which inflate turnover without changing balances."""
    sandbox = Sandbox(spark, data_dir)
    return controls.find_reversed_postings(sandbox.read(POSTINGS), sandbox.scratch)


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's debits exceed five times its trailing mean."""
    return controls.find_debit_spikes(Sandbox(spark, data_dir).read(POSTINGS))


def audit_sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of 500 points from all postings."""
    sandbox = Sandbox(spark, data_dir)
    return controls.draw_monetary_unit_sample(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), sandbox.scratch
    )
