"""Approximate aggregations that run in a single cheap pass with a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import estimates
from saldo.queries.trial import Sandbox
from saldo.schemas import ACCOUNTS, POSTINGS


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail table's row count and the approximate cardinality of its key columns."""
    return estimates.estimate_key_cardinality(Sandbox(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active account counts per day and over trailing 7-day and 30-day windows."""
    return estimates.estimate_active_accounts(Sandbox(spark, data_dir).read(POSTINGS))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with at least 0.2% of all legs, and their estimated leg counts."""
    return estimates.find_high_volume_accounts(Sandbox(spark, data_dir).read(POSTINGS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount quantiles per month and currency, for setting thresholds."""
    return estimates.estimate_amount_quantiles(
        *Sandbox(spark, data_dir).read_all(POSTINGS, ACCOUNTS)
    )
