"""Queries that train ML models on the postings and so have no exact expected result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import Period
from saldo.plans import anomalies, forecast, models
from saldo.queries.trial import QUARTER_END, RUN_DATE, Sandbox
from saldo.schemas import ACCOUNTS, POSTINGS, RATES


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by posting behaviour."""
    sandbox = Sandbox(spark, data_dir)
    return models.cluster_accounts(sandbox.read(POSTINGS), sandbox.scratch)


def account_side_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each account's probability of being an asset, to cross-check its side flag."""
    sandbox = Sandbox(spark, data_dir)
    return models.predict_asset_probabilities(
        *sandbox.read_all(POSTINGS, ACCOUNTS), run_date, sandbox.scratch
    )


def ledger_turnover_forecast(
    spark: SparkSession, data_dir: str, run_date: date = QUARTER_END
) -> DataFrame:
    """Return forecast and actual daily debits per ledger account for the month."""
    sandbox = Sandbox(spark, data_dir)
    debits_df = forecast.aggregate_ledger_debits(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), RUN_DATE
    )
    return forecast.forecast_turnover(
        debits_df, Period.month_of(run_date), sandbox.scratch
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting from its amount, weekday and counterparty."""
    sandbox = Sandbox(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        *sandbox.read_all(POSTINGS, ACCOUNTS, RATES), sandbox.scratch
    )
