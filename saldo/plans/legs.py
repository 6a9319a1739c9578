"""Account-level views of postings, and the account and rate lookups shared by most business rules.

A posting has a credit and a debit *leg*, each with its own account and an amount in that
account's currency.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import coalesce_zero, sum_or_zero
from saldo.operators.skew import (
    HotKeys,
    fits_default_parallelism,
    repartition_by_row_count,
)
from saldo.operators.versions import (
    DAY_BUCKETS,
    forward_fill_versions,
    to_effective_intervals,
    join_versions,
)
from saldo.schemas import ACCOUNT_VERSIONS, AMOUNT_TOTAL, POSTINGS, RATE_VERSIONS


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a credit leg and a debit leg.

    Adds ``is_debit``, ``account_rk``, ``other_account_rk`` and ``amount``. Unlike a union of the
    two sides, this scans the postings once.
    """

    def select_by_side(debit_col: str, credit_col: str) -> Column:
        return F.when(F.col("is_debit"), F.col(debit_col)).otherwise(F.col(credit_col))

    return postings.withColumn("is_debit", F.explode(F.lit([False, True]))).withColumns(
        {
            "account_rk": select_by_side("debet_account_rk", "credit_account_rk"),
            "other_account_rk": select_by_side("credit_account_rk", "debet_account_rk"),
            "amount": select_by_side("debet_amount", "credit_amount"),
        }
    )


def side_name() -> Column:
    """Return the ``side`` label, "debit" or "credit", for a row of :func:`explode_posting_legs`."""
    return F.when(F.col("is_debit"), "debit").otherwise("credit").alias("side")


def aggregate_postings_by_account_day(
    postings: DataFrame, *, in_parts: bool = False
) -> DataFrame:
    """Sum posting legs by account and day, in the account's currency.

    Call this before joining whenever the business rule allows: each task reduces a settlement
    account's legs to one row per day, so downstream joins have no hot keys. Spark prunes any
    aggregates that the caller does not use.

    Other accounts have few legs per day, so map-side aggregation would hold most of a task's input
    in memory. For large inputs, their legs are first repartitioned by account into partitions of
    bounded size. Callers that aggregate by account and day themselves can set ``in_parts`` to
    accept partially aggregated rows.
    """
    legs = explode_posting_legs(postings)
    leg_count = 2 * postings.count()
    if fits_default_parallelism(postings.sparkSession, leg_count):
        return aggregate_legs_by_account_day(legs)
    is_hot_key = busy_accounts(postings).includes("account_rk")
    hot_key_totals = aggregate_legs_by_account_day(legs.where(is_hot_key))
    partial_totals = _select_leg_measures(legs.where(~is_hot_key)).unionByName(
        hot_key_totals
    )
    partial_totals = repartition_by_row_count(partial_totals, leg_count, "account_rk")
    return partial_totals if in_parts else _sum_by_account_day(partial_totals)


def aggregate_legs_by_account_day(legs: DataFrame) -> DataFrame:
    """Sum any subset of the rows from :func:`explode_posting_legs` by account and day."""
    return _sum_by_account_day(_select_leg_measures(legs))


def _select_leg_measures(legs: DataFrame) -> DataFrame:
    is_debit = F.col("is_debit")
    amount = F.col("amount")
    return legs.select(
        "account_rk",
        "oper_date",
        F.lit(1).alias("legs"),
        F.when(~is_debit, amount).alias("credit_amount"),
        F.when(is_debit, amount).alias("debet_amount"),
        F.abs(amount).alias("gross_amount"),
    )


def _sum_by_account_day(measures: DataFrame) -> DataFrame:
    return measures.groupBy("account_rk", "oper_date").agg(
        sum_or_zero("legs").alias("legs"),
        F.sum("credit_amount").cast(AMOUNT_TOTAL).alias("credit_amount"),
        F.sum("debet_amount").cast(AMOUNT_TOTAL).alias("debet_amount"),
        coalesce_zero(F.sum("gross_amount").cast(AMOUNT_TOTAL)).alias("gross_amount"),
    )


def net_debit() -> Column:
    """Return debits minus credits for a row of :func:`aggregate_postings_by_account_day`."""
    return (coalesce_zero("debet_amount") - coalesce_zero("credit_amount")).cast(
        AMOUNT_TOTAL
    )


def busy_accounts(postings: DataFrame) -> HotKeys:
    """Find accounts with a large share of the legs (hot keys) in one scan of both account columns."""
    return HotKeys.of(postings, "credit_account_rk", "debet_account_rk")


def select_account_attributes(
    accounts: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Select the account key and validity columns, plus the requested and derived columns."""
    aliased_columns = [column.alias(name) for name, column in derived_columns.items()]
    return accounts.select(*astuple(ACCOUNT_VERSIONS), *columns, *aliased_columns)


def get_effective_accounts(
    accounts: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Apply :func:`select_account_attributes`, keeping at most one version per account and day."""
    return to_effective_intervals(
        select_account_attributes(accounts, *columns, **derived_columns),
        ACCOUNT_VERSIONS,
    )


def get_effective_rates(rates: DataFrame) -> DataFrame:
    """Return the rates with at most one version per currency and day."""
    return to_effective_intervals(
        rates.select(*astuple(RATE_VERSIONS), "reduced_cource"), RATE_VERSIONS
    )


def with_account(
    df: DataFrame,
    attributes: DataFrame,
    *,
    key: str = "account_rk",
    day: str = "oper_date",
    how: str = "left",
    prefix: str = "",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join the attributes of each account version valid on a row's day, prefixed with ``prefix``.

    ``attributes`` comes from :func:`select_account_attributes`. Callers that need individual
    postings or legs cannot pre-aggregate, so they pass the hot account keys as ``busy`` to salt
    the join and spread those keys across tasks.
    """
    attribute_names = [
        name for name in attributes.columns if name not in astuple(ACCOUNT_VERSIONS)
    ]
    return join_versions(
        busy.deal(df, key, *POSTINGS.key) if busy else df,
        attributes,
        ACCOUNT_VERSIONS,
        key=key,
        day=day,
        take={prefix + name: F.col(name) for name in attribute_names},
        how=how,
        slots=DAY_BUCKETS if busy else 1,
        hot=busy,
    )


def with_rate(
    df: DataFrame, rates: DataFrame, *, key: str = "currency_rk", day: str = "oper_date"
) -> DataFrame:
    """Join each rate version valid on a row's day, adding ``rate`` and its start date ``rate_from``."""
    rate_columns = {
        "rate": F.col("reduced_cource"),
        "rate_from": F.col(RATE_VERSIONS.start),
    }
    return join_versions(
        df,
        rates,
        RATE_VERSIONS,
        key=key,
        day=day,
        take=rate_columns,
        slots=DAY_BUCKETS,
        few_entities=True,
    )


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each non-null rate until the next one for the same currency."""
    return forward_fill_versions(
        rates.where(F.col("reduced_cource").isNotNull()), RATE_VERSIONS
    )
