"""Validate published exchange rates against the postings that depend on them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import is_rouble, coalesce_zero
from saldo.operators.ordered import exact_median
from saldo.operators.versions import join_by_day
from saldo.plans.legs import (
    select_account_attributes,
    aggregate_postings_by_account_day,
    get_effective_accounts,
    busy_accounts,
    forward_fill_rates,
    get_effective_rates,
    with_account,
    with_rate,
)
from saldo.schemas import AMOUNT_TOTAL, RATE_VERSIONS
from saldo.sources.scratch import Scratch


def compute_missing_rate_exposure(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate foreign-currency legs with no rate by currency and day, adding the last rate."""
    account_versions = get_effective_accounts(
        accounts, "currency_rk", is_rouble=is_rouble("currency_code")
    )
    daily_totals = (
        with_account(
            aggregate_postings_by_account_day(postings),
            account_versions.where(~F.col("is_rouble")),
            how="inner",
        )
        .groupBy("currency_rk", "oper_date")
        .agg(
            F.sum("legs").alias("legs"),
            F.count("*").alias("accounts"),
            F.sum("gross_amount").cast(AMOUNT_TOTAL).alias("gross_amount"),
        )
    )
    missing_rate_totals = (
        with_rate(daily_totals, rates.where(F.col("reduced_cource").isNotNull()))
        .where(F.col("rate").isNull())
        .select(daily_totals.columns)
    )
    return with_rate(missing_rate_totals, forward_fill_rates(rates)).withColumnsRenamed(
        {"rate": "last_rate", "rate_from": "last_rate_date"}
    )


def find_rate_jumps(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    max_change: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Return rates whose relative change exceeds ``max_change``, with totals of affected legs."""
    rate = F.col("rate")
    previous_rate = F.col("previous_rate")
    currency_window = Window.partitionBy("currency_rk").orderBy(RATE_VERSIONS.start)
    jumps = (
        rates.withColumnRenamed("reduced_cource", "rate")
        .where(rate > 0)
        .withColumn("previous_rate", F.lag(rate).over(currency_window))
        .where(F.abs(rate - previous_rate) > previous_rate * F.lit(max_change))
    )
    # Jumps are rare, so filter postings to the affected days before aggregating.
    jump_day_postings = join_by_day(
        postings, jumps, RATE_VERSIONS, day="oper_date", take={}, how="left_semi"
    )
    daily_totals = with_account(
        aggregate_postings_by_account_day(jump_day_postings),
        select_account_attributes(accounts, "currency_rk"),
        how="inner",
    )
    affected_totals = (
        with_rate(daily_totals, jumps.withColumnRenamed("rate", "reduced_cource"))
        .where(rate.isNotNull())
        # Overlapping account versions may share a currency; deduplicate to count each leg once.
        .select(
            "account_rk",
            "oper_date",
            "currency_rk",
            "rate_from",
            "legs",
            "gross_amount",
        )
        .distinct()
        .groupBy("currency_rk", F.col("rate_from").alias(RATE_VERSIONS.start))
        .agg(F.sum("legs").alias("legs"), F.sum("gross_amount").alias("gross_amount"))
    )
    return jumps.join(
        affected_totals, ["currency_rk", RATE_VERSIONS.start], "left"
    ).select(
        "currency_rk",
        RATE_VERSIONS.start,
        rate,
        previous_rate,
        coalesce_zero("legs").alias("legs"),
        coalesce_zero("gross_amount").cast(AMOUNT_TOTAL).alias("gross_amount"),
    )


def compute_implied_rates(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the median implied rouble rate and the published rate per currency and day."""
    account_versions = get_effective_accounts(
        accounts, currency=F.col("currency_rk"), is_rouble=is_rouble("currency_code")
    )
    skewed_accounts = busy_accounts(postings)
    trades = postings.where((F.col("credit_amount") > 0) & (F.col("debet_amount") > 0))
    for prefix in ("credit_", "debet_"):
        join_key = f"{prefix}account_rk"
        trades = with_account(
            trades,
            account_versions,
            key=join_key,
            how="inner",
            prefix=prefix,
            busy=skewed_accounts,
        )

    credit_is_rouble = F.col("credit_is_rouble")
    credit = F.col("credit_amount").cast("double")
    debit = F.col("debet_amount").cast("double")
    ratios = trades.where(credit_is_rouble != F.col("debet_is_rouble")).select(
        F.when(credit_is_rouble, F.col("debet_currency"))
        .otherwise(F.col("credit_currency"))
        .alias("currency_rk"),
        "oper_date",
        F.when(credit_is_rouble, credit / debit)
        .otherwise(debit / credit)
        .alias("ratio"),
    )
    medians = exact_median(ratios, ["currency_rk", "oper_date"], "ratio", scratch)
    return with_rate(medians, get_effective_rates(rates)).select(
        "currency_rk",
        "oper_date",
        F.col("value_count").alias("postings"),
        F.col("median").alias("implied_rate"),
        F.col("rate").alias("published_rate"),
    )
