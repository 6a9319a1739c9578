"""Audit checks on postings, for review before the report is filed."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.filters import filter_non_empty
from saldo.functions.money import to_roubles, coalesce_zero, to_kopecks
from saldo.operators.ordered import select_by_running_total
from saldo.operators.skew import broadcast_if_small
from saldo.plans.legs import (
    get_effective_accounts,
    busy_accounts,
    get_effective_rates,
    with_account,
    with_rate,
)
from saldo.schemas import AMOUNT_TOTAL, POSTINGS, ROUBLES
from saldo.sources.scratch import Scratch


def with_rouble_values(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, *sides: str
) -> DataFrame:
    """Add ``credit_rub``, ``debet_rub`` or both, converting each amount at the effective rate."""
    account_versions = get_effective_accounts(accounts, "currency_rk")
    rates = get_effective_rates(rates)
    hot_keys = busy_accounts(postings)
    for side in sides:
        with_currency = with_account(
            postings, account_versions, key=f"{side}_account_rk", busy=hot_keys
        )
        amount_rub = to_kopecks(to_roubles(F.col(f"{side}_amount"), F.col("rate")))
        postings = with_rate(with_currency, rates).select(
            *postings.columns, amount_rub.alias(f"{side}_rub")
        )
    return postings


def compute_control_totals(
    copied_postings: DataFrame, originals: DataFrame
) -> DataFrame:
    """Total copied postings by day; ``changed_rows`` counts those with no identical original."""
    amounts = F.struct("credit_amount", "debet_amount")
    null_amounts = 2 * F.count("*") - F.count("credit_amount") - F.count("debet_amount")
    return (
        copied_postings.join(
            originals.select(*POSTINGS.key, amounts.alias("original")),
            POSTINGS.match_key,
            "left",
        )
        .groupBy("oper_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("credit_amount").alias("credit_total"),
            F.sum("debet_amount").alias("debet_total"),
            null_amounts.alias("null_amounts"),
            F.count_if(~amounts.eqNullSafe(F.col("original"))).alias("changed_rows"),
        )
    )


def find_unbalanced_postings(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    tolerance_rub: Decimal = Decimal("1"),
    relative_tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find postings with one amount missing, or whose legs differ by more than both tolerances."""
    credit = F.col("credit_rub")
    debit = F.col("debet_rub")
    abs_diff = F.abs(credit - debit)
    max_amount = F.greatest(F.abs(credit), F.abs(debit))
    problem = F.when(credit.isNull() != debit.isNull(), "one_sided").when(
        (abs_diff > F.lit(tolerance_rub))
        & (abs_diff > max_amount * F.lit(relative_tolerance)),
        "unequal",
    )
    postings_rub = with_rouble_values(postings, accounts, rates, "credit", "debet")
    return postings_rub.select(
        *POSTINGS.key, credit, debit, filter_non_empty(problem, "problem")
    )


def find_reversed_postings(
    postings: DataFrame, scratch: Scratch, within_days: int = 7
) -> DataFrame:
    """Find postings followed by a reversal (legs swapped) 1 to ``within_days`` days later.

    Ordering the legs by account puts a posting and its reversals in the same window partition.
    The table's key limits that partition to two rows per day, and no pairwise join is needed.
    Reversals are rare, so a prefilter shuffles only hashes to find the few partitions with rows
    in both directions.
    """
    credit = F.struct(
        F.col("credit_account_rk").alias("key"), F.col("credit_amount").alias("sum")
    )
    debit = F.struct(
        F.col("debet_account_rk").alias("key"), F.col("debet_amount").alias("sum")
    )
    is_forward = F.col("debet_account_rk") < F.col("credit_account_rk")
    lookahead_window = (
        Window.partitionBy("low_leg", "high_leg")
        .orderBy("day")
        .rangeBetween(1, within_days)
    )

    def aggregate_reversal_dates(agg_func: Callable[[Column], Column]) -> Column:
        forward, backward = (
            agg_func(F.when(cond, F.col("oper_date")))
            for cond in (is_forward, ~is_forward)
        )
        return F.when(is_forward, backward.over(lookahead_window)).otherwise(
            forward.over(lookahead_window)
        )

    pair_hash = F.xxhash64("low_leg", "high_leg")
    normalised_postings = (
        postings.where(F.col("credit_account_rk") != F.col("debet_account_rk"))
        .where((F.col("credit_amount") != 0) & (F.col("debet_amount") != 0))
        .withColumns(
            {
                "low_leg": F.least(credit, debit),
                "high_leg": F.greatest(credit, debit),
                "day": F.unix_date("oper_date"),
            }
        )
    )
    bidirectional_pairs = (
        normalised_postings.groupBy(pair_hash.alias("pair"))
        .agg((F.min(is_forward) < F.max(is_forward)).alias("both_ways"))
        .where("both_ways")
    )
    candidates = broadcast_if_small(scratch.store(bidirectional_pairs))
    return (
        normalised_postings.join(candidates, pair_hash == F.col("pair"), "left_semi")
        .select(
            *POSTINGS.columns,
            aggregate_reversal_dates(F.min).alias("reversed_on"),
            aggregate_reversal_dates(F.count).alias("mirrors"),
        )
        .where(F.col("mirrors") > 0)
    )


def find_debit_spikes(
    postings: DataFrame,
    lookback_days: int = 30,
    min_active_days: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find days when an account's debits exceed ``factor`` times its recent active-day mean."""
    lookback_window = (
        Window.partitionBy("account_rk").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    amount = F.col("day_amount")
    prior_days = F.col("prior_days")
    return (
        postings.groupBy(F.col("debet_account_rk").alias("account_rk"), "oper_date")
        .agg(F.sum("debet_amount").alias("day_amount"))
        .where(amount > 0)
        .withColumn("day", F.unix_date("oper_date"))
        .select(
            "account_rk",
            "oper_date",
            amount,
            F.count("*").over(lookback_window).alias("prior_days"),
            F.sum(amount)
            .over(lookback_window)
            .cast(AMOUNT_TOTAL)
            .alias("prior_amount"),
        )
        .where(prior_days >= min_active_days)
        .where(amount * prior_days > F.col("prior_amount") * factor)
    )


def draw_monetary_unit_sample(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    scratch: Scratch,
    sample_size: int = 500,
) -> DataFrame:
    """Draw a deterministic audit sample of postings with probability proportional to value.

    Absolute rouble debits are accumulated in key order and the total is split into ``sample_size``
    equal intervals. A posting gets one hit for each interval midpoint in its cumulative range.
    """

    def count_sample_points(running_total: Column, total: Column) -> Column:
        return F.call_function(
            "div", running_total * (2 * sample_size) + total, F.nullifzero(total * 2)
        )

    def count_hits(low: Column, high: Column, total: Column) -> Column:
        return count_sample_points(high, total) - count_sample_points(low, total)

    debit_values = with_rouble_values(postings, accounts, rates, "debet").select(
        *POSTINGS.key,
        F.abs(coalesce_zero("debet_rub")).cast(AMOUNT_TOTAL).alias("value_rub"),
    )
    value = F.col("value_rub")
    running_total = F.col("running_total")
    return select_by_running_total(
        debit_values,
        group_by=[],
        order_by=POSTINGS.key,
        weight="value_rub",
        wanted=lambda low, high, total: count_hits(low, high, total) > 0,
        scratch=scratch,
    ).select(
        *POSTINGS.key,
        value.cast(ROUBLES),
        running_total.cast(AMOUNT_TOTAL).alias("running_rub"),
        count_hits(running_total - value, running_total, F.col("group_total"))
        .cast("int")
        .alias("hits"),
    )
