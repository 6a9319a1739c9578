"""Balances rolled forward from snapshots using postings, and snapshot-based reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import (
    ASSET,
    LIABILITY,
    balance_change,
    ledger_number,
    side_code,
)
from saldo.functions.dates import Period
from saldo.functions.money import (
    is_rouble,
    coalesce_zero,
    sum_or_zero,
    to_kopecks,
    total_to_roubles,
    multiply_total_by_rate,
)
from saldo.operators.keyed import union_all
from saldo.operators.ordered import with_running_total
from saldo.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from saldo.operators.versions import in_force_on, valid_during, valid_on
from saldo.plans.legs import (
    aggregate_postings_by_account_day,
    get_effective_accounts,
    busy_accounts,
    aggregate_legs_by_account_day,
    forward_fill_rates,
    net_debit,
    explode_posting_legs,
    get_effective_rates,
    side_name,
    with_account,
    with_rate,
)
from saldo.schemas import ACCOUNT_VERSIONS, AMOUNT_TOTAL, EXACT_ROUBLES, RATE_VERSIONS
from saldo.sources.scratch import Scratch


def _filter_known_balances(balances: DataFrame) -> DataFrame:
    return balances.where(F.col("balance_out").isNotNull()).drop("currency_rk")


def _get_latest_snapshots(balances: DataFrame, as_of_date: date) -> DataFrame:
    """Return each account's latest non-null balance as of a date, with its ``balance_date``."""
    return (
        _filter_known_balances(balances)
        .where(F.col("on_date") <= as_of_date)
        .groupBy("account_rk")
        .agg(
            F.max("on_date").alias("balance_date"),
            F.max_by("balance_out", "on_date").alias("balance_out"),
        )
    )


def _get_opening_balances(balances: DataFrame, period: Period) -> DataFrame:
    snapshots = _filter_known_balances(balances).where(F.col("on_date") == period.eve)
    return snapshots.select("account_rk", F.col("balance_out").alias("opening"))


def _get_account_attributes(accounts: DataFrame, as_of_date: date) -> DataFrame:
    return in_force_on(accounts, ACCOUNT_VERSIONS, as_of_date).select(
        "account_rk",
        "currency_rk",
        "currency_code",
        ledger_number().alias("num_sc"),
        side_code().alias("a_p"),
    )


def compute_balance_movements(
    balances: DataFrame, postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's balance movements for a period, in the account's currency.

    Returns one row per day with posting legs, plus an opening snapshot row dated the first day.
    Only that row has a non-null ``opening``. The running sum of ``change`` is the closing balance.
    An account is included only if it has a snapshot on the day before the period and a version
    effective on the first day. That version supplies its attributes for the whole period.
    """
    openings = _get_opening_balances(balances, period).withColumn(
        "oper_date", F.lit(period.first)
    )
    eligible_accounts = _get_account_attributes(accounts, period.first).join(
        openings, "account_rk", "left_semi"
    )
    daily_totals = aggregate_postings_by_account_day(
        postings.where(period.contains("oper_date"))
    )
    return (
        union_all([openings, daily_totals])
        .join(eligible_accounts, "account_rk")
        .withColumn("change", F.coalesce("opening", balance_change(net_debit())))
    )


def _build_balance_intervals(
    movements: DataFrame, key_cols: Sequence[str], period: Period
) -> DataFrame:
    """Build ``first_date`` to ``last_date`` intervals of constant ``balance`` for each key.

    Inactive days produce no rows, so cost scales with the postings rather than the period length.
    """
    date_window = Window.partitionBy(*key_cols).orderBy("first_date")
    interval_end = F.date_sub(F.lead("first_date").over(date_window), 1)
    return (
        movements.groupBy(*key_cols, F.col("oper_date").alias("first_date"))
        .agg(
            F.count("opening").alias("openings"),
            *[
                F.sum(name).alias(name)
                for name in ("debet_amount", "credit_amount", "change")
            ],
        )
        .withColumns(
            {
                "balance": F.sum("change").over(date_window).cast(AMOUNT_TOTAL),
                "last_date": F.coalesce(interval_end, F.lit(period.last)),
            }
        )
    )


def _day_count() -> Column:
    return F.datediff("last_date", "first_date") + 1


def compute_daily_balances(movements: DataFrame, period: Period) -> DataFrame:
    """Compute each account's debits, credits and closing balance for every day of the period."""

    def get_daily_amount(col_name: str) -> Column:
        first_day_amount = F.when(
            F.col("on_date") == F.col("first_date"), F.col(col_name)
        )
        return coalesce_zero(first_day_amount).cast(AMOUNT_TOTAL).alias(col_name)

    return (
        _build_balance_intervals(movements, ["account_rk"], period)
        .withColumn("idle_days", F.explode(F.sequence(F.lit(0), _day_count() - 1)))
        .withColumn("on_date", F.date_add("first_date", "idle_days"))
        .select(
            "account_rk",
            "on_date",
            get_daily_amount("debet_amount"),
            get_daily_amount("credit_amount"),
            F.col("balance").alias("balance_out"),
        )
    )


def compute_average_balances(movements: DataFrame, period: Period) -> DataFrame:
    """Compute the mean, min and max daily total balance per ledger account, side and currency."""
    group_cols = ["num_sc", "a_p", "currency_rk"]
    day_weighted_sum = F.sum(F.col("balance") * _day_count()).cast(AMOUNT_TOTAL)
    return (
        _build_balance_intervals(movements, group_cols, period)
        .groupBy(*group_cols)
        .agg(
            F.sum("openings").alias("accounts"),
            (day_weighted_sum / len(period.days))
            .cast(AMOUNT_TOTAL)
            .alias("avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
    )


def find_negative_balance_periods(movements: DataFrame, period: Period) -> DataFrame:
    """Find runs of consecutive days with a negative closing balance, and each run's minimum."""
    date_window = Window.partitionBy("account_rk").orderBy("first_date")
    return (
        _build_balance_intervals(movements, ["account_rk"], period)
        .withColumn("spell", F.count_if(F.col("balance") >= 0).over(date_window))
        .where(F.col("balance") < 0)
        .groupBy("account_rk", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min(F.struct("balance", "first_date")).alias("lowest"),
        )
        .select(
            "account_rk",
            "first_date",
            "last_date",
            _day_count().alias("day_count"),
            F.col("lowest.balance").alias("lowest_balance"),
            F.col("lowest.first_date").alias("lowest_date"),
        )
    )


def compute_fx_revaluation(
    movements: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute each foreign-currency account's rouble gain or loss from rate changes alone."""
    rates = valid_during(forward_fill_rates(rates), RATE_VERSIONS, period)
    closing_rates = valid_on(rates, RATE_VERSIONS, period.last).select(
        "currency_rk", F.col("reduced_cource").alias("closing_rate")
    )
    change_rub = multiply_total_by_rate(F.col("change"), F.col("rate"))
    is_opening = F.col("opening").isNotNull()
    closing_rub = multiply_total_by_rate(F.col("closing"), F.col("closing_rate")).cast(
        EXACT_ROUBLES
    )
    revaluation_rub = closing_rub - F.col("opening_rub") - F.col("movement_rub")
    return (
        with_rate(movements.where(~is_rouble("currency_code")), rates)
        .groupBy("account_rk", "currency_rk")
        .agg(
            F.sum(F.when(is_opening, change_rub))
            .cast(EXACT_ROUBLES)
            .alias("opening_rub"),
            sum_or_zero(F.when(~is_opening, change_rub))
            .cast(EXACT_ROUBLES)
            .alias("movement_rub"),
            F.sum("change").alias("closing"),
        )
        .where(F.col("opening_rub").isNotNull())
        .join(broadcast_if_small(closing_rates), "currency_rk")
        .select(
            "account_rk",
            "currency_rk",
            to_kopecks("opening_rub").alias("opening_rub"),
            to_kopecks("movement_rub").alias("movement_rub"),
            to_kopecks(closing_rub).alias("closing_rub"),
            to_kopecks(revaluation_rub).alias("revaluation_rub"),
        )
    )


def statements(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    period: Period,
    scratch: Scratch,
) -> DataFrame:
    """Return every posting leg in the period with the account's running balance after it.

    The balance is null if the account lacks an opening snapshot or a version defining its side.
    Postings have no timestamp, so each day is ordered credits first, then by counterparty account.
    High-volume accounts, such as settlement accounts, are split across tasks to avoid skew.
    """
    postings = postings.where(period.contains("oper_date"))
    account_openings = _get_account_attributes(accounts, period.first).join(
        _get_opening_balances(balances, period), "account_rk"
    )
    is_debit = F.col("is_debit")
    amount = coalesce_zero("amount")
    change = balance_change(F.when(is_debit, amount).otherwise(-amount))
    order_cols = ["oper_date", "is_debit", "other_account_rk"]
    legs = (
        busy_accounts(postings)
        .join(
            explode_posting_legs(postings),
            account_openings,
            "account_rk",
            *order_cols,
            how="left",
        )
        .select(
            "account_rk",
            *order_cols,
            "amount",
            "opening",
            coalesce_zero(change).alias("change"),
        )
    )
    return with_running_total(
        legs, ["account_rk"], order_cols, "change", scratch
    ).select(
        "account_rk",
        "oper_date",
        side_name(),
        "other_account_rk",
        "amount",
        (F.col("opening") + F.col("running_total"))
        .cast(AMOUNT_TOTAL)
        .alias("balance_after"),
    )


def find_missing_opening_balances(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    run_date: date,
    scratch: Scratch,
) -> DataFrame:
    """Find accounts effective on ``run_date`` with no known balance at the previous month end.

    Accounts are included whether or not they map to a Form 101 line. ``rebuilt_opening`` is the
    last known balance rolled forward through the subsequent ``legs``, or null if there is no such
    balance. Postings dated before the oldest of those balances are not read.
    """
    prev_month_end = Period.month_of(run_date).eve
    missing_openings = scratch.store(
        _get_account_attributes(accounts, run_date)
        .join(_get_latest_snapshots(balances, prev_month_end), "account_rk", "left")
        .where(~F.col("balance_date").eqNullSafe(prev_month_end))
    )
    min_date, rebuild_count = missing_openings.agg(
        F.min("balance_date"), F.count("balance_date")
    ).first()
    rebuild_period = Period(
        min_date + timedelta(days=1) if min_date else prev_month_end, prev_month_end
    )
    legs = explode_posting_legs(postings.where(rebuild_period.contains("oper_date")))
    if rebuild_count <= MAX_BROADCAST_ROWS:
        rebuild_keys = missing_openings.dropna(subset="balance_date").select(
            "account_rk"
        )
        legs = legs.join(F.broadcast(rebuild_keys), "account_rk", "left_semi")
    is_after_snapshot = F.col("oper_date") > F.col("balance_date")
    net_change = balance_change(sum_or_zero(F.when(is_after_snapshot, net_debit())))
    return (
        missing_openings.join(aggregate_legs_by_account_day(legs), "account_rk", "left")
        .groupBy("account_rk", "a_p", "balance_date", "balance_out")
        .agg(
            sum_or_zero(F.when(is_after_snapshot, F.col("legs"))).alias("legs"),
            (F.col("balance_out") + net_change)
            .cast(AMOUNT_TOTAL)
            .alias("rebuilt_opening"),
        )
    )


def find_unreconciled_snapshots(
    balances: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find snapshots that differ from the previous snapshot plus the postings in between.

    Snapshots and daily totals are unioned into one timeline per account. Subtracting running
    totals then gives the movement between two snapshots without a range join.
    """
    daily_movements = aggregate_postings_by_account_day(postings).select(
        "account_rk",
        F.col("oper_date").alias("on_date"),
        net_debit().alias("net_debit"),
    )
    # The default RANGE frame includes ties, so a snapshot's running total covers same-day postings.
    date_window = Window.partitionBy("account_rk").orderBy("on_date")
    snapshot_pairs = (
        union_all([_filter_known_balances(balances), daily_movements])
        .withColumn(
            "to_date",
            coalesce_zero(F.sum("net_debit").over(date_window)).cast(AMOUNT_TOTAL),
        )
        .where(F.col("balance_out").isNotNull())
        .withColumns(
            {
                "previous_date": F.lag("on_date").over(date_window),
                "previous_balance": F.lag("balance_out").over(date_window),
                "between": F.col("to_date") - F.lag("to_date").over(date_window),
            }
        )
        .where(F.col("previous_date").isNotNull())
    )
    expected_balance = F.col("previous_balance") + balance_change(F.col("between"))
    return (
        with_account(
            snapshot_pairs,
            get_effective_accounts(accounts, a_p=side_code()),
            day="on_date",
        )
        .select(
            "account_rk",
            "on_date",
            "previous_date",
            "balance_out",
            expected_balance.cast(AMOUNT_TOTAL).alias("expected_balance"),
            (F.col("balance_out") - expected_balance)
            .cast(AMOUNT_TOTAL)
            .alias("difference"),
        )
        .where(~F.col("difference").eqNullSafe(0))
    )


def compute_currency_position(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute assets, liabilities and the net position per currency at each month end."""

    def sum_side_balances(side: int) -> Column:
        return sum_or_zero(F.when(F.col("a_p") == side, F.col("balance_out")))

    month_end_balances = with_account(
        _filter_known_balances(balances).where(
            F.col("on_date") == F.last_day("on_date")
        ),
        get_effective_accounts(accounts, "currency_rk", a_p=side_code()),
        day="on_date",
        how="inner",
    )
    positions = (
        month_end_balances.groupBy("on_date", "currency_rk")
        .agg(
            F.count("*").alias("accounts"),
            sum_side_balances(ASSET).alias("assets"),
            sum_side_balances(LIABILITY).alias("liabilities"),
        )
        .withColumn(
            "net_position", (F.col("assets") - F.col("liabilities")).cast(AMOUNT_TOTAL)
        )
    )
    return with_rate(positions, get_effective_rates(rates), day="on_date").select(
        *positions.columns,
        to_kopecks(total_to_roubles("net_position")).alias("net_rub"),
        F.col("rate").isNotNull().alias("rate_found"),
    )


def find_dormant_accounts(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    as_of_date: date,
    inactive_days: int = 90,
) -> DataFrame:
    """Find accounts open on ``as_of_date`` with no postings in the trailing ``inactive_days``."""
    last_postings = (
        explode_posting_legs(postings.where(F.col("oper_date") <= as_of_date))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    last_posting = F.col("last_posting_date")
    return (
        in_force_on(accounts, ACCOUNT_VERSIONS, as_of_date)
        .select("account_rk", "account_number")
        .join(last_postings, "account_rk", "left")
        .where(
            last_posting.isNull()
            | (last_posting <= as_of_date - timedelta(days=inactive_days))
        )
        .join(_get_latest_snapshots(balances, as_of_date), "account_rk", "left")
    )
