"""Daily account turnover in roubles and related drill-down reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import ledger_number
from saldo.functions.dates import Period, is_in_dates, month_start
from saldo.functions.money import (
    truncate_for_rounding,
    to_roubles,
    coalesce_zero,
    to_kopecks,
    to_thousands,
    total_to_roubles,
)
from saldo.operators.versions import forward_fill_versions, in_force_on, valid_during
from saldo.plans.legs import (
    select_account_attributes,
    aggregate_postings_by_account_day,
    get_effective_accounts,
    busy_accounts,
    forward_fill_rates,
    explode_posting_legs,
    get_effective_rates,
    side_name,
    with_account,
    with_rate,
)
from saldo.schemas import (
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    EXACT_ROUBLES,
    POSTINGS,
    RATE_VERSIONS,
    RATES,
    ROUBLES,
    TURNOVER,
)
from saldo.sources.tables import TableSource


def compute_exact_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute unrounded rouble turnover per day and account as ``cre_exact`` and ``deb_exact``.

    Each leg is converted at that day's rate for its account's currency, or taken at face value if
    the account or rate is missing. Where versions overlap, it is counted once per combination. All
    legs of an account and day share the same rates, so they can be pre-aggregated before conversion.
    """
    daily_totals = aggregate_postings_by_account_day(postings, in_parts=True)
    daily_totals = with_account(
        daily_totals, select_account_attributes(accounts, "currency_rk")
    )
    amount_cols = {"cre_exact": "credit_amount", "deb_exact": "debet_amount"}
    return (
        with_rate(daily_totals, rates)
        .groupBy("oper_date", "account_rk")
        .agg(
            *[
                F.sum(total_to_roubles(input_col)).cast(EXACT_ROUBLES).alias(output_col)
                for output_col, input_col in amount_cols.items()
            ]
        )
    )


def with_mart_amounts(exact: DataFrame) -> DataFrame:
    """Add the mart's four rounded amounts to the output of :func:`compute_exact_turnover`."""
    return exact.withColumns(
        {
            "cre_amt_t_rub": to_thousands("cre_exact"),
            "cre_amt_rub": to_kopecks("cre_exact"),
            "deb_amt_t_rub": to_thousands("deb_exact"),
            "deb_amt_rub": to_kopecks("deb_exact"),
        }
    )


def compute_daily_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, *, by_day: bool = False
) -> DataFrame:
    """Compute turnover mart rows for all days in ``postings``. A side with no amounts is null.

    ``by_day`` rebalances on the mart's partition columns so the write needs no further shuffle.
    Rebalancing here shuffles two narrow amount columns instead of the mart's four wide ones.
    """
    turnover = compute_exact_turnover(postings, accounts, rates)
    if by_day:
        truncated_cols = {
            name: truncate_for_rounding(name) for name in ("cre_exact", "deb_exact")
        }
        turnover = turnover.withColumns(truncated_cols).hint(
            "rebalance", *TURNOVER.partition_by
        )
    return with_mart_amounts(turnover).select(TURNOVER.columns)


def compute_turnover_for_periods(
    source: TableSource, *periods: Period, by_day: bool = False
) -> DataFrame:
    """Run :func:`compute_daily_turnover` on only the postings and versions ``periods`` require."""
    date_range = Period(min(p.first for p in periods), max(p.last for p in periods))
    days = sorted({day for period in periods for day in period.days})
    postings = source.read(POSTINGS).where(date_range.contains("oper_date"))
    if len(days) <= (date_range.last - date_range.first).days:
        postings = postings.where(is_in_dates("oper_date", days))
    return compute_daily_turnover(
        postings,
        valid_during(source.read(ACCOUNTS), ACCOUNT_VERSIONS, date_range),
        valid_during(source.read(RATES), RATE_VERSIONS, date_range),
        by_day=by_day,
    )


def compute_turnover_at_last_known_rate(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute daily turnover with forward-filled accounts and rates, counting each leg once."""
    return compute_daily_turnover(
        postings,
        forward_fill_versions(accounts, ACCOUNT_VERSIONS),
        forward_fill_rates(rates),
    )


def convert_legs_to_roubles(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return unaggregated rouble turnover, with one row per leg, account version and rate."""
    account_versions = select_account_attributes(
        accounts, "currency_rk", account_from=F.col("data_actual_date")
    )
    legs = with_account(
        explode_posting_legs(postings), account_versions, busy=busy_accounts(postings)
    )
    return with_rate(legs, rates).select(
        "oper_date",
        side_name(),
        "account_rk",
        "other_account_rk",
        "account_from",
        "rate_from",
        "currency_rk",
        "amount",
        "rate",
        to_roubles(F.col("amount"), F.col("rate")).cast(ROUBLES).alias("amount_rub"),
    )


def get_top_accounts(
    turnover: DataFrame, accounts: DataFrame, day: date, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by turnover per ledger account, as classified on ``day``.

    Each task keeps only its local top N before the shuffle, and totals are aggregated separately,
    so a heavily skewed ledger account is never sorted in full in a single partition.
    """
    ledger_lookup = in_force_on(accounts, ACCOUNT_VERSIONS, day).select(
        "account_rk", ledger_number().alias("num_sc")
    )
    active_accounts = (
        turnover.groupBy("account_rk")
        .agg(
            F.sum(coalesce_zero("deb_amt_rub") + coalesce_zero("cre_amt_rub")).alias(
                "turnover_rub"
            )
        )
        .where(F.col("turnover_rub") > 0)
        .join(ledger_lookup, "account_rk")
    )
    ledger_totals = active_accounts.groupBy("num_sc").agg(
        F.sum("turnover_rub").alias("ledger_rub")
    )
    rank_window = Window.partitionBy("num_sc").orderBy(
        F.desc("turnover_rub"), "account_rk"
    )
    return (
        active_accounts.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .join(ledger_totals, "num_sc")
        .select(
            "num_sc",
            "position",
            "account_rk",
            F.col("turnover_rub").cast(ROUBLES),
            (F.col("turnover_rub").cast("double") / F.col("ledger_rub")).alias("share"),
        )
    )


def build_correspondence_matrix(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count postings and sum rouble debits by month and debit/credit ledger account pair."""
    account_versions = get_effective_accounts(
        accounts, "currency_rk", num_sc=ledger_number()
    )
    skewed_accounts = busy_accounts(postings)
    for join_key, prefix in (
        ("credit_account_rk", "credit_"),
        ("debet_account_rk", "debit_"),
    ):
        postings = with_account(
            postings,
            account_versions,
            key=join_key,
            prefix=prefix,
            busy=skewed_accounts,
        )
    return (
        with_rate(postings, get_effective_rates(rates), key="debit_currency_rk")
        .groupBy(
            month_start("oper_date").alias("month_start"),
            "debit_num_sc",
            "credit_num_sc",
        )
        .agg(
            F.count("*").alias("postings"),
            to_kopecks(F.sum(to_roubles(F.col("debet_amount"), F.col("rate")))).alias(
                "amount_rub"
            ),
        )
    )
