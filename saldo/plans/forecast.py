"""Daily debit forecasts per ledger account, used as a baseline for the upcoming report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import ledger_number
from saldo.functions.dates import Period
from saldo.functions.money import (
    coalesce_zero,
    sum_or_zero,
    to_kopecks,
    total_to_roubles,
)
from saldo.operators.versions import in_force_on
from saldo.plans.legs import get_effective_rates, with_rate
from saldo.schemas import ACCOUNT_VERSIONS
from saldo.sources.scratch import Scratch

# Number of days at month end when closing entries increase the posting volume.
MONTH_END_DAYS = 2
# Weight of the mean in a forecast level, so that rarely active ledger accounts do not get 0.
MEAN_WEIGHT = 0.05


def aggregate_ledger_debits(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, as_of_date: date
) -> DataFrame:
    """Aggregate debit ``postings`` and ``roubles`` per ledger account and day.

    Uses the account versions effective on ``as_of_date``.
    """
    ledgers = in_force_on(accounts, ACCOUNT_VERSIONS, as_of_date).select(
        F.col("account_rk").alias("debet_account_rk"),
        ledger_number().alias("num_sc"),
        "currency_rk",
    )
    debits = (
        postings.groupBy("debet_account_rk", "oper_date")
        .agg(
            F.count("*").alias("postings"), sum_or_zero("debet_amount").alias("amount")
        )
        .join(ledgers, "debet_account_rk")
    )
    return (
        with_rate(debits, get_effective_rates(rates))
        .groupBy("num_sc", "oper_date")
        .agg(
            F.sum("postings").alias("postings"),
            to_kopecks(F.sum(total_to_roubles("amount"))).alias("roubles"),
        )
    )


def _estimate_daily_postings(history: DataFrame) -> Column:
    """Estimate the bank-wide baseline posting count for ``oper_date``.

    The baseline is the median for the same weekday, which is robust to a week of holidays. On
    month-end days it is scaled by the median month-end uplift.
    """
    weekday = F.weekday("oper_date")
    is_month_end = F.datediff(F.last_day("oper_date"), "oper_date") < MONTH_END_DAYS
    daily_counts = history.groupBy("oper_date").agg(F.sum("postings").alias("postings"))
    medians = dict(daily_counts.groupBy(weekday).agg(F.median("postings")).collect())
    baseline = F.lit([medians.get(day, 0.0) for day in range(7)])[weekday]
    (uplift,) = (
        daily_counts.where(is_month_end)
        .agg(F.median(F.col("postings") / baseline))
        .first()
    )
    return baseline * F.when(is_month_end, uplift or 1.0).otherwise(1.0)


def _is_weekend() -> Column:
    return F.weekday("oper_date") >= 5


def _estimate_ledger_levels(history: DataFrame, baseline: Column) -> DataFrame:
    """Estimate each ledger account's roubles per ``baseline`` posting, for weekdays and weekends.

    Only days on which the bank has postings count, so a mistyped year adds one day rather than
    centuries. A ledger account's inactive days enter as a single zero weighted by their count.
    """
    history = history.withColumn("weekend", _is_weekend())
    day_counts = dict(
        history.groupBy("weekend").agg(F.count_distinct("oper_date")).collect()
    )
    total_days = F.when(F.col("weekend"), day_counts.get(True, 0)).otherwise(
        day_counts.get(False, 0)
    )
    group_cols = ["num_sc", "weekend"]
    active = history.select(
        *group_cols, (F.col("roubles") / baseline).alias("level"), F.lit(1).alias("n")
    )
    inactive_days = (total_days - F.count("*")).alias("n")
    inactive = history.groupBy(group_cols).agg(F.lit(0.0).alias("level"), inactive_days)
    median = F.percentile("level", 0.5, F.col("n"))
    mean = F.sum("level") / F.sum("n")
    level = (median + MEAN_WEIGHT * (mean - median)).alias("level")
    return active.unionByName(inactive).groupBy(group_cols).agg(level)


def forecast_turnover(debits: DataFrame, month: Period, scratch: Scratch) -> DataFrame:
    """Compare a month of :func:`aggregate_ledger_debits` with a forecast from all earlier days.

    Each ledger account is assumed to keep its share of the bank's postings. Its rouble turnover
    follows the same weekly seasonality, close to its median level for weekdays or weekends. A few
    very large payments dominate the mean, so a mean-based forecast would be too high almost daily.
    """
    debits = scratch.store(debits.where(F.col("oper_date") <= month.last))
    history = debits.where(F.col("oper_date") < month.first)
    baseline = _estimate_daily_postings(history)
    (total_postings,) = history.agg(F.sum("postings")).first()
    return (
        history.groupBy("num_sc")
        .agg((F.sum("postings") / F.lit(total_postings)).alias("share"))
        .withColumn("oper_date", F.explode(F.lit(month.days)))
        .withColumns({"usual": baseline, "weekend": _is_weekend()})
        .join(
            debits.where(month.contains("oper_date")), ["num_sc", "oper_date"], "left"
        )
        .join(_estimate_ledger_levels(history, baseline), ["num_sc", "weekend"], "left")
        .select(
            "num_sc",
            "oper_date",
            coalesce_zero("postings").alias("actual_postings"),
            coalesce_zero("roubles").alias("actual_rub"),
            (F.col("share") * F.col("usual")).alias("forecast_postings"),
            (F.greatest("level", F.lit(0.0)) * F.col("usual")).alias("forecast_rub"),
        )
    )
