"""Find the turnover mart days invalidated by account or rate corrections.

A correction retracts one version and adds another. The two cancel out on days where their values
match, so changing an end date affects only the days between the old and new end dates, and changing
an account number affects none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.keyed import union_all
from saldo.operators.versions import join_by_day
from saldo.plans.legs import select_account_attributes, with_account
from saldo.schemas import ACCOUNTS, RATE_VERSIONS, RATES, Table


def _build_signed_changes(
    stored: DataFrame, corrections: DataFrame, table: Table
) -> DataFrame:
    """Union the corrections (``sign`` 1) with the stored versions they replace (``sign`` -1)."""
    replaced = stored.join(corrections, table.match_key, "left_semi")
    return union_all(
        df.select(*table.columns, F.lit(sign).alias("sign"))
        for df, sign in ((corrections, 1), (replaced, -1))
    )


def _find_changed_days(daily_changes: DataFrame, *tracked_cols: str) -> DataFrame:
    net_changes = daily_changes.groupBy("oper_date", *tracked_cols).agg(
        F.sum("sign").alias("net")
    )
    return net_changes.where(F.col("net") != 0).select("oper_date").distinct()


def after_accounts(
    turnover: DataFrame, stored: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the days on which an account with turnover has a currency added, removed or changed."""
    changes = select_account_attributes(
        _build_signed_changes(stored, corrections, ACCOUNTS), "currency_rk", "sign"
    )
    daily_changes = with_account(turnover, changes, how="inner")
    return _find_changed_days(daily_changes, "account_rk", "currency_rk")


def after_rates(
    turnover: DataFrame, stored: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the days with turnover on which an exchange rate is added, removed or changed."""
    days = turnover.select("oper_date").distinct()
    changes = _build_signed_changes(stored, corrections, RATES)
    tracked_cols = ("currency_rk", "reduced_cource")
    projection = {name: F.col(name) for name in (*tracked_cols, "sign")}
    daily_changes = join_by_day(
        days, changes, RATE_VERSIONS, day="oper_date", take=projection, how="inner"
    )
    return _find_changed_days(daily_changes, *tracked_cols)
