"""Track the days for which the turnover mart is stale relative to the detail layer.

Writing a correction discards the previous values, so every load marks the affected days as stale
before it writes. Days are cleared only after they are recomputed, so if a job is interrupted in
between, the next one still finds them. Months with no turnover in the mart cannot be stale, and
tracking is skipped if the warehouse lacks the turnover or stale days table.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.dates import Period, is_in_dates, month_start
from saldo.plans import staleness
from saldo.plans.extracts import ValidatedExtracts
from saldo.schemas import ACCOUNTS, POSTINGS, RATES, STALE_DAYS, TURNOVER
from saldo.sources.journal import Journal
from saldo.sources.tables import create_literal_dataframe
from saldo.sources.warehouse import Warehouse

_STALENESS_RULES = {
    ACCOUNTS.name: staleness.after_accounts,
    RATES.name: staleness.after_rates,
}


def add(warehouse: Warehouse, df: DataFrame) -> None:
    """Mark each distinct ``oper_date`` in ``df`` as stale."""
    Journal(warehouse, STALE_DAYS).add(df.select("oper_date").distinct())


def _mart_months(warehouse: Warehouse) -> set[date]:
    """Return the months in the turnover mart, or an empty set if stale days are not tracked."""
    months = {
        date.fromisoformat(day).replace(day=1) for day in warehouse.partitions(TURNOVER)
    }
    return months if months and warehouse.exists(STALE_DAYS) else set()


def _filter_postings_by_month(
    postings_df: DataFrame, months: Collection[date]
) -> DataFrame:
    posting_dates_df = postings_df.select(
        "oper_date", month_start("oper_date").alias("month")
    )
    return posting_dates_df.where(is_in_dates("month", months))


def mark_stale(
    warehouse: Warehouse, validated: ValidatedExtracts, full_refresh: bool = False
) -> None:
    """Mark the days invalidated by an upsert or full refresh from these extracts as stale."""
    table = validated.table
    months = _mart_months(warehouse)
    if not months:
        return
    if full_refresh and table.name in (POSTINGS.name, *_STALENESS_RULES):
        all_days = (
            {"oper_date": day}
            for month in months
            for day in Period.month_of(month).days
        )
        stale_df = create_literal_dataframe(
            warehouse.spark, all_days, STALE_DAYS.schema
        )
    elif table.name == POSTINGS.name:
        stale_df = _filter_postings_by_month(validated.rows, months)
    elif table.name in _STALENESS_RULES and not validated.rows.isEmpty():
        find_stale_days = _STALENESS_RULES[table.name]
        stale_df = find_stale_days(
            warehouse.read(TURNOVER), warehouse.read(table), validated.latest_rows()
        )
    else:
        return
    add(warehouse, stale_df)


def mark_stale_for_withdrawal(
    warehouse: Warehouse, table: Table, withdrawn_df: DataFrame, restored_df: DataFrame
) -> None:
    """Mark the days a rollback affects as stale: the same days that loading the rows would."""
    months = _mart_months(warehouse)
    if months and table.name == POSTINGS.name:
        add(warehouse, _filter_postings_by_month(withdrawn_df, months))
    elif months and table.name in _STALENESS_RULES:
        add(
            warehouse,
            _STALENESS_RULES[table.name](
                warehouse.read(TURNOVER), restored_df, withdrawn_df
            ),
        )


def get_stale_days(warehouse: Warehouse) -> list[date]:
    """Return the days pending a refresh, in ascending order."""
    if not warehouse.partitions(STALE_DAYS) or not warehouse.exists(STALE_DAYS):
        return []
    stale_df = warehouse.read(STALE_DAYS).select("oper_date").distinct()
    return sorted(day for (day,) in stale_df.collect())


def clear(warehouse: Warehouse, days: Collection[date]) -> None:
    """Remove recomputed days from the stale days table. Unsafe while a load is appending to it."""
    if not set(get_stale_days(warehouse)).isdisjoint(days):
        remaining_df = warehouse.read(STALE_DAYS).where(~is_in_dates("oper_date", days))
        warehouse.replace(STALE_DAYS, remaining_df)
