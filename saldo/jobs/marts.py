"""Populate the data marts. A rerun overwrites only the requested days or months.

Every job reads the detail layer from ``source``, which defaults to the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from saldo.functions.dates import Period
from saldo.jobs import stale_days
from saldo.plans import balances, form101
from saldo.plans.turnover import compute_turnover_for_periods
from saldo.schemas import (
    ACCOUNTS,
    BALANCES,
    DAILY_BALANCES,
    FORM101,
    POSTINGS,
    TURNOVER,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import TableSource
from saldo.sources.warehouse import Warehouse


def _replace_turnover(
    warehouse: Warehouse, source: TableSource, periods: Sequence[Period]
) -> None:
    days = [day for period in periods for day in period.days]
    turnover_df = compute_turnover_for_periods(source, *periods, by_day=len(days) > 1)
    warehouse.replace_days(TURNOVER, turnover_df, days, regroup=False)
    stale_days.clear(warehouse, days)


def fill_turnover(
    warehouse: Warehouse,
    start_date: date,
    end_date: date | None = None,
    *,
    source: TableSource | None = None,
) -> None:
    """Populate the turnover mart for one day, or through ``end_date`` inclusive, in one pass."""
    _replace_turnover(
        warehouse, source or warehouse, [Period(start_date, end_date or start_date)]
    )


def refresh_turnover(
    warehouse: Warehouse, days: Sequence[date], *, source: TableSource | None = None
) -> None:
    """Recompute the turnover mart for individual days, such as those affected by corrections."""
    if days:
        _replace_turnover(
            warehouse, source or warehouse, [Period(day, day) for day in days]
        )


def fill_form101(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    *,
    source: TableSource | None = None,
    repeat_opening: bool = False,
    open_ended: bool = False,
    rebuild_openings: bool = False,
    keep_turnover: bool = False,
) -> None:
    """Populate the turnover mart for the months of ``run_dates``, then build Form 101 from it.

    ``repeat_opening`` counts an opening balance once per day with turnover, as some filed reports
    did. ``open_ended`` treats null end dates as "still valid" and resolves overlapping versions;
    this changes how turnover is valued, so the turnover mart is neither read nor written.
    ``rebuild_openings`` rolls an earlier snapshot forward where an opening balance is missing.
    ``keep_turnover`` uses the existing turnover mart without recomputing it.
    """
    source = source or warehouse
    months = form101.get_report_months(run_dates)
    turnover_df = None
    if open_ended:
        source = form101.with_resolved_versions(source)
    else:
        if not keep_turnover:
            _replace_turnover(warehouse, source, months)
        turnover_df = warehouse.read(TURNOVER)
    with Scratch(warehouse.spark) as scratch:
        if rebuild_openings:
            source = form101.with_rebuilt_openings(source, run_dates, scratch)
        report_df = form101.build_trial_balance(
            source, run_dates, turnover=turnover_df, repeat_opening=repeat_opening
        )
        warehouse.replace_days(FORM101, report_df, [month.first for month in months])


def fill_daily_balances(
    warehouse: Warehouse, run_date: date, *, source: TableSource | None = None
) -> None:
    """Populate the daily balance mart for the month of ``run_date``."""
    source = source or warehouse
    month = Period.month_of(run_date)
    movements_df = balances.compute_balance_movements(
        source.read(BALANCES), source.read(POSTINGS), source.read(ACCOUNTS), month
    )
    warehouse.replace_days(
        DAILY_BALANCES, balances.compute_daily_balances(movements_df, month), month.days
    )
