"""Load corrections and refresh the affected days of the turnover mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from saldo.jobs import stale_days
from saldo.jobs.audit import logged
from saldo.jobs.load import load_extracts
from saldo.jobs.marts import refresh_turnover
from saldo.plans.extracts import ValidatedExtracts
from saldo.schemas import DETAIL_TABLES, POSTINGS, TURNOVER, Table
from saldo.sources.tables import OverlaySource, TableSource
from saldo.sources.warehouse import Warehouse


def refresh_stale_days(
    warehouse: Warehouse, *, source: TableSource | None = None
) -> list[date]:
    """Recompute turnover for the days marked stale by any load, and return those days."""
    days = stale_days.get_stale_days(warehouse)
    if days:
        with logged(warehouse, "refresh_turnover", TURNOVER):
            refresh_turnover(warehouse, days, source=source)
    return days


def load_and_refresh(
    warehouse: Warehouse,
    extracts_path: str,
    tables: Sequence[Table] = DETAIL_TABLES,
    *,
    source: TableSource | None = None,
) -> list[date]:
    """Load the extracts for ``tables``, then run :func:`refresh_stale_days`.

    Days with new postings are computed even if the mart has no data for their month yet. Detail
    tables not in ``tables`` are read from ``source``, which defaults to the warehouse.
    """

    def mark_posting_days_stale(validated: ValidatedExtracts) -> None:
        if validated.table.name == POSTINGS.name:
            stale_days.add(warehouse, validated.rows)

    load_extracts(
        warehouse, extracts_path, tables, before_write=mark_posting_days_stale
    )
    corrected_source = OverlaySource(
        source or warehouse, {table: warehouse.read(table) for table in tables}
    )
    return refresh_stale_days(warehouse, source=corrected_source)
