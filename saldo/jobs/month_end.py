"""The month-end pipeline, from source extracts to the exported report."""

from __future__ import annotations

from datetime import date

from saldo.functions.dates import Period
from saldo.jobs.audit import logged
from saldo.jobs.corrections import refresh_stale_days
from saldo.jobs.exchange import export_report, import_csv
from saldo.jobs.load import load_extracts
from saldo.jobs.marts import fill_form101, fill_turnover
from saldo.schemas import FORM101, FORM101_COPY, TURNOVER
from saldo.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse, extracts_path: str, run_date: date, report_path: str
) -> list[date]:
    """Load the extracts, populate both marts, export Form 101 and re-import the file.

    The copy table is truncated before the import, so it matches the exported file exactly even
    after reruns. Rejected extracts are logged and do not stop the pipeline.

    Also recomputes turnover for corrected days in other months, and returns those days. Reports
    already filed for those months are left unchanged.
    """
    month = Period.month_of(run_date)
    load_extracts(warehouse, extracts_path)
    with logged(warehouse, "fill_turnover", TURNOVER):
        fill_turnover(warehouse, month.first, month.last)
    refreshed_days = refresh_stale_days(warehouse)
    with logged(warehouse, "fill_form101", FORM101):
        fill_form101(warehouse, [run_date], keep_turnover=True)
    export_report(warehouse, report_path)
    warehouse.truncate([FORM101_COPY])
    import_csv(warehouse, report_path, FORM101_COPY)
    return refreshed_days
