"""Form 101 for January 2018 or the first quarter, with its variants, drill-downs and checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import Period, month_starts_of_quarter
from saldo.jobs.load import simulate_load
from saldo.jobs.marts import fill_form101
from saldo.jobs.month_end import close_month
from saldo.plans import form101
from saldo.plans.turnover import compute_turnover_for_periods
from saldo.queries.trial import QUARTER_RUN_DATES, RUN_DATE, Sandbox
from saldo.schemas import DETAIL_TABLES, FORM101, FORM101_COPY, TURNOVER
from saldo.sources.warehouse import Warehouse


def build_warehouse_with_report(
    sandbox: Sandbox, run_dates: Sequence[date] = (RUN_DATE,), **options: bool
) -> Warehouse:
    """Build a sandbox warehouse and populate its turnover and report marts for the run dates."""
    warehouse = sandbox.warehouse(TURNOVER, FORM101)
    fill_form101(warehouse, run_dates, source=sandbox, **options)
    return warehouse


def form101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the January 2018 trial balance: opening, turnover and closing per ledger account."""
    return build_warehouse_with_report(Sandbox(spark, data_dir)).read(FORM101)


def form101_repeated_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with each opening balance counted once per active day.

    This variant is for comparison with filed reports.
    """
    return build_warehouse_with_report(
        Sandbox(spark, data_dir), repeat_opening=True
    ).read(FORM101)


def form101_open_ended_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, treating null end dates as open and deduplicating overlapping versions."""
    return build_warehouse_with_report(Sandbox(spark, data_dir), open_ended=True).read(
        FORM101
    )


def form101_rebuilt_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with missing opening balances rolled forward from earlier snapshots."""
    return build_warehouse_with_report(
        Sandbox(spark, data_dir), rebuild_openings=True
    ).read(FORM101)


def form101_by_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the report for each day of the month, to show when a line changed."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return form101.build_daily_trial_balance(
        sandbox, compute_turnover_for_periods(sandbox, month), run_date
    )


def form101_quarter_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports for January, February and March 2018 in one run."""
    return build_warehouse_with_report(
        Sandbox(spark, data_dir), QUARTER_RUN_DATES
    ).read(FORM101)


def form101_account_detail(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down each line of the monthly report by account."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return form101.build_account_detail(
        sandbox, compute_turnover_for_periods(sandbox, month), run_date
    )


def form101_excluded_turnover(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the turnover excluded from the monthly report, by account and reason."""
    sandbox = Sandbox(spark, data_dir)
    month = Period.month_of(run_date)
    return form101.find_excluded_turnover(
        sandbox, compute_turnover_for_periods(sandbox, month), run_date
    )


def form101_ledger_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up the monthly report by chart-of-accounts level, in thousands of roubles."""
    return form101.build_ledger_rollup(
        form101.build_trial_balance(Sandbox(spark, data_dir), [run_date])
    )


def form101_control_checks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the control checks that the quarter's reports would fail when filed."""
    run_dates = month_starts_of_quarter(run_date)
    reports = form101.build_trial_balance(Sandbox(spark, data_dir), run_dates)
    return form101.find_failed_controls(reports, run_dates)


def form101_restatement(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the monthly report amounts that would change if the pending extracts were loaded."""
    sandbox = Sandbox(spark, data_dir)
    updated_source = simulate_load(sandbox, sandbox.extracts, sandbox.scratch)
    return form101.compute_restatement(
        form101.build_trial_balance(sandbox, [run_date]),
        form101.build_trial_balance(updated_source, [run_date]),
    )


def extracts_to_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the January close on the pending extracts and return the report read back from CSV."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(*DETAIL_TABLES)
    warehouse.create([TURNOVER, FORM101, FORM101_COPY])
    close_month(
        warehouse, sandbox.extracts, RUN_DATE, sandbox.scratch.path("form101.csv")
    )
    return warehouse.read(FORM101_COPY)
