"""Tests for the turnover mart and Form 101 against hand-calculated results for five accounts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from saldo.functions.dates import Period
from saldo.jobs.marts import (
    fill_daily_balances,
    fill_form101,
    fill_turnover,
    refresh_turnover,
)
from saldo.plans.form101 import (
    build_daily_trial_balance,
    build_trial_balance,
    with_rebuilt_openings,
    with_resolved_versions,
)
from saldo.plans.turnover import compute_turnover_for_periods
from saldo.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    DAILY_BALANCES,
    FORM101,
    FORM101_AMOUNTS,
    POSTINGS,
    RATES,
    TURNOVER,
)
from saldo.sources.tables import OverlaySource
from tests.support import (
    assert_rows,
    read_data_files,
    make_dataframe,
    collect_sorted_rows,
)

NEW_YEAR = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
YEAR = ("2018-01-01", "2018-12-31")

JANUARY_TURNOVER = [
    ("2018-01-09", 1, None, None, "0.2", 150),
    ("2018-01-09", 2, None, None, "0.1", 115),
    ("2018-01-09", 3, "0.3", 265, None, None),
    ("2018-01-10", 1, None, None, "0.1", 60),
    ("2018-01-10", 2, "0.1", 60, None, None),
    ("2018-01-10", 4, None, None, 0, 5),
    ("2018-01-10", 99, 0, 5, None, None),
    ("2018-01-31", 1, 0, 30, None, None),
    ("2018-01-31", 3, None, None, 0, 30),
]
LINE_WITHOUT_TURNOVER = ("30111", 2, 70, 0, 70, 0, 0, 0, 0, 0, 0, 70, 0, 70)
LINE_WITHOUT_RATE = ("30114", 1, 0, None, None, 0, 5, 5, 0, 0, 0, 0, None, None)


@pytest.fixture(scope="module")
def bank(spark):
    accounts = [
        (1, "30110", "A", 34, 1000),
        (2, "30110", "A", 35, 10),
        (3, "30220", "P", 34, 500),
        (4, "30114", "A", 44, 20),
        (5, "30111", "P", 34, 70),
    ]
    currency_codes = {34: "643", 35: "840", 44: "978"}
    rows_by_table = {
        ACCOUNTS: [
            (
                *YEAR,
                key,
                ledger.ljust(20, "0"),
                side,
                currency,
                currency_codes[currency],
            )
            for key, ledger, side, currency, _ in accounts
        ],
        BALANCES: [
            ("2017-12-31", key, currency, balance)
            for key, _, _, currency, balance in accounts
        ],
        CURRENCIES: [(key, *YEAR, code, "") for key, code in currency_codes.items()],
        RATES: [
            ("2018-01-01", "2018-01-09", 35, "57.5", "840"),
            ("2018-01-10", "2018-01-31", 35, 60, "840"),
            ("2018-01-01", None, 44, 70, "978"),
        ],
        POSTINGS: [
            ("2018-01-09", 3, 1, 150, 150),
            ("2018-01-09", 3, 2, 115, 2),
            ("2018-01-10", 2, 1, 1, 60),
            ("2018-01-10", 99, 4, 5, 5),
            ("2018-01-31", 1, 3, 30, 30),
            ("2018-02-01", 1, 3, 999, 999),
        ],
    }
    chart = make_dataframe(
        spark,
        "chapter string, ledger_account bigint, start_date date, end_date date",
        [("А", ledger, *YEAR) for ledger in (30110, 30111, 30114, 30220)],
    )
    return OverlaySource(
        None,
        {CHART_OF_ACCOUNTS: chart}
        | {t: make_dataframe(spark, t, r) for t, r in rows_by_table.items()},
    )


def select_report_amounts(report):
    return report.select("num_sc", "a_p", *FORM101_AMOUNTS)


def test_fill_form101_writes_report_and_turnover(warehouse, bank):
    fill_form101(warehouse, [NEW_YEAR], source=bank)
    assert_rows(warehouse.read(TURNOVER), JANUARY_TURNOVER)
    assert_rows(
        select_report_amounts(warehouse.read(FORM101)),
        [
            ("30110", 1, 1000, 575, 1575, 210, 115, 325, 30, 60, 90, 1180, 630, 1810),
            ("30220", 2, 500, 0, 500, 30, 0, 30, 265, 0, 265, 735, 0, 735),
            LINE_WITHOUT_TURNOVER,
            LINE_WITHOUT_RATE,
        ],
    )


def test_repeat_opening_counts_balance_once_per_active_day(bank):
    assert_rows(
        select_report_amounts(
            build_trial_balance(bank, [NEW_YEAR], repeat_opening=True)
        ),
        [
            ("30110", 1, 3000, 1150, 4150, 210, 115, 325, 30, 60, 90, 3180, 1205, 4385),
            ("30220", 2, 1000, 0, 1000, 30, 0, 30, 265, 0, 265, 1235, 0, 1235),
            LINE_WITHOUT_TURNOVER,
            LINE_WITHOUT_RATE,
        ],
    )


def test_open_ended_rate_applies_after_resolving_versions(bank):
    report = build_trial_balance(with_resolved_versions(bank), [NEW_YEAR])
    assert_rows(
        select_report_amounts(report.where("num_sc = '30114'")),
        [("30114", 1, 0, 1400, 1400, 0, 350, 350, 0, 0, 0, 0, 1750, 1750)],
    )


def test_run_date_within_month_changes_opening_rate_but_not_period(bank):
    report_line = build_trial_balance(bank, [date(2018, 1, 10)]).where(
        "num_sc = '30110'"
    )
    assert_rows(
        report_line.select("date_from", "date_to", "bal_in_curr", "turn_cre_total"),
        [("2018-01-01", "2018-01-31", 600, 90)],
    )
    with pytest.raises(ValueError, match="one per month"):
        build_trial_balance(bank, [NEW_YEAR, date(2018, 1, 10)])


def test_daily_opening_balance_equals_previous_closing_balance(bank):
    turnover = compute_turnover_for_periods(bank, Period.month_of(NEW_YEAR))
    daily_report = (
        build_daily_trial_balance(bank, turnover, NEW_YEAR)
        .where("num_sc = '30110'")
        .sort("date_from")
    )
    balances = daily_report.select("bal_in_total", "bal_out_total").collect()
    closing_balances = [1575] * 8 + [1840] * 22 + [1810]
    assert balances == list(
        zip([1575, *closing_balances], closing_balances, strict=False)
    )


def test_missing_opening_balance_is_rolled_forward_from_previous_snapshot(
    bank, scratch
):
    report = build_trial_balance(
        with_rebuilt_openings(bank, [FEBRUARY], scratch), [FEBRUARY]
    )
    assert_rows(
        report.select("num_sc", "bal_in_rub"),
        [("30110", 1180), ("30111", 70), ("30114", 0), ("30220", 735)],
    )


def test_amounts_in_thousands_avoid_double_rounding(spark, bank):
    postings = make_dataframe(spark, POSTINGS, [("2018-01-09", 1, 3, "149.996", -150)])
    assert_rows(
        compute_turnover_for_periods(
            OverlaySource(bank, {POSTINGS: postings}), Period.month_of(NEW_YEAR)
        ),
        [
            ("2018-01-09", 1, "0.1", 150, None, None),
            ("2018-01-09", 3, None, None, "-0.2", -150),
        ],
    )


def test_foreign_currency_total_may_exceed_balance_column_precision(spark, bank):
    keys = range(10, 22)
    rows_by_table = {
        ACCOUNTS: [(*YEAR, key, "30110", "A", 35, "840") for key in keys],
        BALANCES: [("2017-12-31", key, 35, "100000000000000.0001") for key in keys],
        RATES: [(*YEAR, 35, "0.00001001", "840")],
    }
    source = OverlaySource(
        bank,
        {
            table: make_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    opening_balance = build_trial_balance(source, [NEW_YEAR]).select("bal_in_total")
    assert_rows(opening_balance, [("12012000000.00000001",)])


def test_daily_turnover_loads_are_idempotent_and_match_monthly_load(warehouse, bank):
    for day in (9, 10, 9, 31):
        fill_turnover(warehouse, date(2018, 1, day), source=bank)
    assert_rows(warehouse.read(TURNOVER), JANUARY_TURNOVER)


def test_refresh_clears_stale_partitions_and_skips_unrequested_dates(warehouse, bank):
    fill_turnover(warehouse, NEW_YEAR, date(2018, 1, 31), source=bank)
    untouched_partition = f"{warehouse.location(TURNOVER)}/oper_date=2018-01-10"
    original_files = read_data_files(untouched_partition)
    corrected = OverlaySource(
        bank, {POSTINGS: bank.read(POSTINGS).where(F.day("oper_date") != 9)}
    )
    refresh_turnover(warehouse, [date(2018, 1, 9), date(2018, 1, 31)], source=corrected)
    assert_rows(warehouse.read(TURNOVER), JANUARY_TURNOVER[3:])
    assert original_files and read_data_files(untouched_partition) == original_files


def test_month_rerun_preserves_other_months(warehouse, bank):
    fill_form101(warehouse, [NEW_YEAR, FEBRUARY], source=bank)
    original_rows = collect_sorted_rows(warehouse.read(FORM101))
    fill_form101(warehouse, [FEBRUARY], source=bank)
    assert len(original_rows) == 8
    assert collect_sorted_rows(warehouse.read(FORM101)) == original_rows


def test_daily_balances_carry_forward_on_days_without_postings(warehouse, bank):
    for _ in range(2):
        fill_daily_balances(warehouse, NEW_YEAR, source=bank)
    balances = (
        warehouse.read(DAILY_BALANCES)
        .where("account_rk = 3")
        .orderBy("on_date")
        .collect()
    )
    assert [row.balance_out for row in balances] == [500] * 8 + [765] * 22 + [735]


def test_leap_year_february_has_29_days():
    month = Period.month_of(date(2020, 2, 10))
    assert (month.eve, month.last, len(month.days)) == (
        date(2020, 1, 31),
        date(2020, 2, 29),
        29,
    )


def test_open_ended_report_leaves_turnover_mart_unchanged(warehouse, bank):
    fill_form101(warehouse, [NEW_YEAR], source=bank)
    fill_form101(warehouse, [NEW_YEAR], source=bank, open_ended=True)
    assert_rows(warehouse.read(TURNOVER), JANUARY_TURNOVER)
    assert_rows(
        warehouse.read(FORM101).where("num_sc = 30114").select("turn_deb_curr"),
        [(350,)],
    )


def test_sum_exceeding_amount_precision_converts_if_rouble_value_fits(spark, bank):
    postings = make_dataframe(
        spark, POSTINGS, [("2018-01-09", key, 2, None, 6 * 10**14) for key in (1, 3)]
    )
    overrides = {
        POSTINGS: postings,
        RATES: make_dataframe(spark, RATES, [(*YEAR, 35, "0.0015", "840")]),
    }
    turnover = compute_turnover_for_periods(
        OverlaySource(bank, overrides), Period.month_of(NEW_YEAR)
    )
    assert_rows(
        turnover.where("account_rk = 2").select("deb_amt_rub"), [(18 * 10**11,)]
    )


def test_daily_totals_carry_forward_only_when_equal_to_rouble_plus_foreign(spark, bank):
    # With a null currency code, the USD amounts in ledger account 30110 are excluded from both
    # the rouble and foreign currency subtotals.
    currencies = make_dataframe(
        spark, CURRENCIES, [(34, *YEAR, "643", ""), (35, *YEAR, None, "")]
    )
    source = OverlaySource(bank, {CURRENCIES: currencies})
    daily_report = build_daily_trial_balance(
        source, make_dataframe(spark, TURNOVER, JANUARY_TURNOVER), NEW_YEAR
    )
    assert_rows(
        daily_report.where(
            "num_sc IN (30110, 30220) AND day(date_from) IN (9, 10)"
        ).select(
            "num_sc", "bal_in_rub", "bal_out_rub", "bal_in_total", "bal_out_total"
        ),
        [
            ("30110", 1000, 1150, 1575, 1150),
            ("30110", 1150, 1210, 1840, 1210),
            ("30220", 500, 765, 500, 765),
            ("30220", 765, 765, 765, 765),
        ],
    )
