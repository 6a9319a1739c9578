"""Test incremental refresh of the turnover mart after corrections, using synthetic extract files."""

from datetime import date
from unittest.mock import patch

import pytest

from saldo.jobs import corrections, stale_days
from saldo.jobs.load import load_extracts
from saldo.jobs.marts import fill_turnover
from saldo.jobs.month_end import close_month
from saldo.plans.turnover import compute_daily_turnover
from saldo.schemas import ACCOUNTS, POSTINGS, RATES, TURNOVER
from tests.support import (
    assert_results_equal,
    write_extract,
    get_executed_plan,
    make_dataframe,
    collect_sorted_rows,
)

TABLES = (POSTINGS, ACCOUNTS, RATES)


def january_dates(*days):
    return [date(2018, 1, day) for day in days]


@pytest.fixture
def bank(spark, warehouse):
    """Return a warehouse with a USD account debited on four days and a populated turnover mart."""
    rows_by_table = {
        POSTINGS: [(day, 2, 1, 60, 1) for day in january_dates(5, 10, 15, 20)],
        ACCOUNTS: [("2018-01-01", "2018-01-31", 1, "30110", "A", 35, "840")],
        RATES: [("2018-01-01", "2018-01-31", 35, 60, "840")],
    }
    for table in TABLES:
        warehouse.append(table, make_dataframe(spark, table, rows_by_table[table]))
    fill_turnover(warehouse, *january_dates(1, 31))
    return warehouse


def assert_mart_is_current(warehouse):
    expected_df = compute_daily_turnover(*map(warehouse.read, TABLES))
    assert collect_sorted_rows(warehouse.read(TURNOVER)) == collect_sorted_rows(
        expected_df
    )


def test_recomputes_only_affected_days(bank, inbox):
    write_extract(inbox, "ft_posting_f", "25.1.2018;2;1;60;1")
    write_extract(inbox, "md_account_d", "1.1.2018;17.1.2018;1;renumbered;A;35;840")
    write_extract(
        inbox,
        "md_exchange_rate_d",
        "1.1.2018;31.1.2018;35;60;840",
        "4.1.2018;6.1.2018;35;1;",
    )
    assert corrections.load_and_refresh(bank, str(inbox), TABLES) == january_dates(
        5, 20, 25
    )
    assert_mart_is_current(bank)


def test_next_run_recovers_from_interruption_between_load_and_refresh(bank, inbox):
    write_extract(inbox, "md_exchange_rate_d", "1.1.2018;12.1.2018;35;60;840")
    with patch.object(corrections, "refresh_turnover", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            corrections.load_and_refresh(bank, str(inbox), [RATES])

    assert corrections.load_and_refresh(bank, str(inbox), [RATES]) == january_dates(
        15, 20
    )
    assert_mart_is_current(bank)
    assert corrections.load_and_refresh(bank, str(inbox), [RATES]) == []


def test_load_marks_stale_days_and_closing_any_month_refreshes_them(
    bank, inbox, tmp_path
):
    write_extract(inbox, "ft_posting_f", "5.1.2018;2;1;90;9", "10.1.2018;2;1;90;9")
    load_extracts(bank, str(inbox), [POSTINGS])
    fill_turnover(bank, *january_dates(10))
    assert stale_days.get_stale_days(bank) == january_dates(5)

    write_extract(inbox, "ft_posting_f", "15.1.2018;2;1;90;9", "1.2.2018;2;1;90;9")
    refreshed_days = close_month(
        bank, str(inbox), date(2018, 2, 1), str(tmp_path / "report.csv")
    )
    assert (
        refreshed_days == january_dates(5, 15) and stale_days.get_stale_days(bank) == []
    )
    assert_mart_is_current(bank)


def test_rebalance_by_day_shuffles_compact_amounts_and_preserves_rounding(spark):
    amounts = ["0.0049", "0.005", "49.9999", "50", "999999999999949.9949"]
    signed_amounts = [None, *amounts, *[f"-{amount}" for amount in amounts]]
    postings = [
        ("2018-01-09", n, -n, amount, amount)
        for n, amount in enumerate(signed_amounts, 1)
    ]
    input_dfs = [
        make_dataframe(spark, table, postings if table == POSTINGS else [])
        for table in TABLES
    ]
    mart_df = compute_daily_turnover(*input_dfs, by_day=True)
    assert_results_equal(
        mart_df.toArrow(), compute_daily_turnover(*input_dfs).toArrow()
    )
    _, rebalance_marker, upstream_plan = get_executed_plan(mart_df).partition(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert rebalance_marker and "amt_rub" not in upstream_plan
