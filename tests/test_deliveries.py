"""Test rolling back deliveries from the detail layer, using synthetic extract files."""

from datetime import date
from unittest.mock import patch

import pytest

from saldo.jobs import stale_days
from saldo.jobs.deliveries import keep_history, withdraw
from saldo.jobs.load import load_extracts
from saldo.schemas import EVENTS, POSTINGS, RATES, TURNOVER
from saldo.sources.warehouse import Warehouse
from tests.support import assert_rows, read_data_files, write_extract, make_dataframe

ORIGINAL_POSTINGS = [("2018-01-09", account, 9, 1, None) for account in (1, 2, 3)]


@pytest.fixture
def bank(spark, warehouse, inbox):
    """Return a warehouse with three deliveries loaded; only the second has postings for 10 January."""
    warehouse.append(POSTINGS, make_dataframe(spark, POSTINGS, ORIGINAL_POSTINGS))
    write_extract(inbox, "1-1-ft_posting_f", "9.1.2018;1;9;10;")
    lines = [
        "9.1.2018;1;9;20;",
        "9.1.2018;2;9;1;",
        "9.1.2018;3;9;20;",
        "10.1.2018;4;9;20;",
    ]
    write_extract(inbox, "2-2-ft_posting_f", *lines)
    write_extract(inbox, "3-3-ft_posting_f", "9.1.2018;3;9;30;")
    load_extracts(keep_history(warehouse, [POSTINGS]), str(inbox), [POSTINGS])
    return warehouse


def assert_second_delivery_rolled_back(warehouse):
    expected_amounts = {1: 10, 2: 1, 3: 30}
    assert_rows(
        warehouse.read(POSTINGS),
        [("2018-01-09", n, 9, expected_amounts[n], None) for n in expected_amounts],
    )


def test_rolled_back_delivery_is_not_reloaded_or_restored(bank, inbox, scratch):
    assert_rows(
        withdraw(bank, 2, scratch, [POSTINGS]).select(
            "key_id", "restored_file_id", "outcome"
        ),
        [(1, 1, "restored"), (2, None, "same"), (4, None, "removed")],
    )
    assert_second_delivery_rolled_back(bank)

    files_before = read_data_files(bank.location(POSTINGS))
    assert withdraw(bank, 2, scratch, [POSTINGS]).isEmpty()
    load_extracts(bank, str(inbox), [POSTINGS], resume=True)
    assert read_data_files(bank.location(POSTINGS)) == files_before
    assert_rows(
        bank.read(EVENTS).where("file_id = 2").select("action_type"),
        [("start",), ("finish",), ("withdrawn",)],
    )

    withdraw(bank, 3, scratch, [POSTINGS])
    assert_rows(
        bank.read(POSTINGS).where("credit_account_rk > 1"), ORIGINAL_POSTINGS[1:]
    )


def test_interrupted_rollback_can_be_retried_after_duplicate_load(bank, inbox, scratch):
    load_extracts(bank, str(inbox), [POSTINGS])
    with patch.object(Warehouse, "_copy_in", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            withdraw(bank, 2, scratch, [POSTINGS])
    assert withdraw(bank, 2, scratch, [POSTINGS]).count() == 3
    assert_second_delivery_rolled_back(bank)


def test_rate_rollback_marks_affected_turnover_days_stale(
    spark, warehouse, inbox, scratch
):
    write_extract(inbox, "1-1-md_exchange_rate_d", "4.1.2018;6.1.2018;35;60;840")
    load_extracts(keep_history(warehouse, [RATES]), str(inbox), [RATES])
    turnover_rows = [(f"2018-01-0{day}", 1, 0, 0, 0, 0) for day in (5, 9)]
    warehouse.append(TURNOVER, make_dataframe(spark, TURNOVER, turnover_rows))
    withdraw(warehouse, 1, scratch, [RATES])
    assert warehouse.read(RATES).isEmpty()
    assert stale_days.get_stale_days(warehouse) == [date(2018, 1, 5)]


def test_rollback_raises_without_history(warehouse, scratch):
    with pytest.raises(ValueError, match="no history of ft_posting_f"):
        withdraw(warehouse, 2, scratch, [POSTINGS])
