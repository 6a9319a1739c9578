"""Boundary-case tests for checks and reports, using synthetic rows and hand-calculated results."""

import pytest

from saldo.cli import available_queries
from saldo.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    EXTRACT_LINES,
    POSTINGS,
    RATES,
    RUN_LOG,
    TABLE_LOG,
)
from tests.awkward_tables import INPUT_TABLES
from tests.support import assert_rows, write_table

FULL_VALIDITY_RANGE = ("2017-01-01", "2018-12-31")
OPENING_BALANCE_DATE = "2017-12-31"
ROUBLE, DOLLAR = 34, 35
# A rouble asset, a rouble liability and a dollar asset.
CASH, DEPOSIT, NOSTRO = 1, 2, 3


def jan(day):
    return f"2018-01-{day:02}"


def account(account_key, ledger_number, side, currency=ROUBLE, code="643"):
    return (
        *FULL_VALIDITY_RANGE,
        account_key,
        ledger_number.ljust(20, "0"),
        side,
        currency,
        code,
    )


def ledger_account(ledger_number, side):
    values = {"chapter": "A", "ledger_account": ledger_number, "characteristic": side}
    values.update(start_date=FULL_VALIDITY_RANGE[0], end_date=FULL_VALIDITY_RANGE[1])
    return [values.get(column) for column in CHART_OF_ACCOUNTS.columns]


BANK_TABLES = {
    ACCOUNTS: [
        account(CASH, "30110", "A"),
        account(DEPOSIT, "40702", "P"),
        account(NOSTRO, "30114", "A", DOLLAR, "840"),
    ],
    CURRENCIES: [
        (ROUBLE, *FULL_VALIDITY_RANGE, "643", "RUB"),
        (DOLLAR, *FULL_VALIDITY_RANGE, "840", "USD"),
    ],
    RATES: [(*FULL_VALIDITY_RANGE, DOLLAR, 50, "840")],
    CHART_OF_ACCOUNTS: [
        ledger_account(30110, "A"),
        ledger_account(30114, "A"),
        ledger_account(40702, "P"),
    ],
}


@pytest.fixture
def run(request, spark, tmp_path):
    """Return a function that runs the query the test is named after, on BANK_TABLES with overrides."""

    def run_query(overrides):
        for table in INPUT_TABLES:
            write_table(tmp_path, table, (BANK_TABLES | overrides).get(table, []))
        return available_queries()[request.node.name.removeprefix("test_")](
            spark, str(tmp_path)
        )

    return run_query


def test_account_statements(run):
    postings = [(jan(2), DEPOSIT, CASH, 5, 5), (jan(2), CASH, 9, 2, 2)]
    assert_rows(
        run(
            {
                POSTINGS: postings,
                BALANCES: [
                    (OPENING_BALANCE_DATE, key, ROUBLE, 10) for key in (CASH, 9)
                ],
            }
        ),
        [
            (CASH, jan(2), "credit", 9, 2, 8),
            (CASH, jan(2), "debit", DEPOSIT, 5, 13),
            (DEPOSIT, jan(2), "credit", CASH, 5, None),
            (9, jan(2), "debit", CASH, 2, None),
        ],
    )


def test_balance_reconciliation(run):
    postings = [
        (day, DEPOSIT, CASH, 5, 5)
        for day in (OPENING_BALANCE_DATE, jan(1), jan(31), "2018-02-01")
    ]
    closing_balances = {CASH: "110.0001", DEPOSIT: 110, 9: 100}
    balances = [
        (OPENING_BALANCE_DATE, key, ROUBLE, 100) for key in closing_balances
    ] + [(jan(15), CASH, ROUBLE, None)]
    balances += [
        (jan(31), key, ROUBLE, balance) for key, balance in closing_balances.items()
    ]
    assert_rows(
        run({POSTINGS: postings, BALANCES: balances}),
        [
            (CASH, jan(31), OPENING_BALANCE_DATE, "110.0001", 110, "0.0001"),
            (9, jan(31), OPENING_BALANCE_DATE, 100, None, None),
        ],
    )


def test_currency_revaluation(run):
    daily_rates = ((1, 50), (10, 60), (20, None), (31, "70.00125"))
    tables = {
        RATES: [(jan(day), jan(day), DOLLAR, rate, "840") for day, rate in daily_rates],
        BALANCES: [
            (OPENING_BALANCE_DATE, NOSTRO, DOLLAR, 10),
            (OPENING_BALANCE_DATE, CASH, ROUBLE, 10),
        ],
        POSTINGS: [(jan(25), CASH, NOSTRO, 120, 2)],
    }
    assert_rows(run(tables), [(NOSTRO, DOLLAR, 500, 120, "840.02", "220.02")])


def test_currency_position(run):
    balance_by_account = {CASH: 10, DEPOSIT: "10.005", NOSTRO: -2, 9: 7}
    balances = [
        (day, key, None, balance_by_account[key])
        for key in balance_by_account
        for day in (jan(30), jan(31))
    ]
    assert_rows(
        run({BALANCES: balances}),
        [
            (jan(31), ROUBLE, 2, 10, "10.005", "-0.005", "-0.01", False),
            (jan(31), DOLLAR, 1, -2, 0, -2, -100, True),
        ],
    )


def test_average_daily_balances(run):
    tables = {
        BALANCES: [
            (OPENING_BALANCE_DATE, CASH, ROUBLE, 10),
            (OPENING_BALANCE_DATE, DEPOSIT, ROUBLE, None),
        ],
        POSTINGS: [(jan(1), DEPOSIT, CASH, 20, 20), (jan(31), CASH, DEPOSIT, 40, 40)],
    }
    # The balance is 30 for thirty days and -10 for one day.
    assert_rows(run(tables), [("30110", 1, ROUBLE, 1, "28.7097", -10, 30)])


def test_negative_balance_spells(run):
    changes = {3: -4, 4: 1, 5: -1, 8: 5, 31: "-0.0001"}
    postings = [
        (jan(day), DEPOSIT, CASH, None, change) for day, change in changes.items()
    ]
    assert_rows(
        run({BALANCES: [(OPENING_BALANCE_DATE, CASH, ROUBLE, -1)], POSTINGS: postings}),
        [
            (CASH, jan(1), jan(7), 7, -5, jan(3)),
            (CASH, jan(31), jan(31), 1, "-0.0001", jan(31)),
        ],
    )


def test_dormant_accounts(run):
    future_date = "2018-04-01"
    tables = {
        POSTINGS: [
            (OPENING_BALANCE_DATE, 9, CASH, 1, 1),
            (future_date, 9, CASH, 1, 1),
            (jan(1), DEPOSIT, 9, None, 0),
        ],
        BALANCES: [
            (OPENING_BALANCE_DATE, CASH, ROUBLE, 4),
            (jan(31), CASH, ROUBLE, None),
            (future_date, CASH, 0, 5),
        ],
    }
    assert_rows(
        run(tables).drop("account_number"),
        [
            (CASH, OPENING_BALANCE_DATE, OPENING_BALANCE_DATE, 4),
            (NOSTRO, None, None, None),
        ],
    )


def test_unbalanced_postings(run):
    amounts = [
        (10, 11),
        (10, "11.01"),
        (990, 1000),
        ("989.99", 1000),
        (None, 0),
        (None, None),
    ]
    postings = [(jan(day), DEPOSIT, CASH, *pair) for day, pair in enumerate(amounts, 1)]
    assert_rows(
        run({POSTINGS: [*postings, (jan(9), DEPOSIT, NOSTRO, 100, 2)]}),
        [
            (jan(2), DEPOSIT, CASH, 10, "11.01", "unequal"),
            (jan(4), DEPOSIT, CASH, "989.99", 1000, "unequal"),
            (jan(5), DEPOSIT, CASH, None, 0, "one_sided"),
        ],
    )


def test_reversed_postings(run):
    original = (jan(1), CASH, NOSTRO, 50, 1)
    reversals = [(jan(day), NOSTRO, CASH, 1, 50) for day in (1, 8, 9)]
    amount_mismatch = (jan(2), NOSTRO, CASH, 50, 1)
    assert_rows(
        run({POSTINGS: [original, *reversals, amount_mismatch]}),
        [(*original, jan(8), 1)],
    )


def test_turnover_spikes(run):
    # Cases: exactly 5x the mean, just above 5x, and a lookback window that misses the first posting by a day.
    latest_postings = {
        CASH: (jan(31), 50),
        DEPOSIT: (jan(31), "50.0001"),
        NOSTRO: ("2018-02-01", 999),
    }
    postings = [
        (jan(day), 9, key, None, 10) for key in latest_postings for day in range(1, 6)
    ]
    postings += [
        (day, 9, key, None, amount) for key, (day, amount) in latest_postings.items()
    ]
    assert_rows(run({POSTINGS: postings}), [(DEPOSIT, jan(31), "50.0001", 5, 50)])


def test_implied_exchange_rates(run):
    postings = [
        (jan(9), CASH, NOSTRO, 100, 2),
        (jan(9), NOSTRO, CASH, 1, 61),
        (jan(9), DEPOSIT, NOSTRO, 0, 2),
        (jan(9), DEPOSIT, CASH, 9, 1),
    ]
    assert_rows(run({POSTINGS: postings}), [(DOLLAR, jan(9), 2, 55.5, 50)])


def test_exchange_rate_jumps(run):
    daily_rates = ((1, 50), (2, 60), (3, None), (4, "72.00000001"))
    tables = {
        RATES: [(jan(day), jan(day), DOLLAR, rate, "840") for day, rate in daily_rates],
        POSTINGS: [(jan(4), NOSTRO, NOSTRO, -2, 3), (jan(5), CASH, NOSTRO, 9, 9)],
    }
    assert_rows(run(tables), [(DOLLAR, jan(4), "72.00000001", 60, 2, 5)])


def test_account_master_mismatches(run):
    accounts = [
        account(1, "30110", "A", code="810"),
        account(2, "30110x", "P"),
        account(3, "99999", "\N{CYRILLIC CAPITAL LETTER A}", currency=7),
        account(4, "30110", "A", DOLLAR),
    ]
    expected_mismatches = [(2, "bad_number"), (2, "side_differs"), (4, "code_differs")]
    expected_mismatches += [(3, "bad_side"), (3, "no_ledger"), (3, "no_currency")]
    assert_rows(run({ACCOUNTS: accounts}).drop("account_number"), expected_mismatches)


def test_orphan_references(run):
    tables = {
        POSTINGS: [("2001-01-01", 9, CASH, 1, 1), (jan(1), 9, 9, 1, 1)],
        BALANCES: [
            (OPENING_BALANCE_DATE, CASH, None, 1),
            (OPENING_BALANCE_DATE, DEPOSIT, 7, 1),
        ],
        RUN_LOG: [(1, None, None)],
        TABLE_LOG: [("t", None, "start", run_id) for run_id in (1, 2, 2, None)],
    }
    assert_rows(
        run(tables),
        [
            ("ft_posting_f", "credit_account_rk", 9, 2),
            ("ft_posting_f", "debet_account_rk", 9, 1),
            ("ft_balance_f", "currency_rk", 7, 1),
            ("logs_tables", "process_log_id", 2, 2),
        ],
    )


def test_table_load_durations(run):
    events = [
        *[("2018-01-31 23:59:59", "start", 1)] * 2,
        ("2018-02-01 00:00:01.5", "finish", 1),
        *[(jan(5), action, 2) for action in ("start", "finish")],
        *[(jan(day), "start", 3) for day in (6, 7)],
        (jan(5), "finish", 3),
    ]
    assert_rows(
        run({TABLE_LOG: [("t", *event) for event in events]}),
        [("t", jan(1), 3, 2, 1, 1.25, 2.5)],
    )


def test_form101_control_checks(run):
    balance_by_date = {
        OPENING_BALANCE_DATE: 100,
        jan(31): "100.01",
        "2018-02-28": "100.0201",
    }
    balances = [(day, CASH, ROUBLE, amount) for day, amount in balance_by_date.items()]
    assert_rows(
        run({ACCOUNTS: BANK_TABLES[ACCOUNTS][:1], BALANCES: balances}),
        [("2018-03-01", "A", "30110", 1, "carry_over", "100.0201", "100.01")],
    )


def test_form101_ledger_rollup(run):
    # Each line is 0.05 thousand and rounds up to 0.1, but totals sum before rounding, so they are also 0.1.
    balances = [
        (OPENING_BALANCE_DATE, CASH, ROUBLE, 50),
        (OPENING_BALANCE_DATE, NOSTRO, DOLLAR, 1),
    ]
    groups = [
        ("ledger", 1, "A", "301", "30110", 1),
        ("ledger", 1, "A", "301", "30114", 1),
        ("first_order", 1, "A", "301", None, 2),
        ("chapter", 1, "A", None, None, 2),
        ("total", 1, None, None, None, 2),
    ]
    assert_rows(
        run({ACCOUNTS: BANK_TABLES[ACCOUNTS][::2], BALANCES: balances}),
        [(*group, "0.1", 0, 0, "0.1") for group in groups],
    )


def test_form101_restatement(run):
    extract_rows = {
        BALANCES.name: "1;31.12.2017;1;34;100.01",
        ACCOUNTS.name: f"1;1.1.2017;31.12.2017;2;{'40702':0<20};P;34;643",
    }
    lines = [
        (file_id, 1, table, line_no, line.encode())
        for file_id, (table, row) in enumerate(extract_rows.items())
        for line_no, line in enumerate(["header", row])
    ]
    balances = [(OPENING_BALANCE_DATE, key, ROUBLE, 100) for key in (CASH, DEPOSIT)]
    assert_rows(
        run({EXTRACT_LINES: lines, BALANCES: balances}).where("measure LIKE '%total'"),
        [
            *[
                ("A", "30110", 1, f"bal_{e}_total", "changed", 100, "100.01")
                for e in ("in", "out")
            ],
            *[
                ("A", "40702", 2, f"bal_{e}_total", "removed", 100, None)
                for e in ("in", "out")
            ],
            *[
                ("A", "40702", 2, f"turn_{e}_total", "removed", 0, None)
                for e in ("deb", "cre")
            ],
        ],
    )
