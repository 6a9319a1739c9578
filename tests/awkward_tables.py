"""Generate a small banking dataset in which nearly every row is an edge case.

All data is synthetic, and the extract files are corrupted on purpose. Values come from short
lists, so that overlaps, ties, duplicates and rounding midpoints are common.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from saldo import schemas
from saldo.schemas import Table
from tests.support import cast_rows, write_table

INPUT_TABLES = (
    *schemas.DETAIL_TABLES,
    schemas.EXTRACT_LINES,
    schemas.POSTING_FEED,
    schemas.RUN_LOG,
    schemas.TABLE_LOG,
    schemas.ATHLETES,
    schemas.DISCIPLINES,
)

DATES = [
    "2017-12-30",
    "2017-12-31",
    *[f"2018-01-{day:02}" for day in (1, 2, 3, 8, 9, 10, 15, 31)],
    "2018-02-01",
    "2018-02-28",
    "2018-03-31",
    "2018-04-01",
    "0218-01-09",
    "9999-12-31",
]
START_DATES = ["1900-01-01", "2017-06-01", "2017-06-02", *DATES]
END_DATES = ["2050-12-31", "9999-12-31"] * 4 + DATES
SNAPSHOT_DATES = [
    *["1582-10-10", "2017-11-30", "2018-01-15", "2018-01-31", "2018-02-28"],
    *["2017-12-31"] * 3,
]
AMOUNTS = [None, *"0 0.0001 0.005 -0.005 50 -50 149.996 100 100 98765.4321".split()]
RATE_VALUES = [
    None,
    "0",
    "-2",
    "0.00000001",
    "0.33333333",
    "1",
    "1.2",
    "57.12345678",
    "60",
]
ACCOUNT_KEYS = [-(2**63), -1, 0, *range(1, 25), 2**63 - 1]
CURRENCY_KEYS = [1, 1, 2, 3, 4, 5, 6]
CURRENCY_CODES = ["643", "810", "840", "017", "", "NA"]
LEDGER_ACCOUNTS = [30110, 30111, 30220, 40702, 301]
ACCOUNT_NUMBERS = [
    *[f"{ledger}{'0' * 15}" for ledger in (*LEDGER_ACCOUNTS[:4], 99999)],
    "301",
    "",
    "я",
]
SIDES = ["A", "A", "A", "P", "P", "А", "a", " ", ""]
CHAPTERS = ["А", "А", "Б", "", None, '"', ",", " "]
TEXT_VARIANTS = [
    *["golf", "Golf", "GOLF", " golf ", "épée", "ÉPÉE", "Бег"],
    *['a;"b"', "a\nb", " ", "", None],
]
MALFORMED_CELLS = [
    *[
        "",
        " ",
        "NA",
        " NaN",
        "x",
        "+1",
        "1e3",
        "5.",
        ".5",
        "1,5",
        "1 000",
        "1\u00a0000,25",
        "7.00",
    ],
    *[
        "١٢",
        "9" * 19,
        "9" * 40,
        "0" * 50 + "7",
        "1.00005",
        "999999999999999.99995",
        "-0",
        "\t1",
    ],
    *[
        "31.02.2018",
        "9/1/2018",
        "9-1-2018",
        "2018/01/09",
        "2018-01-09 00:00:00",
        "9.1.18",
    ],
    *['"', '"1"x', '1"', '"a;b"', '""', '" 1 "', "ю" * 200, '"' + 'a""' * 3000 + '"'],
]


class _BankDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.row_makers: dict[Table, Callable[[], tuple]] = {
            schemas.BALANCES: self.balance,
            schemas.POSTINGS: self.posting,
            schemas.ACCOUNTS: self.account,
            schemas.CURRENCIES: self.currency,
            schemas.RATES: self.rate,
            schemas.CHART_OF_ACCOUNTS: self.ledger,
        }

    def one_in(self, n: int) -> bool:
        return self.random.randrange(n) == 0

    def each_of(self, *choices: list) -> tuple:
        return tuple(self.pick(values) for values in choices)

    def balance(self) -> tuple:
        return self.each_of(
            SNAPSHOT_DATES, ACCOUNT_KEYS, [None, 9, *CURRENCY_KEYS], AMOUNTS
        )

    def posting(self) -> tuple:
        skewed_keys = ACCOUNT_KEYS[:-4] + ACCOUNT_KEYS[-1:] + [1, 2] * 8
        return self.each_of(DATES, skewed_keys, skewed_keys, AMOUNTS, AMOUNTS)

    def account(self) -> tuple:
        currencies = [9, *CURRENCY_KEYS]
        return self.each_of(
            START_DATES,
            END_DATES,
            ACCOUNT_KEYS[2:],
            ACCOUNT_NUMBERS,
            SIDES,
            currencies,
            CURRENCY_CODES,
        )

    def currency(self) -> tuple:
        return self.each_of(
            CURRENCY_KEYS,
            START_DATES[:8],
            [None, *END_DATES],
            [None, *CURRENCY_CODES],
            ["ЖУК", ""],
        )

    def rate(self) -> tuple:
        return self.each_of(
            START_DATES,
            [None, *END_DATES],
            [8, *CURRENCY_KEYS[2:]],
            RATE_VALUES,
            CURRENCY_CODES,
        )

    def ledger(self) -> tuple:
        values = {
            "chapter": self.pick(CHAPTERS),
            "ledger_account": self.pick(LEDGER_ACCOUNTS),
            "ledger_account_name": 'Счёт "особый"; прочие',
            "characteristic": self.pick(SIDES),
            "is_loan": self.pick([0, 1]),
            "start_date": self.pick(START_DATES[:8]),
            "end_date": self.pick([None, *END_DATES]),
        }
        return tuple(values.get(name) for name in schemas.CHART_OF_ACCOUNTS.columns)

    def keyed_rows(self, table: Table, attempts: int) -> list[tuple]:
        key_indices = [table.columns.index(name) for name in table.key]
        rows = (self.row_makers[table]() for _ in range(attempts))
        return cast_rows(
            table, {tuple(row[i] for i in key_indices): row for row in rows}.values()
        )

    def cell(self, value: object) -> str:
        if isinstance(value, date):
            return self.pick([f"{value}", f" {value.day}.{value.month}.{value.year} "])
        if isinstance(value, Decimal):
            return self.pick([f"{value:f}", f"{value:.9f}"])
        text = "" if value is None else str(value)
        if ";" in text or '"' in text or self.one_in(10):
            return '"' + text.replace('"', '""') + '"'
        return text

    def extract(self, table: Table, corrupt: bool) -> list[tuple[int, bytes]]:
        rows = self.keyed_rows(table, 40 if corrupt else self.pick([0, 3, 10, 10, 20]))
        if self.one_in(3):
            rows += rows[:3] + self.keyed_rows(table, self.pick([0, 0, 20]))
        lines = [[" ", *(name.upper() for name in table.columns)]]
        lines += [
            [str(row_number), *map(self.cell, row)]
            for row_number, row in enumerate(rows)
        ]
        for cells in lines if corrupt else lines[:1]:
            index = self.random.randrange(len(cells))
            cells[index : index + self.pick([0, 1, 1, 1, 1, 2])] = [
                self.pick(MALFORMED_CELLS)
            ]
        encoding = self.pick(["utf-8", "cp866"])
        raw_lines = [";".join(cells).encode(encoding, "replace") for cells in lines] + [
            b""
        ]
        if encoding == "utf-8" and self.one_in(2):
            raw_lines[0] = "\ufeff".encode() + raw_lines[0]
        return list(enumerate(raw_lines))[self.one_in(8) :]

    def extract_lines(self) -> list[tuple]:
        file_ids = iter(self.random.sample(range(-5, 100), 60))
        lines = [(1000, 1, "no_such_table", 1, b"\xff;1")]
        for table in schemas.DETAIL_TABLES:
            for corrupt in (False, False, False, False, False, True, True):
                file_metadata = (next(file_ids), self.pick([-1, 7]), table.name)
                lines += [
                    (*file_metadata, *line) for line in self.extract(table, corrupt)
                ]
        return lines

    def instant(self) -> datetime:
        midnight = datetime(2018, *self.pick([(1, 10), (2, 1)]), tzinfo=UTC)
        seconds = self.pick(
            [-600, -0.000001, 0, 0, 600, 600.000001, 1800, 1800.000001, 90_000]
        )
        return midnight + timedelta(seconds=seconds)

    def feed(self) -> list[tuple]:
        postings = [self.posting() for _ in range(120)]
        postings += postings[:15] * 4
        rows = [
            (
                posting_id,
                self.instant(),
                *[None if self.one_in(25) else v for v in posting],
            )
            for posting_id, posting in enumerate(postings)
        ]
        return rows + rows[::7] + rows[:1] * 100

    def run_log(self) -> list[tuple]:
        actions = ["start", "start", "start", "finish", "Start", None]
        return [
            (log_id, None if self.one_in(8) else self.instant(), self.pick(actions))
            for log_id in range(9)
        ]

    def table_log(self) -> list[tuple]:
        names = [None, "", *(table.name for table in schemas.DETAIL_TABLES)]
        actions = ["start", "start", "finish", "finish", "finish", "finish ", None]
        return [
            self.each_of(
                names, [None] + [self.instant()] * 9, actions, [None, *range(11)]
            )
            for _ in range(600)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 3) -> None:
    """Generate every input table that the queries read and write it to ``output_dir``."""
    generator = _BankDataGenerator(seed)
    attempts = dict(
        zip(schemas.DETAIL_TABLES, (200, 700, 120, 16, 50, 16), strict=True)
    )
    tables = {
        table: generator.keyed_rows(table, count) for table, count in attempts.items()
    }
    tables[schemas.POSTINGS] += [
        (DATES[2], 100, 100, "1", "1"),
        *[(DATES[2], key + 1, key, None, None) for key in range(200, 220)],
    ]
    tables |= {
        schemas.EXTRACT_LINES: generator.extract_lines(),
        schemas.POSTING_FEED: generator.feed(),
        schemas.RUN_LOG: generator.run_log(),
        schemas.TABLE_LOG: generator.table_log(),
        schemas.ATHLETES: [
            generator.each_of(TEXT_VARIANTS, TEXT_VARIANTS, TEXT_VARIANTS)
            for _ in range(300)
        ],
        schemas.DISCIPLINES: [
            (row_id, name, generator.pick(["summer", "", None, "\t"]))
            for row_id, name in enumerate([*TEXT_VARIANTS, "golf", "curling"])
        ],
    }
    for table, rows in tables.items():
        generator.random.shuffle(rows)
        write_table(output_dir, table, rows)
