"""Test CSV decoding, splitting and cell parsing. All malformed input is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.functions import cells
from saldo.schemas import AMOUNT, BIGINT, DATE, INT, TEXT
from tests.support import make_dataframe


def assert_maps(spark, transform, cases):
    input_df = make_dataframe(
        spark, "text string", [(text,) for text in cases]
    ).repartition(1)
    assert dict(input_df.select("text", transform(F.col("text"))).collect()) == cases


def test_cp866_decodes_every_byte(spark):
    raw_bytes = bytes(range(256))
    input_df = make_dataframe(spark, "raw binary", [(raw_bytes,)])
    assert input_df.select(cells.decode(F.col("raw"), cells.CP866)).first()[
        0
    ] == raw_bytes.decode("cp866")


def test_lines_split_at_unquoted_semicolons(spark):
    cases = {
        "": [""],
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        '"""";a""b; "x"': ['"', 'a""b', ' "x"'],
        '"open;b': None,
        '"closed"early;b': None,
        'a;"b""': None,
        '"' + 'x"";' * 50_000 + '";y': ['x";' * 50_000, "y"],
    }
    assert_maps(
        spark, lambda line: F.transform(cells.split_cells(line), cells.unquote), cases
    )


def test_converts_delimiter_to_comma_with_minimal_quoting(spark):
    cases = {"a; b;": "a, b,", '"a";1,5;x"y;"c;d"': 'a,"1,5","x""y",c;d', '"open': None}
    assert_maps(spark, cells.with_commas, cases)


JANUARY_9 = date(2018, 1, 9)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            DATE,
            {
                "09.01.2018": JANUARY_9,
                " 9.1.2018 ": JANUARY_9,
                "2018-01-09": JANUARY_9,
                "2018-1-9": JANUARY_9,
            },
            ["", "31.02.2018", "9.1.18", "2018-01", "2018-01-09 00:00:00", "1.1.0000"],
        ),
        (
            BIGINT,
            {"007": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "+1", "1.0", "1e3", "\t1", "1\n", "١٢"],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            AMOUNT,
            {
                "5": Decimal(5),
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
            },
            ["5.", ".5", "1,5", "NaN", "999999999999999.99995"],
        ),
        (TEXT, {"036": "036", "NA": "NA", "": "", " a ": " a "}, []),
    ],
    ids=["date", "bigint", "int", "amount", "text"],
)
def test_cells_are_parsed_strictly(spark, kind, readable, unreadable):
    cases = readable | dict.fromkeys(unreadable)
    assert_maps(spark, lambda cell: cells.parse_cell(cell, kind), cases)


def test_only_unambiguous_dates_are_repaired(spark):
    cases = dict.fromkeys(
        ["9/1/2018", "09-01-2018", " 2018-01-09 00:00:00 "], JANUARY_9
    )
    cases |= dict.fromkeys(
        ["2018/01/09", "9/1-2018", "9/1/18", "30/2/2018", "9.1.2018 12:00:00"]
    )
    assert_maps(spark, cells.repair_date, cases)


def test_only_unambiguous_numbers_are_repaired(spark):
    amount_cases = {
        "1 234,5": Decimal("1234.5"),
        "1\u00a0000": Decimal(1000),
        "1,234.5": None,
    }
    assert_maps(spark, lambda cell: cells.repair_number(cell, AMOUNT), amount_cases)
    bigint_cases = {"12.00": 12, "12,0": 12, "12.": None, "12.5": None}
    assert_maps(spark, lambda cell: cells.repair_number(cell, BIGINT), bigint_cases)
