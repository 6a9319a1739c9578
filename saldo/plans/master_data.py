"""Data quality checks and repairs for accounts, currencies, rates and the chart of accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import is_side_flag, ledger_number
from saldo.functions.money import is_rouble
from saldo.operators.constraints import constraint_violations, find_orphan_keys
from saldo.operators.keyed import union_all
from saldo.operators.skew import broadcast_if_small
from saldo.operators.versions import (
    to_effective_intervals,
    in_force_on,
    merge_adjacent_intervals,
    validity_problems,
)
from saldo.schemas import (
    ACCOUNT_VERSIONS,
    CHART_VERSIONS,
    CURRENCY_VERSIONS,
    DETAIL_TABLES,
    FOREIGN_KEYS,
    ForeignKey,
    Table,
)
from saldo.sources.tables import TableSource

ACCOUNT_NUMBER_PATTERN = r"\A[0-9]{20}\z"


def repair_account_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlaps and merge identical adjacent versions into a minimal equivalent history."""
    return merge_adjacent_intervals(
        to_effective_intervals(accounts, ACCOUNT_VERSIONS), ACCOUNT_VERSIONS
    )


def find_version_issues(source: TableSource) -> DataFrame:
    """Find gaps, overlaps, missing end dates and inverted intervals in all four dimensions."""
    return union_all(
        validity_problems(source.read(table), table.validity).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in DETAIL_TABLES
        if table.validity
    )


def count_constraint_violations(
    source: TableSource, tables: Sequence[Table] = DETAIL_TABLES
) -> DataFrame:
    """Count the rows that violate each key, not-null and length constraint of the tables."""
    return union_all(
        constraint_violations(source.read(table), table) for table in tables
    )


def orphan_keys(
    source: TableSource, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find foreign key values with no matching parent row, ignoring validity dates."""
    return union_all(
        find_orphan_keys(source.read(fk.child), source.read(fk.parent), fk)
        for fk in foreign_keys
    )


def find_account_mismatches(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame, as_of_date: date
) -> DataFrame:
    """Validate accounts against the currencies and chart of accounts effective on ``as_of_date``.

    Returns one row per account and failed check.
    """
    currency_lookup = in_force_on(currencies, CURRENCY_VERSIONS, as_of_date).select(
        "currency_rk",
        F.col("currency_code").alias("listed_code"),
        F.lit(True).alias("has_currency"),
    )
    ledger_lookup = in_force_on(chart, CHART_VERSIONS, as_of_date).select(
        F.col("ledger_account").cast("string").alias("num_sc"),
        "characteristic",
        F.lit(True).alias("has_ledger"),
    )
    both_have_sides = is_side_flag("char_type") & is_side_flag("characteristic")
    both_are_roubles = is_rouble("currency_code") & is_rouble("listed_code")
    failure_conditions = {
        "bad_number": ~F.col("account_number").rlike(ACCOUNT_NUMBER_PATTERN),
        "bad_side": ~is_side_flag("char_type"),
        "no_ledger": F.col("has_ledger").isNull(),
        "no_currency": F.col("has_currency").isNull(),
        "side_differs": both_have_sides
        & (F.col("char_type") != F.col("characteristic")),
        "code_differs": ~both_are_roubles
        & (F.col("currency_code") != F.col("listed_code")),
    }
    return (
        in_force_on(accounts, ACCOUNT_VERSIONS, as_of_date)
        .withColumn("num_sc", ledger_number())
        .join(broadcast_if_small(currency_lookup), "currency_rk", "left")
        .join(broadcast_if_small(ledger_lookup), "num_sc", "left")
        .withColumns(failure_conditions)
        .unpivot(
            ["account_rk", "account_number"],
            list(failure_conditions),
            "problem",
            "applies",
        )
        .where("applies")
        .select("account_rk", "problem", "account_number")
    )
