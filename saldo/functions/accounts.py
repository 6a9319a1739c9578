"""Column expressions that derive account attributes from the account number and side flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Balance sheet side flags in the account master (both Latin letters) and their Form 101 codes.
ASSET_FLAG = "A"
LIABILITY_FLAG = "P"
ASSET = 1
LIABILITY = 2

# Lengths of the account number prefixes that identify the ledger and first-order accounts.
LEDGER_DIGITS = 5
FIRST_ORDER_DIGITS = 3


def ledger_number(account_number_col: str = "account_number") -> Column:
    """Extract the ledger account (``num_sc``) from an account number."""
    return F.substring(account_number_col, 1, LEDGER_DIGITS)


def side_code(flag_col: str = "char_type") -> Column:
    """Map a side flag to its code (``a_p``), treating any non-asset flag as a liability."""
    return F.when(F.col(flag_col) == ASSET_FLAG, ASSET).otherwise(LIABILITY)


def is_side_flag(flag_col: str) -> Column:
    """Check whether the column holds a valid asset or liability flag."""
    return F.col(flag_col).isin(ASSET_FLAG, LIABILITY_FLAG)


def balance_change(net_debit: Column, side_col: str = "a_p") -> Column:
    """Return the balance change: debits minus credits for assets, negated for liabilities."""
    return F.when(F.col(side_col) == ASSET, net_debit).when(
        F.col(side_col) == LIABILITY, -net_debit
    )
