"""A bank ledger warehouse on PySpark: extract loading, turnover marts and Form 101."""

__version__ = "0.1.0"
