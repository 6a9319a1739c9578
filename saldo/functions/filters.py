"""Row filters for columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filter_non_empty(text_col: Column | str, alias: str) -> Column:
    """Return a string column that, when selected, drops rows where it is null or empty.

    Predicate pushdown would move a plain filter below the projections that compute the text,
    re-evaluating those expressions for every reference to them in the predicate.
    """
    return F.explode(
        F.array_remove(F.array(F.coalesce(text_col, F.lit(""))), "")
    ).alias(alias)
