"""Low-cost approximate profiling of large tables using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import month_start
from saldo.operators.keyed import join_null_safe, union_all
from saldo.operators.skew import frequent_values, merge_group
from saldo.plans.legs import (
    get_effective_accounts,
    busy_accounts,
    explode_posting_legs,
    with_account,
)
from saldo.schemas import AMOUNT, DATE, DETAIL_TABLES, Table
from saldo.sources.tables import TableSource

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# At or above this magnitude, an amount with four decimal places exceeds double precision.
DOUBLE_EXACT_BELOW = 10**11


def estimate_key_cardinality(
    source: TableSource, tables: Sequence[Table] = DETAIL_TABLES
) -> DataFrame:
    """Return each table's row count and the approximate distinct count of each key column."""

    def profile_table(table: Table) -> DataFrame:
        def build_sketch(name: str) -> Column:
            value = (
                F.unix_date(name)
                if table.schema[name].dataType == DATE
                else F.col(name)
            )
            return F.hll_sketch_agg(value, HLL_PRECISION).alias(name)

        return (
            source.read(table)
            .groupBy(merge_group())
            .agg(
                F.count("*").alias("rows"), *[build_sketch(name) for name in table.key]
            )
            .agg(
                F.lit(table.name).alias("table_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                *[
                    F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                    for name in table.key
                ],
            )
            .unpivot(
                ["table_name", "row_count"],
                table.key,
                "key_column",
                "distinct_estimate",
            )
        )

    return union_all(profile_table(table) for table in tables).select(
        "table_name", "key_column", "row_count", "distinct_estimate"
    )


def estimate_active_accounts(
    postings: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active accounts over rolling windows ending on each day with postings.

    Postings are scanned once to build daily sketches, which are then merged for each window.
    """
    day_offset = F.col("age")
    daily_sketches = (
        explode_posting_legs(postings)
        .groupBy("oper_date")
        .agg(
            F.count_if("is_debit").alias("postings"),
            F.hll_sketch_agg("account_rk", HLL_PRECISION).alias("accounts"),
        )
    )

    def estimate_for_window(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(day_offset < window_days, F.col("accounts"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{window_days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("oper_date", day_offset).alias("oper_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("postings"))).alias("postings"),
            *[estimate_for_window(window_days) for window_days in window_sizes],
        )
        .where(F.col("postings").isNotNull())
    )


def find_high_volume_accounts(postings: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all accounts whose fraction of the posting legs is at least ``support``.

    The result may include false positives, but none below half of that threshold.
    """
    heavy_hitters = frequent_values(
        explode_posting_legs(postings), "account_rk", support
    )
    return heavy_hitters.toDF("account_rk", "legs_estimate", "total_legs")


def estimate_amount_quantiles(
    postings: DataFrame, accounts: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate debit quantiles per month and currency, returning amounts present in the data.

    The sketch stores doubles, which lose precision for very large amounts. Their exact values are
    looked up in a second pass, where predicate pushdown skips nearly all of the table.
    """
    amount = F.col("debet_amount")
    group_cols = ["month_start", "currency_rk"]
    amounts = with_account(
        postings.where(amount.isNotNull()),
        get_effective_accounts(accounts, "currency_rk"),
        key="debet_account_rk",
        busy=busy_accounts(postings),
    ).withColumns(
        {"month_start": month_start("oper_date"), "nearly": amount.cast("double")}
    )
    estimates = (
        amounts.groupBy(group_cols)
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx(
                "nearly", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        .select(*group_cols, "postings", F.posexplode("at").alias("index", "nearly"))
    )
    exact_large_amounts = (
        amounts.where((amount >= DOUBLE_EXACT_BELOW) | (amount <= -DOUBLE_EXACT_BELOW))
        .groupBy(*group_cols, "nearly")
        .agg(F.min(amount).alias("exactly"))
    )
    value = F.coalesce("exactly", F.col("nearly").cast(AMOUNT))
    return (
        join_null_safe(estimates, exact_large_amounts, [*group_cols, "nearly"], "left")
        .groupBy(*group_cols, "postings")
        .agg(
            *[
                F.max(F.when(F.col("index") == i, value)).alias(n)
                for i, n in enumerate(quantiles)
            ]
        )
    )
