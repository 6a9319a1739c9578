"""Test per-account aggregations that need more partitions than the session default."""

import re

import pytest
from pyspark.sql import functions as F

from saldo.operators import skew
from saldo.plans.legs import aggregate_postings_by_account_day
from saldo.queries import (
    balances,
    balances_sql,
    form101,
    form101_sql,
    quality,
    quality_sql,
)
from saldo.schemas import POSTINGS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    assert_results_equal,
    get_executed_plan,
    make_dataframe,
    run_sql,
    settings,
)


def test_partition_size_stays_bounded_as_postings_grow(spark, monkeypatch):
    day, payers = "2018-01-09", range(1, 3_001)
    postings_df = make_dataframe(
        spark, POSTINGS, [(day, 0, payer, 2, -3) for payer in payers]
    )
    expected_dtypes = aggregate_postings_by_account_day(postings_df).dtypes
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    daily_totals_df = aggregate_postings_by_account_day(postings_df)
    assert (
        max(
            size
            for _, size in daily_totals_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )
    assert daily_totals_df.dtypes == expected_dtypes
    payer_rows = [(payer, day, 1, None, -3, 3) for payer in payers]
    assert_rows(daily_totals_df, [(0, day, 3_000, 6_000, None, 6_000), *payer_rows])
    assert (
        aggregate_postings_by_account_day(postings_df, in_parts=True)
        .where("account_rk = 0")
        .count()
        == 1
    )


def test_account_month_shuffle_uses_more_partitions_for_many_accounts(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 8)
    with settings(spark, LARGE_DATA_SETTINGS):
        failed_checks_df = form101.form101_control_checks(spark, datasets["awkward"])
        plan = get_executed_plan(failed_checks_df)
        actual = failed_checks_df.toArrow()
    partition_counts = re.findall(
        r"hashpartitioning\(account_rk#\w+, date_from#\w+, (\d+)\)", plan
    )
    assert min(map(int, partition_counts)) > spark.sparkContext.defaultParallelism
    assert_results_equal(
        actual, run_sql(datasets["awkward"], form101_sql.FORM101_CONTROL_CHECKS)
    )


@pytest.mark.parametrize(
    ("query", "statements"),
    [
        (form101.form101_repeated_opening, form101_sql),
        (form101.form101_account_detail, form101_sql),
        (balances.daily_account_balances, balances_sql),
        (balances.balance_reconciliation, balances_sql),
        (quality.missing_rate_exposure, quality_sql),
        (quality.exchange_rate_jumps, quality_sql),
    ],
)
def test_rows_per_task_limit_does_not_change_results(
    spark, datasets, monkeypatch, query, statements
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        actual = query(spark, datasets["awkward"]).toArrow()
    assert_results_equal(
        actual,
        run_sql(datasets["awkward"], getattr(statements, query.__name__.upper())),
    )
