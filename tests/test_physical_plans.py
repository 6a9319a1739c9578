"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from saldo.operators import skew
from saldo.plans.extracts import validate_extracts
from saldo.plans.form101 import build_trial_balance
from saldo.plans.turnover import compute_daily_turnover, compute_turnover_for_periods
from saldo.queries import balances, estimates, extracts, loading, quality, turnover
from saldo.queries.trial import MONTH, QUARTER_RUN_DATES
from saldo.schemas import ACCOUNTS, BALANCES, EXTRACT_LINES, POSTINGS, RATES
from saldo.sources.extracts import read_decoded_extracts
from saldo.sources.tables import ParquetFolder
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    make_dataframe,
    settings,
)


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": 2000}
    ):
        yield


@pytest.fixture
def given(spark, datasets):
    return ParquetFolder(spark, datasets["small"])


def find_table_scans(table_name, plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}." in line
    ]


def test_turnover_pushes_down_date_filter_and_aggregates_before_join(given):
    plan = get_executed_plan(compute_turnover_for_periods(given, MONTH))
    (scan,) = find_table_scans("ft_posting_f", plan)
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in scan
    )
    plan_above_scan = plan[: plan.index(scan)]
    assert plan_above_scan.rindex("partial_sum") > plan_above_scan.rindex("Exchange")


@pytest.mark.parametrize("count", [1_000, 3_000])
def test_partition_size_stays_bounded_as_posting_count_grows(spark, monkeypatch, count):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    postings_df = make_dataframe(
        spark, POSTINGS, [("2018-01-09", n, -n, 1, 1) for n in range(1, count + 1)]
    )
    accounts_df = make_dataframe(
        spark, ACCOUNTS, [("2018-01-01", "2018-01-31", 1, "30110", "A", 35, "840")]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        daily_turnover_df = compute_daily_turnover(
            postings_df, accounts_df, make_dataframe(spark, RATES, [])
        )
        partition_sizes = [
            size
            for _, size in daily_turnover_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 2 * count
    assert max(partition_sizes) < 300


@pytest.mark.parametrize(
    "query", [turnover.turnover_last_known_rate, quality.unbalanced_postings]
)
def test_rates_are_broadcast_when_auto_broadcast_is_disabled(spark, given, query):
    plan = get_executed_plan(query(spark, given.folder))
    assert not re.search(r"SortMergeJoin \[currency_rk", plan)
    assert re.search(r"BroadcastHashJoin \[currency_rk", plan)


def test_reports_for_full_quarter_scan_each_table_once(given):
    plan = get_executed_plan(build_trial_balance(given, QUARTER_RUN_DATES))
    assert (
        len(find_table_scans("ft_posting_f", plan))
        == len(find_table_scans("ft_balance_f", plan))
        == 1
    )
    (ledger_accounts_scan,) = find_table_scans("md_ledger_account_s", plan)
    assert (
        "struct<chapter:string,ledger_account:bigint,start_date:date,end_date:date>"
        in ledger_accounts_scan
    )


@pytest.mark.parametrize(
    "query", [turnover.top_accounts_per_ledger, extracts.extract_preview]
)
def test_top_n_limit_is_applied_before_shuffle(spark, given, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, given.folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        turnover.posting_legs_in_roubles,
        turnover.ledger_correspondence_matrix,
        quality.unbalanced_postings,
        estimates.approx_amount_quantiles,
    ],
)
def test_unaggregated_postings_are_not_shuffled_by_account_alone(spark, given, query):
    plan = get_executed_plan(query(spark, given.folder))
    assert re.search(r"hashpartitioning\(\w*account_rk#\w+, _slice", plan)
    assert not re.search(
        r"hashpartitioning\((credit|debet)_account_rk#\w+, \d+\)", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        turnover.turnover_last_known_rate,
        balances.balance_reconciliation,
        balances.currency_revaluation,
        quality.exchange_rate_jumps,
        quality.missing_rate_exposure,
        quality.reversed_postings,
        quality.audit_sample_postings,
        extracts.extract_constraint_violations,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, given, query):
    plan = get_executed_plan(query(spark, given.folder))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("query", "table", "bound"),
    [
        (loading.load_dry_run, "ft_posting_f", "In(oper_date"),
        (extracts.balance_change_history, "ft_balance_f", "In(on_date"),
        (
            balances.missing_opening_balances,
            "ft_posting_f",
            "GreaterThanOrEqual(oper_date",
        ),
    ],
)
def test_date_filters_are_pushed_down_to_fact_table_scans(
    spark, given, query, table, bound
):
    (scan,) = find_table_scans(table, get_executed_plan(query(spark, given.folder)))
    assert bound in scan.partition("PushedFilters")[2]


def test_upsert_with_change_counts_scans_target_table_once(given, scratch):
    lines = read_decoded_extracts(given.path(EXTRACT_LINES), scratch, [BALANCES])
    merged_df = validate_extracts(lines, BALANCES, scratch).compared_with(
        given.read(BALANCES)
    )
    assert len(find_table_scans("ft_balance_f", get_executed_plan(merged_df))) == 1
