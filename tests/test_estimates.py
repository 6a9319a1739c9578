"""Tests that approximate aggregates stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from saldo.plans.estimates import estimate_amount_quantiles
from saldo.queries import estimates
from saldo.queries.versions_sql import LEGS, join_effective_account
from saldo.schemas import ACCOUNTS, DETAIL_TABLES, POSTINGS
from tests.support import assert_rows, make_dataframe, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request, datasets):
    return datasets[request.param]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_key_cardinality(spark, folder):
    actual = collect_sorted_rows(estimates.approx_key_cardinality(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (t.name, c) for t in DETAIL_TABLES for c in t.key
    )
    for table, column, row_count, estimate in actual:
        exact = run_sql(
            folder, f"SELECT count(*), count(DISTINCT {column}) FROM {table}"
        )
        assert row_count == collect_sorted_rows(exact)[0][0]
        assert is_close(estimate, collect_sorted_rows(exact)[0][1])


def test_approx_active_accounts(spark, folder):
    legs_by_day = defaultdict(list)
    for day, account in collect_sorted_rows(
        run_sql(folder, f"SELECT oper_date, account_rk FROM {LEGS}")
    ):
        legs_by_day[day].append(account)
    actual = collect_sorted_rows(estimates.approx_active_accounts(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(legs_by_day[day]) // 2) for day in sorted(legs_by_day)
    ]
    for day, _, *window_estimates in actual:
        for window_days, estimate in zip((1, 7, 30), window_estimates, strict=True):
            window_accounts = (
                accounts
                for d, accounts in legs_by_day.items()
                if 0 <= (day - d).days < window_days
            )
            assert is_close(estimate, len(set().union(*window_accounts)))


def test_approx_busy_accounts(spark, folder):
    leg_counts = Counter(
        key
        for (key,) in collect_sorted_rows(
            run_sql(folder, f"SELECT account_rk FROM {LEGS}")
        )
    )
    total = leg_counts.total()
    actual = collect_sorted_rows(estimates.approx_busy_accounts(spark, folder))
    assert {row[0] for row in actual} >= {
        key for key, n in leg_counts.items() if n >= 0.002 * total
    }
    for account, estimate, total_legs in actual:
        assert total_legs == total
        assert (
            abs(estimate - leg_counts[account]) <= 0.001 * total <= leg_counts[account]
        )


def test_approx_amount_quantiles(spark, folder):
    sql = f"""
        SELECT date_trunc('month', oper_date)::DATE, currency_rk, list(debet_amount)
        FROM ft_posting_f p {join_effective_account("a", "p.debet_account_rk", "p.oper_date")}
        WHERE debet_amount IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(estimates.approx_amount_quantiles(spark, folder))
    for row, (*group_key, amounts) in zip(
        actual, collect_sorted_rows(run_sql(folder, sql)), strict=True
    ):
        assert row[:3] == (*group_key, len(amounts))
        assert row[3] <= row[4] <= row[5]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in amounts
            assert (
                sum(a < value for a in amounts) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(a <= value for a in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_quantiles_preserve_precision_of_large_amounts(spark):
    amount = "123456789012345.6789"
    postings = make_dataframe(spark, POSTINGS, [("2018-01-09", 1, 2, None, amount)])
    assert_rows(
        estimate_amount_quantiles(postings, make_dataframe(spark, ACCOUNTS, [])),
        [("2018-01-01", None, 1, amount, amount, amount)],
    )
