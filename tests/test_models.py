"""Test that the ML models outperform simple baselines on held-out data."""

import math
import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.functions.dates import Period
from saldo.operators.skew import HotKeys
from saldo.plans import anomalies, models
from saldo.plans.anomalies import compute_anomaly_scores
from saldo.plans.forecast import forecast_turnover
from saldo.queries import models as queries
from saldo.queries.versions_sql import JANUARY_ACCOUNTS, LEGS, join_effective_rate
from saldo.schemas import ACCOUNTS, POSTINGS, RATES
from saldo.sources.tables import ParquetFolder
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_results_equal,
    get_executed_plan,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    settings,
)

NEW_YEAR = date(2018, 1, 1)
MARCH = Period.month_of(date(2018, 3, 1))

LEDGER_DEBITS_SQL = f"""
SELECT num_sc, oper_date, count(*) AS postings,
       round(sum(coalesce(debet_amount, 0) * coalesce(reduced_cource, 1)), 2) AS roubles
FROM ft_posting_f p JOIN {JANUARY_ACCOUNTS} a ON account_rk = debet_account_rk
{join_effective_rate("r", "a.currency_rk", "p.oper_date")}
GROUP BY ALL
"""


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_account_clusters_are_compact_and_stable(spark, datasets, dataset):
    segments = queries.account_segments(spark, datasets[dataset]).toArrow()
    features_sql = f"""
        SELECT account_rk, count(*) AS legs, avg(abs(coalesce(amount, 0))) AS mean_amount,
               avg((side = 'debit')::INT) AS debit_share
        FROM {LEGS} GROUP BY ALL
    """
    assert_results_equal(
        segments.drop(["segment"]), run_sql(datasets[dataset], features_sql)
    )

    _, leg_counts, mean_amounts, debit_shares, labels = (
        column.to_numpy() for column in segments.columns
    )
    features = np.column_stack(
        [np.log(leg_counts), np.log1p(mean_amounts), debit_shares]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.9


@pytest.mark.parametrize("kinds", [1, 3, 7])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, scratch, kinds):
    amounts = [10**9] * 200 + list(range(1, kinds))
    postings = [
        ("2018-01-09", key, key, amount, amount) for key, amount in enumerate(amounts)
    ]
    segments_df = models.cluster_accounts(
        make_dataframe(spark, POSTINGS, postings), scratch
    )
    assert {row.segment for row in segments_df.collect()} == set(range(min(kinds, 6)))


@pytest.mark.parametrize("dataset", ["small", "medium"])
def test_account_side_model_outperforms_class_prior_baseline(spark, datasets, dataset):
    predictions = queries.account_side_model(spark, datasets[dataset]).toArrow()
    labels_sql = f"""
        SELECT account_rk, CASE char_type WHEN 'A' THEN true WHEN 'P' THEN false END AS is_asset
        FROM {JANUARY_ACCOUNTS} SEMI JOIN {LEGS} USING (account_rk)
    """
    assert_results_equal(
        predictions.drop(["asset_probability"]), run_sql(datasets[dataset], labels_sql)
    )
    assert all(0 <= row[2] <= 1 for row in collect_sorted_rows(predictions))
    labels, probabilities = np.array(
        [row[1:] for row in collect_sorted_rows(predictions) if row[1] is not None]
    ).T
    assert ((probabilities - labels) ** 2).mean() <= 0.85 * labels.var()


def test_account_label_does_not_leak_into_own_prediction(spark, datasets, scratch):
    source = ParquetFolder(spark, datasets["awkward"])

    def predict_with_label(label):
        accounts_df = source.read(ACCOUNTS).where("account_rk <> 1")
        labelled_df = make_dataframe(
            spark, ACCOUNTS, [("2018-01-01", "2018-01-01", 1, "1", label, 1, "643")]
        )
        predictions_df = models.predict_asset_probabilities(
            source.read(POSTINGS), accounts_df.union(labelled_df), NEW_YEAR, scratch
        )
        return predictions_df.where("account_rk = 1").first().asset_probability

    assert predict_with_label("A") == pytest.approx(predict_with_label("P"))


@pytest.mark.parametrize("flag", ["A", "?"])
def test_accounts_are_scored_with_single_class_or_no_labels(
    spark, datasets, scratch, flag
):
    source = ParquetFolder(spark, datasets["awkward"])
    accounts_df = source.read(ACCOUNTS).withColumn("char_type", F.lit(flag))
    predictions = collect_sorted_rows(
        models.predict_asset_probabilities(
            source.read(POSTINGS), accounts_df, NEW_YEAR, scratch
        )
    )
    assert predictions and all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize("dataset", ["small", "medium", "awkward"])
def test_forecast_outperforms_daily_mean_baseline(spark, datasets, dataset):
    debits = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(datasets[dataset], LEDGER_DEBITS_SQL))
    }
    daily_means = {}
    for (ledger, day), totals in debits.items():
        if day < MARCH.first:
            daily_means[ledger] = (
                daily_means.get(ledger, 0) + np.array(totals, float) / 90
            )

    result_rows = collect_sorted_rows(
        queries.ledger_turnover_forecast(spark, datasets[dataset])
    )
    expected_keys = [
        (ledger, day) for ledger in sorted(daily_means) for day in MARCH.days
    ]
    assert [row[:4] for row in result_rows] == [
        (*key, *debits.get(key, (0, 0))) for key in expected_keys
    ]
    actual, forecast = (
        np.array([row[i : i + 2] for row in result_rows], float) for i in (2, 4)
    )
    baseline = np.array([daily_means[row[0]] for row in result_rows])
    assert (forecast >= 0).all() and forecast.any(axis=0).all()
    if dataset == "awkward":
        # This dataset has random dates, so there is no seasonality to learn.
        return
    assert ((forecast - actual)[:, 0] ** 2).sum() <= 0.95 * (
        (baseline - actual)[:, 0] ** 2
    ).sum()
    assert abs(forecast - actual)[:, 1].sum() <= abs(baseline - actual)[:, 1].sum()


def test_forecast_excludes_target_month_from_training(spark, scratch):
    def run_forecast(march_postings):
        rows = [
            ("1", "2018-01-09", 2, 50),
            ("2", "2018-02-28", 1, -5),
            ("2", "2018-02-01", 1, 0),
        ]
        rows += [
            (ledger, "2018-03-06", march_postings, march_postings) for ledger in "13"
        ]
        schema = "num_sc string, oper_date date, postings bigint, roubles decimal(23,8)"
        result_df = forecast_turnover(
            make_dataframe(spark, schema, rows), MARCH, scratch
        )
        return collect_sorted_rows(result_df.drop("actual_postings", "actual_rub"))

    low_volume_forecast = run_forecast(1)
    assert low_volume_forecast == run_forecast(1000)
    predictions = np.array([row[2:] for row in low_volume_forecast])
    assert (
        len(predictions) == 62
        and (predictions >= 0).all()
        and predictions.any(axis=0).all()
    )


def test_forecast_uses_old_history_but_ignores_mistyped_year(spark, scratch):
    november_dates = [date(2017, 11, day) for day in range(1, 31)]
    rows = [("1", day, 4, 100) for day in [*november_dates, date(217, 11, 5)]]
    schema = "num_sc string, oper_date date, postings bigint, roubles decimal(23,8)"
    result_df = forecast_turnover(make_dataframe(spark, schema, rows), MARCH, scratch)
    assert (
        collect_sorted_rows(result_df.select("forecast_postings", "forecast_rub"))
        == [(4, 100)] * 31
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, scratch):
    mondays = [NEW_YEAR + timedelta(weeks=n) for n in range(100)]
    normal_rows = [
        (day, 2 + n % 2, 1, None, 100 + n % 7) for n, day in enumerate(mondays[2:])
    ]
    anomalies_by_reason = {
        "amount": (mondays[0], 2, 1, None, 1_000_000),
        "counterparty": (mondays[1], 9, 1, None, 103),
        "day": (date(2018, 1, 7), 2, 1, None, 103),
    }
    postings_df = make_dataframe(
        spark, POSTINGS, [*normal_rows, *anomalies_by_reason.values()]
    )
    scores_df = compute_anomaly_scores(
        postings_df,
        make_dataframe(spark, ACCOUNTS, []),
        make_dataframe(spark, RATES, []),
        scratch,
    )
    top_rows = scores_df.orderBy(F.desc("score")).take(3)
    assert {row.main_reason: row[:3] for row in top_rows} == {
        k: v[:3] for k, v in anomalies_by_reason.items()
    }


def test_anomaly_scoring_shuffles_stored_postings_once_regardless_of_hot_keys(
    spark, datasets, monkeypatch
):
    with_hot_keys_df = queries.posting_anomaly_scores(spark, datasets["awkward"])
    monkeypatch.setattr(anomalies, "busy_accounts", lambda _: HotKeys({}))
    with settings(spark, LARGE_DATA_SETTINGS):
        without_hot_keys_df = queries.posting_anomaly_scores(spark, datasets["awkward"])
        plan = get_executed_plan(without_hot_keys_df)
    assert re.findall(
        r"Exchange hashpartitioning\((credit|debet)_account_rk", plan
    ) == ["credit"]
    comparison_columns = [*POSTINGS.key, "credit_rub", "debet_rub", F.col("score") + 1]
    assert_results_equal(
        *[
            df.select(comparison_columns).toArrow()
            for df in (with_hot_keys_df, without_hot_keys_df)
        ]
    )


def test_every_posting_gets_one_finite_score(spark, datasets):
    scores_df = queries.posting_anomaly_scores(spark, datasets["awkward"])
    postings_df = ParquetFolder(spark, datasets["awkward"]).read(POSTINGS)
    assert collect_sorted_rows(scores_df.select(*POSTINGS.key)) == collect_sorted_rows(
        postings_df.select(*POSTINGS.key)
    )
    assert all(0 <= row.score < math.inf for row in scores_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.account_segments,
        queries.account_side_model,
        queries.ledger_turnover_forecast,
        queries.posting_anomaly_scores,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, datasets, query):
    assert query(spark, datasets["empty"]).collect() == []
