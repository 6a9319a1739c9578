"""ML models on posting activity: account clustering and asset/liability classification."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import ASSET_FLAG, is_side_flag
from saldo.functions.money import coalesce_zero, sum_or_zero
from saldo.operators.versions import in_force_on
from saldo.plans.legs import explode_posting_legs
from saldo.schemas import ACCOUNT_VERSIONS
from saldo.session import run_concurrently
from saldo.sources.scratch import Scratch

SEED = 101


def build_account_features(postings: DataFrame) -> DataFrame:
    """Compute each account's leg count, mean absolute amount, debit count and debit volume."""
    abs_amount = F.abs(coalesce_zero("amount")).cast("double")
    return (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.avg(abs_amount).alias("mean_amount"),
            F.count_if("is_debit").alias("debits"),
            sum_or_zero(F.when(F.col("is_debit"), abs_amount)).alias("debited"),
        )
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    feature_stats = df.agg(
        *[F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    ).first()
    return F.array(
        *[
            (feature - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                features, feature_stats, strict=True
            )
        ]
    )


def cluster_accounts(
    postings: DataFrame, scratch: Scratch, num_clusters: int = 6
) -> DataFrame:
    """Cluster accounts into peer groups using k-means on leg count, mean amount and debit share."""
    account_features = scratch.store(
        build_account_features(postings).select(
            "account_rk",
            "legs",
            "mean_amount",
            (F.col("debits") / F.col("legs")).alias("debit_share"),
        )
    )
    scaled_features = _standardise_features(
        account_features, [F.log("legs"), F.log1p("mean_amount"), F.col("debit_share")]
    )
    distinct_points = (
        account_features.select(scaled_features)
        .distinct()
        .limit(num_clusters + 1)
        .collect()
    )
    if len(distinct_points) <= num_clusters:
        # Skip training: each distinct point forms its own cluster.
        centroids = F.lit(sorted(row[0] for row in distinct_points)).cast(
            "array<array<double>>"
        )
        return account_features.withColumn(
            "segment", (F.array_position(centroids, scaled_features) - 1).cast("int")
        )

    training_df = account_features.withColumn(
        "features", array_to_vector(scaled_features)
    )
    model = KMeans(
        k=num_clusters, seed=SEED, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(training_df)
    return model.transform(training_df).drop("features")


def predict_asset_probabilities(
    postings: DataFrame,
    accounts: DataFrame,
    as_of_date: date,
    scratch: Scratch,
    num_folds: int = 3,
) -> DataFrame:
    """Predict the probability that each account is an asset from its postings alone.

    Accounts are hashed into ``num_folds`` folds, and each fold is scored by a logistic regression
    trained on the side flags of the other folds. Out-of-fold scoring prevents an incorrect label
    from leaking into its own prediction.
    """
    labels = in_force_on(accounts, ACCOUNT_VERSIONS, as_of_date).select(
        "account_rk",
        F.when(is_side_flag("char_type"), F.col("char_type") == ASSET_FLAG).alias(
            "is_asset"
        ),
    )
    examples = scratch.store(
        build_account_features(postings).join(labels, "account_rk")
    )
    fold = F.pmod(F.xxhash64("account_rk"), F.lit(num_folds)).cast("int")
    leg_count = F.col("legs")
    features = [
        (F.col("debits") + 1) / (leg_count + 2),
        (F.col("debited") + 1) / (F.col("mean_amount") * leg_count + 2),
        F.log(leg_count),
        F.log1p("mean_amount"),
    ]

    def fit_log_odds(held_out_fold: int) -> Column:
        training_df = examples.where(
            (fold != held_out_fold) & F.col("is_asset").isNotNull()
        ).select(
            F.col("is_asset").cast("double").alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        if training_df.isEmpty():
            return F.lit(0.0)
        model = LogisticRegression(regParam=0.01, tol=1e-3).fit(training_df)
        terms = [
            float(w) * f for w, f in zip(model.coefficients, features, strict=True)
        ]
        return sum(terms, F.lit(model.intercept))

    log_odds_by_fold = F.array(
        *run_concurrently(scratch.spark, fit_log_odds, range(num_folds))
    )
    probability = 1 / (1 + F.exp(-log_odds_by_fold[fold]))
    return examples.select(
        "account_rk", "is_asset", probability.alias("asset_probability")
    )
