"""Anomaly scores that measure how unusual a posting is for its debit and credit accounts.

The score has three components, each a surprisal measured in nats:

* ``amount``: half the squared z-score of the logarithm of the leg's rouble value;
* ``day``: how much rarer the posting's weekday is for the account than an average weekday;
* ``counterparty``: how much rarer the counterparty is than the account's average counterparty.

Each is computed leave-one-out against the account's other postings on the same side, so an outlier
cannot mask itself. Statistics of accounts with little history shrink towards a bank-wide prior.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from saldo.functions.money import to_roubles, coalesce_zero, to_kopecks
from saldo.operators.skew import HotKeys, repartition_by_row_count
from saldo.operators.versions import DAY_BUCKETS, join_versions
from saldo.plans.legs import (
    get_effective_accounts,
    busy_accounts,
    get_effective_rates,
    with_rate,
)
from saldo.schemas import ACCOUNT_VERSIONS, POSTINGS
from saldo.sources.scratch import Scratch

# Weight of the bank-wide prior in an account's amount statistics, as a number of postings.
PRIOR_POSTINGS = 3
# Keeps scores finite when all amounts are equal.
MIN_VARIANCE = 0.01

_PAIR = ["debet_account_rk", "credit_account_rk"]
_WEEK = 7


def _magnitude(side: str) -> Column:
    """Return ``log1p`` of the absolute rouble amount, or null if the amount is zero.

    Zeros are excluded from the amount statistics, as they would outscore every real outlier.
    """
    return F.log1p(F.abs(F.nullifzero(f"{side}_rub")))


def _count_postings_by_weekday() -> list[Column]:
    return [F.count_if(F.weekday("oper_date") == day) for day in range(_WEEK)]


def _convert_and_split_postings(
    postings: DataFrame,
    side: str,
    versions: DataFrame,
    rates: DataFrame,
    busy: HotKeys,
    count: int,
) -> tuple[DataFrame, DataFrame]:
    """Convert one side's amount to roubles and split postings into high- and low-volume accounts.

    High-volume accounts are few, so their versions can be broadcast. The other postings are
    partitioned by account, so windows can compute account statistics without another shuffle.
    """
    account_col = f"{side}_account_rk"
    amount_col = f"{side}_amount"
    amount_rub = to_kopecks(to_roubles(F.col(amount_col), F.col("rate"))).alias(
        f"{side}_rub"
    )
    join_args = {
        "key": account_col,
        "day": "oper_date",
        "take": {"currency_rk": F.col("currency_rk")},
    }

    def convert_amount(df: DataFrame, lookup: DataFrame, **options: int) -> DataFrame:
        with_currency = join_versions(
            df, lookup, ACCOUNT_VERSIONS, **join_args, **options
        )
        return with_rate(with_currency, rates).select(
            *postings.drop(amount_col).columns, amount_rub
        )

    is_high_volume = busy.includes(account_col)
    high_volume_versions = versions.where(busy.includes("account_rk"))
    return (
        convert_amount(
            postings.where(is_high_volume),
            high_volume_versions,
            slots=DAY_BUCKETS,
            few_entities=True,
        ),
        convert_amount(
            repartition_by_row_count(
                postings.where(~is_high_volume), count, account_col
            ),
            versions,
        ),
    )


def _with_pair_counts(postings: DataFrame) -> DataFrame:
    """Add each account pair's posting count as ``paired``, and flag the pair's first posting."""
    pair_window = Window.partitionBy(_PAIR).orderBy("oper_date")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return postings.withColumns(
        {
            "paired": F.count("*").over(unbounded_window),
            "opens_pair": F.row_number().over(pair_window) == 1,
        }
    )


def _build_account_stats(side: str, window: WindowSpec | None = None) -> Column:
    """Build a struct of an account's posting statistics on one side for leave-one-out scoring."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    aggregates = {
        "postings": F.count("*"),
        "sized": F.count(_magnitude(side)),
        "mean": F.avg(_magnitude(side)),
        "variance": F.var_pop(_magnitude(side)),
        "counterparties": F.count_if("opens_pair"),
    }
    return F.struct(
        *[
            apply_window(aggregate).alias(name)
            for name, aggregate in aggregates.items()
        ],
        F.array(*map(apply_window, _count_postings_by_weekday())).alias("by_weekday"),
    ).alias("habits")


def _with_low_volume_stats(postings: DataFrame, side: str) -> DataFrame:
    stats = _build_account_stats(side, Window.partitionBy(f"{side}_account_rk"))
    return postings.select("*", stats).select(*postings.columns, "habits.*")


def _with_high_volume_stats(
    postings: DataFrame, side: str, scratch: Scratch
) -> DataFrame:
    account_col = f"{side}_account_rk"
    stats = scratch.store(postings.groupBy(account_col).agg(_build_account_stats(side)))
    return postings.join(F.broadcast(stats), account_col, "left").select(
        *postings.columns, "habits.*"
    )


def _build_side_scores(side: str, prior: Row) -> Column:
    """Build a struct of one side's scores. Requires the account statistics and pair counts."""
    deviation = _magnitude(side) - prior.mean
    weekday = F.weekday("oper_date")
    nonzero_count = F.col("sized")
    centred_mean = F.col("mean") - prior.mean
    effective_count = nonzero_count - 1 + PRIOR_POSTINGS
    mean = (nonzero_count * centred_mean - deviation) / effective_count
    account_sum_squares = nonzero_count * (
        F.col("variance") + centred_mean * centred_mean
    )
    sum_squares = (
        account_sum_squares - deviation * deviation + PRIOR_POSTINGS * prior.variance
    )
    variance = sum_squares / effective_count - mean * mean

    # Smooth with pseudocounts: the bank-wide weekday distribution counts as seven postings, and a
    # uniform distribution over counterparties as one.
    num_postings = F.col("postings")
    num_counterparties = F.col("counterparties")
    weekday_prior = [
        _WEEK * (n + 1) / (sum(prior.by_weekday) + _WEEK) for n in prior.by_weekday
    ]
    weekday_count = F.col("by_weekday")[weekday] - 1 + F.lit(weekday_prior)[weekday]
    day_share = weekday_count / (num_postings - 1 + _WEEK)
    pair_share = (F.col("paired") - 1 + 1 / num_counterparties) / num_postings

    return F.struct(
        coalesce_zero(F.pow(deviation - mean, 2) / (2 * variance)).alias("amount"),
        F.greatest(-F.log(_WEEK * day_share), F.lit(0.0)).alias("day"),
        F.greatest(-F.log(num_counterparties * pair_share), F.lit(0.0)).alias(
            "counterparty"
        ),
    )


def _total(scores: Column) -> Column:
    return scores["amount"] + scores["day"] + scores["counterparty"]


def compute_anomaly_scores(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each posting with the scores of its higher-scoring account, ``unusual_for``.

    ``score`` is the sum of the three components, and ``main_reason`` names the largest.
    """
    versions = scratch.store(get_effective_accounts(accounts, "currency_rk"))
    rates = scratch.store(get_effective_rates(rates))
    hot_keys = busy_accounts(postings)
    convert_and_split = partial(
        _convert_and_split_postings,
        versions=versions,
        rates=rates,
        busy=hot_keys,
        count=postings.count(),
    )

    high_volume, low_volume = map(
        _with_pair_counts, convert_and_split(postings, "debet")
    )
    debits = _with_high_volume_stats(
        scratch.store(high_volume), "debet", scratch
    ).unionByName(scratch.store(_with_low_volume_stats(low_volume, "debet")))
    prior = debits.agg(
        coalesce_zero(F.avg(_magnitude("debet"))).alias("mean"),
        F.greatest(F.var_pop(_magnitude("debet")), F.lit(MIN_VARIANCE)).alias(
            "variance"
        ),
        F.array(*_count_postings_by_weekday()).alias("by_weekday"),
    ).first()

    debit_scored = debits.select(
        *high_volume.columns, _build_side_scores("debet", prior).alias("debet")
    )
    high_volume, low_volume = convert_and_split(debit_scored, "credit")
    scored = (
        _with_high_volume_stats(high_volume, "credit", scratch)
        .unionByName(_with_low_volume_stats(low_volume, "credit"))
        .dropna(subset=_PAIR)
        .withColumn("credit", _build_side_scores("credit", prior))
    )

    credit, debit = (
        F.col(side).withField("account_rk", F.col(f"{side}_account_rk"))
        for side in ("credit", "debet")
    )
    top_side = F.col("worse")
    return scored.withColumn(
        "worse", F.when(_total(credit) > _total(debit), credit).otherwise(debit)
    ).select(
        *POSTINGS.key,
        "credit_rub",
        "debet_rub",
        _total(top_side).alias("score"),
        top_side["account_rk"].alias("unusual_for"),
        F.when(
            top_side["amount"] >= F.greatest(top_side["day"], top_side["counterparty"]),
            "amount",
        )
        .when(top_side["day"] >= top_side["counterparty"], "day")
        .otherwise("counterparty")
        .alias("main_reason"),
        *[
            top_side[reason].alias(f"{reason}_score")
            for reason in ("amount", "day", "counterparty")
        ],
    )
