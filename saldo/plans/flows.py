"""Graph analysis of postings, with edges directed from the debit account to the credit account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import month_start
from saldo.operators import graph
from saldo.operators.skew import skewed_join
from saldo.plans.legs import explode_posting_legs
from saldo.sources.scratch import Scratch


def _edges(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {"debet_account_rk": "src", "credit_account_rk": "dst"}
    )


def _get_payment_edges(postings: DataFrame) -> DataFrame:
    return _edges(postings).where(F.col("debet_amount") > 0)


def find_connected_components(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each account to its connected component in the posting graph."""
    labels = graph.connected_components(_edges(postings), scratch).toDF(
        "account_rk", "label"
    )
    # An account with only self-loops has no label. Use its key, which no other component can have.
    members = scratch.store(
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(F.count_if("is_debit").alias("debits"))
        .join(labels, "account_rk", "left")
        .withColumn("label", F.coalesce("label", "account_rk"))
    )
    components = scratch.store(
        members.groupBy("label").agg(
            F.min("account_rk").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("debits").alias("group_postings"),
        )
    )
    return skewed_join(members, components, "label", "account_rk").drop(
        "label", "debits"
    )


def compute_pagerank(
    postings: DataFrame, scratch: Scratch, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by posting count."""
    edges = _edges(postings).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    ranks = graph.page_rank(edges, iterations, damping, scratch)
    return ranks.toDF("account_rk", "score", "postings_in")


def trace_funds_from_unknown_accounts(
    postings: DataFrame, accounts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find known accounts reachable by funds from unknown accounts, with the earliest arrival."""
    payments = _get_payment_edges(postings).select(
        "src", "dst", F.col("oper_date").alias("time")
    )
    known_accounts = accounts.select(F.col("account_rk").alias("vertex"))
    sources = (
        payments.groupBy(F.col("src").alias("vertex"))
        .agg(F.min("time").alias("time"))
        .join(known_accounts, "vertex", "left_anti")
    )
    arrivals = graph.earliest_arrivals(payments, sources, scratch)
    return arrivals.join(known_accounts, "vertex", "left_semi").toDF(
        "account_rk", "reached_on", "hops"
    )


def find_circular_transfers(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Find three-account payment cycles within a month, each starting at its lowest account key."""
    edges = (
        _get_payment_edges(postings)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst", month_start("oper_date").alias("month_start"))
        .agg(F.count("*").alias("weight"))
    )
    cycle = F.least(
        F.array("a", "b", "c"), F.array("b", "c", "a"), F.array("c", "a", "b")
    )
    return graph.three_cycles(edges, scratch, "month_start").select(
        "month_start",
        *[
            cycle[index].alias(f"account_{vertex}")
            for index, vertex in enumerate("abc")
        ],
        F.col("weight").alias("postings"),
    )
