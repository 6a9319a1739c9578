"""Graph queries over money flows between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import flows
from saldo.queries.trial import Sandbox
from saldo.schemas import ACCOUNTS, POSTINGS


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posting graph's connected components, which can be reconciled independently."""
    sandbox = Sandbox(spark, data_dir)
    return flows.find_connected_components(sandbox.read(POSTINGS), sandbox.scratch)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's centrality in the posting graph with 20 iterations of PageRank."""
    sandbox = Sandbox(spark, data_dir)
    return flows.compute_pagerank(sandbox.read(POSTINGS), sandbox.scratch)


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from accounts without master data could have reached."""
    sandbox = Sandbox(spark, data_dir)
    return flows.trace_funds_from_unknown_accounts(
        *sandbox.read_all(POSTINGS, ACCOUNTS), sandbox.scratch
    )


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account payment cycles within a month, which inflate turnover."""
    sandbox = Sandbox(spark, data_dir)
    return flows.find_circular_transfers(sandbox.read(POSTINGS), sandbox.scratch)
