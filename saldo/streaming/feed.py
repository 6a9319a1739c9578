"""The posting feed: individual, unvalidated front-end postings that may include duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.operators.skew import MAX_BROADCAST_ROWS
from saldo.plans.legs import explode_posting_legs
from saldo.schemas import POSTING_FEED, POSTINGS
from saldo.sources.warehouse import Warehouse
from saldo.streaming.runner import MicroBatch, Pace, start_foreach_batch, read_stream


def has_full_key() -> Column:
    """Return a predicate that checks that a posting's date and both accounts are non-null."""
    has_date, has_credit, has_debit = (F.col(name).isNotNull() for name in POSTINGS.key)
    return has_date & has_credit & has_debit


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Emit each ``posting_id`` once, in the micro-batch where it first arrives.

    Redeliveries can be arbitrarily late, so the state cannot be expired with a watermark. This
    uses an aggregation instead of ``dropDuplicates`` because partial aggregation removes
    duplicates before the shuffle, avoiding skew when a producer keeps resending one posting.
    """
    payload_aggs = [
        F.first(name).alias(name) for name in postings.columns if name != "posting_id"
    ]
    return (
        postings.withColumn("batch_time", F.current_timestamp())
        .groupBy("posting_id")
        .agg(
            *payload_aggs, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .where("is_new")
        .drop("is_new")
    )


def filter_to_batch_accounts(batch: MicroBatch, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the ``account_rk`` values in the micro-batch.

    This avoids shuffling all accounts for a few postings. If the batch is too large to broadcast,
    the DataFrames are returned unfiltered.
    """
    if 2 * batch.rows.count() > MAX_BROADCAST_ROWS:
        return list(dfs)
    batch_accounts = F.broadcast(explode_posting_legs(batch.rows).select("account_rk"))
    return [df.join(batch_accounts, "account_rk", "left_semi") for df in dfs]


def follow_feed(
    warehouse: Warehouse,
    feed_path: str,
    query_name: str,
    trigger: Pace,
    predicate: Column,
    process_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Stream postings from ``feed_path`` to ``process_batch``, filtered and deduplicated."""
    postings = read_stream(warehouse.spark, feed_path, POSTING_FEED, trigger).where(
        predicate
    )
    return start_foreach_batch(
        deduplicate_postings(postings), warehouse, query_name, trigger, process_batch
    )
