"""Streaming monitors for the posting feed and the load logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.dates import month_start, seconds_between, utc_day, utc_hour
from saldo.operators.ordered import with_previous
from saldo.operators.skew import skewed_join
from saldo.plans import load_logs
from saldo.plans.legs import get_effective_accounts, with_account
from saldo.schemas import (
    ACCOUNTS,
    AMOUNT,
    AMOUNT_TOTAL,
    BIGINT,
    DATE,
    INT,
    POSTING_FEED,
    POSTINGS,
    RUN_LOG,
    TABLE_LOG,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import TableSource
from saldo.sources.warehouse import Warehouse
from saldo.streaming.feed import follow_feed, has_full_key, filter_to_batch_accounts
from saldo.streaming.runner import (
    CATCH_UP,
    MICRO_BATCH,
    MicroBatch,
    Pace,
    accumulate,
    append_once,
    append_versions,
    start_foreach_batch,
    read_stream,
)

HOURLY_VOLUME = Table(
    "live",
    "hourly_volume",
    (
        Field("hour_start", TIMESTAMP, required=True),
        Field("currency_rk", BIGINT),
        Field("postings", BIGINT),
        Field("debet_total", AMOUNT_TOTAL),
        Field("debet_max", AMOUNT),
    ),
    key=("hour_start", "currency_rk"),
    bookkeeping=(MICRO_BATCH,),
    versioned_by=MICRO_BATCH.name,
)

POSTING_DELAYS = Table(
    "live",
    "posting_delays",
    (
        Field("oper_date", DATE, required=True),
        Field("postings", BIGINT),
        Field("backdated", BIGINT),
        Field("after_month_end", BIGINT),
        Field("max_delay_days", INT),
        Field("last_entered_at", TIMESTAMP),
    ),
    key=("oper_date",),
    bookkeeping=(MICRO_BATCH,),
    versioned_by=MICRO_BATCH.name,
)

SEEN_POSTINGS = Table(
    "live",
    "seen_postings",
    POSTING_FEED.fields,
    key=("posting_id",),
    partition_by=("oper_date",),
    bookkeeping=(MICRO_BATCH,),
)

DOUBLE_ENTRIES = Table(
    "live",
    "double_entries",
    (
        Field("posting_id", BIGINT, required=True),
        Field("previous_posting_id", BIGINT),
        Field("entered_at", TIMESTAMP),
        Field("previous_entered_at", TIMESTAMP),
    ),
    key=("posting_id",),
    bookkeeping=(MICRO_BATCH,),
    versioned_by=MICRO_BATCH.name,
)

LOAD_MILESTONES = Table(
    "live",
    "load_milestones",
    (
        Field("log_id", BIGINT),
        Field("table_name", TEXT),
        Field("action_date", TIMESTAMP),
    ),
    bookkeeping=(MICRO_BATCH,),
)

LOAD_STATUS = Table(
    "live",
    "load_status",
    (
        Field("log_id", BIGINT, required=True),
        Field("started_at", TIMESTAMP),
        Field("tables_finished", BIGINT),
        Field("tables_on_time", BIGINT),
        Field("status", TEXT),
    ),
    key=("log_id",),
    bookkeeping=(MICRO_BATCH,),
    versioned_by=MICRO_BATCH.name,
)


def watch_hourly_volume(
    warehouse: Warehouse,
    feed: str,
    pace: Pace = CATCH_UP,
    *,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Maintain :data:`HOURLY_VOLUME`, aggregated by entry hour and debit account currency."""
    warehouse.create([HOURLY_VOLUME])
    measures = {"postings": F.sum, "debet_total": F.sum, "debet_max": F.max}

    def process_batch(batch: MicroBatch) -> None:
        hourly_account_totals = (
            batch.rows.groupBy(
                utc_hour("entered_at").alias("hour_start"), "debet_account_rk"
            )
            .agg(
                F.count("*").alias("postings"),
                F.sum("debet_amount").alias("debet_total"),
                F.max("debet_amount").alias("debet_max"),
            )
            .withColumn("entered_on", utc_day("hour_start"))
        )
        (accounts,) = filter_to_batch_accounts(
            batch, (source or warehouse).read(ACCOUNTS)
        )
        account_versions = get_effective_accounts(accounts, "currency_rk")
        changes = (
            with_account(
                hourly_account_totals,
                account_versions,
                key="debet_account_rk",
                day="entered_on",
            )
            .groupBy(*HOURLY_VOLUME.key)
            .agg(*[agg_fn(name).alias(name) for name, agg_fn in measures.items()])
        )
        accumulate(
            warehouse, HOURLY_VOLUME, batch, batch.scratch.store(changes), measures
        )

    return follow_feed(
        warehouse, feed, "hourly_volume", pace, F.lit(True), process_batch
    )


def watch_delays(
    warehouse: Warehouse, feed: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain :data:`POSTING_DELAYS`, which tracks posting entry delays per business date."""
    warehouse.create([POSTING_DELAYS])
    measures = {
        **dict.fromkeys(("postings", "backdated", "after_month_end"), F.sum),
        **dict.fromkeys(("max_delay_days", "last_entered_at"), F.max),
    }

    def process_batch(batch: MicroBatch) -> None:
        entered_on = utc_day("entered_at")
        changes = batch.rows.groupBy("oper_date").agg(
            F.count("*").alias("postings"),
            F.count_if(entered_on > F.col("oper_date")).alias("backdated"),
            F.count_if(month_start(entered_on) > F.col("oper_date")).alias(
                "after_month_end"
            ),
            F.max(F.datediff(entered_on, "oper_date")).alias("max_delay_days"),
            F.max("entered_at").alias("last_entered_at"),
        )
        accumulate(
            warehouse, POSTING_DELAYS, batch, batch.scratch.store(changes), measures
        )

    return follow_feed(
        warehouse, feed, "delays", pace, F.col("oper_date").isNotNull(), process_batch
    )


def days_to_refresh(warehouse: Warehouse) -> DataFrame:
    """Return the delay metrics for business dates that have backdated postings."""
    return (
        warehouse.read(POSTING_DELAYS)
        .where("backdated > 0")
        .select(POSTING_DELAYS.columns)
    )


def double_entries(
    postings: DataFrame, within: timedelta, scratch: Scratch
) -> DataFrame:
    """Return postings that duplicate another one entered at most ``within`` earlier.

    Duplicates match on everything except the posting ID and entry time.
    """
    return (
        with_previous(postings, POSTINGS.columns, ["entered_at", "posting_id"], scratch)
        .where(
            seconds_between("previous.entered_at", "entered_at")
            <= within.total_seconds()
        )
        .select(
            "posting_id",
            F.col("previous.posting_id").alias("previous_posting_id"),
            "entered_at",
            F.col("previous.entered_at").alias("previous_entered_at"),
        )
    )


def watch_double_entries(
    warehouse: Warehouse,
    feed: str,
    pace: Pace = CATCH_UP,
    within: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain the duplicate posting alerts in :data:`DOUBLE_ENTRIES`.

    Each micro-batch rechecks the duplicates of its own postings, reading only their date
    partitions. A late duplicate can raise an alert or change an alert's previous posting, but
    never clears one, so append-only writes are sufficient.
    """
    warehouse.create([SEEN_POSTINGS, DOUBLE_ENTRIES])

    def process_batch(batch: MicroBatch) -> None:
        append_once(warehouse, SEEN_POSTINGS, batch, batch.rows)
        same_day_postings, _ = warehouse.affected_by(SEEN_POSTINGS, batch.rows)
        hashed_postings = same_day_postings.withColumn(
            "likeness", F.xxhash64(*POSTINGS.columns)
        )
        duplicate_hashes = (
            hashed_postings.groupBy("likeness")
            .agg(
                ((F.count("*") > 1) & (F.max(MICRO_BATCH.name) == batch.number)).alias(
                    "grew"
                )
            )
            .where("grew")
        )
        duplicate_candidates = skewed_join(
            hashed_postings,
            batch.scratch.store(duplicate_hashes),
            "likeness",
            "posting_id",
            how="left_semi",
        )
        alerts = double_entries(duplicate_candidates, within, batch.scratch)
        append_versions(warehouse, DOUBLE_ENTRIES, batch, alerts)

    return follow_feed(
        warehouse, feed, "double_entries", pace, has_full_key(), process_batch
    )


def watch_loads(
    warehouse: Warehouse, run_log_path: str, table_log_path: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain :data:`LOAD_STATUS` from the run log and the table log.

    A table's finish event may arrive before its run's start event, so all events are stored and
    each micro-batch recomputes the status for the range of run IDs it contains.
    """
    warehouse.create([LOAD_MILESTONES, LOAD_STATUS])
    run_events = load_logs.get_run_events(
        read_stream(warehouse.spark, run_log_path, RUN_LOG, pace),
        read_stream(warehouse.spark, table_log_path, TABLE_LOG, pace),
    )

    def process_batch(batch: MicroBatch) -> None:
        append_versions(warehouse, LOAD_MILESTONES, batch, batch.rows.distinct())
        # Run IDs increase over time, so a range filter lets the scan skip files from older runs.
        min_log_id, max_log_id = batch.rows.agg(
            F.min("log_id"), F.max("log_id")
        ).first()
        events_in_range = warehouse.read(LOAD_MILESTONES).where(
            F.col("log_id").between(min_log_id, max_log_id)
        )
        append_versions(
            warehouse, LOAD_STATUS, batch, load_logs.compute_run_status(events_in_range)
        )

    return start_foreach_batch(
        run_events, warehouse, "load_status", pace, process_batch
    )
