"""Incremental updates of postings, turnover, balances and Form 101 from the posting feed.

Each stream owns the tables it creates, so its writes never conflict with a batch job. All streams
count each posting exactly once, regardless of late, duplicate or out-of-order delivery.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.accounts import balance_change, side_code
from saldo.functions.dates import Period
from saldo.functions.money import sum_or_zero
from saldo.operators.keyed import union_all
from saldo.operators.versions import in_force_on
from saldo.plans.form101 import LINE_KEY, build_unrounded_lines, with_closing_balances
from saldo.plans.legs import explode_posting_legs
from saldo.plans.turnover import compute_exact_turnover, with_mart_amounts
from saldo.schemas import (
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    AMOUNT,
    AMOUNT_TOTAL,
    BALANCES,
    BIGINT,
    EXACT_ROUBLES,
    FORM101,
    FORM101_AMOUNTS,
    INT,
    POSTING_FEED,
    POSTINGS,
    RATES,
    TIMESTAMP,
    TURNOVER,
    Field,
    Table,
)
from saldo.sources.tables import OverlaySource, TableSource
from saldo.sources.warehouse import Warehouse
from saldo.streaming.feed import follow_feed, has_full_key, filter_to_batch_accounts
from saldo.streaming.runner import (
    CATCH_UP,
    MICRO_BATCH,
    MicroBatch,
    Pace,
    accumulate,
    append_once,
    versioned,
)

LIVE_POSTINGS = versioned(
    replace(POSTINGS, namespace="live").keeping(Field("feed_postings", BIGINT))
)

QUARANTINED_POSTINGS = Table(
    "live",
    "quarantined_postings",
    POSTING_FEED.fields,
    key=("posting_id",),
    bookkeeping=(MICRO_BATCH,),
)

# Adding to rounded amounts would accumulate error, so the exact sums are stored alongside them.
LIVE_TURNOVER = versioned(replace(TURNOVER, namespace="live")).keeping(
    Field("cre_exact", EXACT_ROUBLES), Field("deb_exact", EXACT_ROUBLES)
)

_EXACT_OPENING_BALANCE_COLUMNS = {
    f"bal_in_{part}": f"exact_in_{part}" for part in ("rub", "curr")
}
LIVE_FORM101 = replace(FORM101, namespace="live").keeping(
    *[Field(name, EXACT_ROUBLES) for name in _EXACT_OPENING_BALANCE_COLUMNS.values()]
)

LIVE_BALANCES = Table(
    "live",
    "account_balances",
    (
        Field("account_rk", BIGINT, required=True),
        Field("legs", BIGINT),
        Field("net_debit", AMOUNT_TOTAL),
        Field("balance", AMOUNT_TOTAL),
        Field("last_entered_at", TIMESTAMP),
    ),
    key=("account_rk",),
    bookkeeping=(Field("opening", AMOUNT), Field("a_p", INT), MICRO_BATCH),
    versioned_by=MICRO_BATCH.name,
)


def keep_postings(
    warehouse: Warehouse, feed: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain :data:`LIVE_POSTINGS` and quarantine postings with an incomplete key.

    The feed's totals for a key replace any existing row that did not come from the feed.
    """
    warehouse.create([LIVE_POSTINGS, QUARANTINED_POSTINGS])

    def process_batch(batch: MicroBatch) -> None:
        append_once(
            warehouse, QUARANTINED_POSTINGS, batch, batch.rows.where(~has_full_key())
        )
        changes = batch.rows.where(has_full_key()).select(
            *POSTINGS.columns, F.lit(1).alias("feed_postings")
        )
        measures = dict.fromkeys(
            ("credit_amount", "debet_amount", "feed_postings"), F.sum
        )
        accumulate(warehouse, LIVE_POSTINGS, batch, changes, measures)

    return follow_feed(warehouse, feed, "postings", pace, F.lit(True), process_batch)


def _filter_source_for_batch(source: TableSource, batch: MicroBatch) -> TableSource:
    (accounts,) = filter_to_batch_accounts(batch, source.read(ACCOUNTS))
    return OverlaySource(source, {ACCOUNTS: accounts})


def _accumulate_turnover(
    warehouse: Warehouse, table: Table, source: TableSource, batch: MicroBatch
) -> tuple[DataFrame, DataFrame]:
    changes = compute_exact_turnover(
        batch.rows, source.read(ACCOUNTS), source.read(RATES)
    )
    changes = batch.scratch.store(changes)
    measures = dict.fromkeys(("cre_exact", "deb_exact"), F.sum)
    return accumulate(warehouse, table, batch, changes, measures, with_mart_amounts)


def keep_turnover(
    warehouse: Warehouse,
    feed: str,
    pace: Pace = CATCH_UP,
    *,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Maintain :data:`LIVE_TURNOVER`, writing only the accounts and dates with new postings.

    Each posting is valued using the accounts and rates in ``source`` at processing time.
    """
    warehouse.create([LIVE_TURNOVER])

    def process_batch(batch: MicroBatch) -> None:
        _accumulate_turnover(
            warehouse,
            LIVE_TURNOVER,
            _filter_source_for_batch(source or warehouse, batch),
            batch,
        )

    return follow_feed(warehouse, feed, "turnover", pace, has_full_key(), process_batch)


def _apply_turnover_changes(
    report: DataFrame,
    source: TableSource,
    run_date: date,
    old_turnover: DataFrame,
    new_turnover: DataFrame,
) -> DataFrame:
    """Apply the turnover delta to the report and return its lines without closing balances."""
    negated_turnover = old_turnover.withColumns(
        {name: -F.col(name) for name in ("cre_amt_rub", "deb_amt_rub")}
    )
    source_without_balances = OverlaySource(
        source, {BALANCES: source.read(BALANCES).limit(0)}
    )
    line_deltas = build_unrounded_lines(
        source_without_balances, [run_date], union_all([new_turnover, negated_turnover])
    )
    opening_columns = [name for name in FORM101_AMOUNTS if name.startswith("bal_in")]
    amount_columns = [name for name in FORM101_AMOUNTS if name in line_deltas.columns]
    unrounded_report = report.withColumns(
        {
            name: F.col(exact_name)
            for name, exact_name in _EXACT_OPENING_BALANCE_COLUMNS.items()
        }
    )
    return (
        union_all([unrounded_report, line_deltas.drop(*opening_columns)])
        .groupBy("date_from", *LINE_KEY)
        .agg(*[F.sum(name).cast(EXACT_ROUBLES).alias(name) for name in amount_columns])
    )


def keep_form101(
    warehouse: Warehouse,
    feed: str,
    run_date: date,
    pace: Pace = CATCH_UP,
    *,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Maintain one month of :data:`LIVE_FORM101` using a dedicated turnover table.

    The report is fully rebuilt on every start from the current balances and accounts. Each
    micro-batch then applies only the change in rounded daily turnover for its own accounts.
    """
    source, month = source or warehouse, Period.month_of(run_date)
    query_name = f"form101_{run_date:%Y_%m}"
    turnover_table = replace(LIVE_TURNOVER, name=f"{query_name}_turnover")
    warehouse.create([turnover_table, LIVE_FORM101])

    def write_report(lines: DataFrame) -> None:
        exact_columns = {
            exact_name: F.col(name)
            for name, exact_name in _EXACT_OPENING_BALANCE_COLUMNS.items()
        }
        report = with_closing_balances(lines, F.last_day("date_from")).withColumns(
            exact_columns
        )
        warehouse.replace_days(LIVE_FORM101, report, [month.first])

    def rebuild_report() -> None:
        write_report(
            build_unrounded_lines(source, [run_date], warehouse.read(turnover_table))
        )

    rebuild_report()
    (last_batch_id,) = (
        warehouse.read_versions(turnover_table).agg(F.max(MICRO_BATCH.name)).first()
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_source = _filter_source_for_batch(source, batch)
        old_turnover, new_turnover = _accumulate_turnover(
            warehouse, turnover_table, batch_source, batch
        )
        if batch.number == last_batch_id:
            # This is a replay of an interrupted batch, so the report may already include part of it.
            rebuild_report()
        else:
            updated_lines = _apply_turnover_changes(
                warehouse.read(LIVE_FORM101),
                batch_source,
                run_date,
                old_turnover,
                new_turnover,
            )
            write_report(batch.scratch.store(updated_lines))

    predicate = has_full_key() & month.contains("oper_date")
    return follow_feed(warehouse, feed, query_name, pace, predicate, process_batch)


def keep_balances(
    warehouse: Warehouse,
    feed: str,
    first_day: date,
    pace: Pace = CATCH_UP,
    *,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Maintain :data:`LIVE_BALANCES`, starting from snapshots of the day before ``first_day``."""
    source, snapshot_date = source or warehouse, first_day - timedelta(days=1)
    warehouse.create([LIVE_BALANCES])
    measures = {
        **dict.fromkeys(("legs", "net_debit"), F.sum),
        **dict.fromkeys(("last_entered_at", "opening", "a_p"), F.max),
    }

    def with_balance(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "balance", F.col("opening") + balance_change(F.col("net_debit"))
        )

    def process_batch(batch: MicroBatch) -> None:
        balances, account_versions = filter_to_batch_accounts(
            batch, source.read(BALANCES), source.read(ACCOUNTS)
        )
        opening_balances = balances.where(F.col("on_date") == snapshot_date)
        accounts = in_force_on(account_versions, ACCOUNT_VERSIONS, first_day)
        signed_amount = F.when(F.col("is_debit"), F.col("amount")).otherwise(
            -F.col("amount")
        )
        changes = (
            explode_posting_legs(batch.rows)
            .groupBy("account_rk")
            .agg(
                F.count("*").alias("legs"),
                sum_or_zero(signed_amount).alias("net_debit"),
                F.max("entered_at").alias("last_entered_at"),
            )
            .join(
                opening_balances.selectExpr("account_rk", "balance_out AS opening"),
                "account_rk",
                "left",
            )
            .join(
                accounts.select("account_rk", side_code().alias("a_p")),
                "account_rk",
                "left",
            )
        )
        changes = batch.scratch.store(changes)
        accumulate(warehouse, LIVE_BALANCES, batch, changes, measures, with_balance)

    predicate = has_full_key() & (F.col("oper_date") >= first_day)
    return follow_feed(warehouse, feed, "balances", pace, predicate, process_batch)
