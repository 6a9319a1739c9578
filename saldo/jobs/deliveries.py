"""Roll back a bad batch from the detail layer.

An upsert discards the rows it overwrites, so history must be enabled with :func:`keep_history`
before the batch is loaded. Every later load then records its rows in a table in the ``history``
namespace before applying them. A rollback needs only that history, not the source files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from saldo.jobs import audit, stale_days
from saldo.operators.keyed import union_all
from saldo.plans.deliveries import (
    is_from_batch,
    extend_history,
    find_rollback_rows,
    build_rollback_report,
)
from saldo.plans.extracts import ValidatedExtracts
from saldo.schemas import DETAIL_TABLES, LINEAGE_FIELDS, Table
from saldo.session import run_concurrently
from saldo.sources.scratch import Scratch
from saldo.sources.warehouse import Warehouse

WITHDRAWAL = "withdraw_delivery"


def history_of(table: Table) -> Table:
    """Return the history table for a detail table, with the same partitioning."""
    return replace(table, namespace="history", bookkeeping=LINEAGE_FIELDS)


def keep_history(
    warehouse: Warehouse, tables: Sequence[Table] = DETAIL_TABLES
) -> Warehouse:
    """Enable history for ``tables`` so that later loads, in any session, can be rolled back."""
    return warehouse.open(map(history_of, tables))


def record_history(
    warehouse: Warehouse, validated: ValidatedExtracts, full_refresh: bool = False
) -> None:
    """Record extracts in the history table, if there is one, before an upsert or full refresh."""
    history_table = history_of(validated.table)
    if not warehouse.holds(history_table):
        return
    warehouse.create([history_table])
    if full_refresh:
        warehouse.replace(history_table, validated.sourced_rows())
    else:
        existing_df, _ = warehouse.affected_by(validated.table, validated.rows)
        warehouse.merge(
            history_table,
            validated.rows,
            lambda df: extend_history(df, existing_df, validated),
        )


def _withdraw_from_table(
    warehouse: Warehouse, table: Table, batch_no: int, scratch: Scratch
) -> DataFrame:
    """Roll back a batch in one table. History is pruned last so an interrupted run can be retried."""
    history_table = history_of(table)
    warehouse.create([table, history_table])
    batch_keys_df = scratch.store(
        warehouse.read(history_table).where(is_from_batch(batch_no)).select(*table.key)
    )
    affected_history_df, _ = warehouse.affected_by(history_table, batch_keys_df)
    rollback_df = scratch.store(
        find_rollback_rows(affected_history_df, table, batch_no)
    )
    restored_df = rollback_df.where("restored IS NOT NULL").select(
        *table.key, "restored.*"
    )

    def apply_rollback(existing_df: DataFrame) -> DataFrame:
        unaffected_df = existing_df.join(rollback_df, table.match_key, "left_anti")
        return unaffected_df.unionByName(restored_df.select(existing_df.columns))

    stale_days.mark_stale_for_withdrawal(
        warehouse, table, rollback_df.select(*table.key, "withdrawn.*"), restored_df
    )
    warehouse.prune(table, rollback_df, apply_rollback)
    warehouse.prune(
        history_table, batch_keys_df, lambda df: df.where(~is_from_batch(batch_no))
    )
    return rollback_df


def withdraw(
    warehouse: Warehouse,
    batch_no: int,
    scratch: Scratch,
    tables: Sequence[Table] = DETAIL_TABLES,
) -> DataFrame:
    """Roll back a batch as if it had never been loaded, preserving changes from later batches.

    Returns each key whose current row came from the batch, with its ``outcome``: ``removed``,
    ``restored`` to an earlier version, or ``same`` if that version is identical. Only the date
    partitions of those keys are rewritten, and affected turnover days are marked stale. The
    rollback is idempotent.

    The audit log marks the batch's files as withdrawn, so a resumed load skips them until their
    content changes. Any other load applies all the files it is given.
    """
    if missing := [
        table.name for table in tables if not warehouse.holds(history_of(table))
    ]:
        raise ValueError(f"the warehouse keeps no history of {', '.join(missing)}")

    def roll_back_table(table: Table) -> DataFrame:
        with audit.logged(warehouse, WITHDRAWAL, table, batch_no) as outcome:
            rollback_df = _withdraw_from_table(warehouse, table, batch_no, scratch)
            outcome.row_count = rollback_df.count()
        return build_rollback_report(rollback_df, table)

    reports = run_concurrently(warehouse.spark, roll_back_table, tables)
    run_logger = audit.RunLogger(warehouse, WITHDRAWAL, batch_no)
    run_logger.log(audit.withdrawal_events(warehouse, batch_no, tables))
    return union_all(reports)
