"""Queries that load pending extracts into copies of the detail tables and manage the warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.money import sum_or_zero
from saldo.jobs import audit
from saldo.jobs.config import LoadMode
from saldo.jobs.deliveries import keep_history, withdraw
from saldo.jobs.extract_files import unpack_landing_table
from saldo.jobs.load import (
    dry_run,
    load_and_summarise,
    load_extracts,
    run_configured_load,
)
from saldo.operators.keyed import union_all
from saldo.plans.load_logs import FINISH
from saldo.queries.trial import Sandbox
from saldo.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    DETAIL_TABLES,
    EVENTS,
    LINEAGE_FIELDS,
    POSTINGS,
    QUARANTINED_LINES,
    RATES,
    Table,
)
from saldo.session import run_concurrently
from saldo.sources.extracts import FILE_KEY_COLUMNS, read_extracts
from saldo.sources.tables import create_literal_dataframe


def _load_and_read_table(
    spark: SparkSession, data_dir: str, job_name: str, table: Table
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(table)
    run_configured_load(warehouse, sandbox.extracts, job_name)
    return warehouse.read(table)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load balances in a logged run and return the table."""
    return _load_and_read_table(spark, data_dir, "balances", BALANCES)


def load_balances_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load balances, mapping columns by each file's header, and return the table."""
    return _load_and_read_table(spark, data_dir, "balances_by_header", BALANCES)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings in a logged run, summing each file's lines by key, and return the table."""
    return _load_and_read_table(spark, data_dir, "postings", POSTINGS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account versions in a logged run and return the table."""
    return _load_and_read_table(spark, data_dir, "accounts", ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load currencies from UTF-8 and CP866 files in a logged run and return the table."""
    return _load_and_read_table(spark, data_dir, "currencies", CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exchange rates in a logged run and return the table.

    Identical rows are deduplicated; files with conflicting rows for a key are rejected.
    """
    return _load_and_read_table(spark, data_dir, "exchange_rates", RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart of accounts in a logged run and return the table."""
    return _load_and_read_table(spark, data_dir, "ledger_accounts", CHART_OF_ACCOUNTS)


def full_refresh_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the balance table with its extracts and return the result."""
    return _load_and_read_table(spark, data_dir, "balances_from_scratch", BALANCES)


def load_postings_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, quarantining invalid lines, and return the table with source file lineage."""
    sandbox = Sandbox(spark, data_dir)
    table = POSTINGS.keeping(*LINEAGE_FIELDS)
    warehouse = sandbox.warehouse_with_copies(table).create([QUARANTINED_LINES])
    load_extracts(warehouse, sandbox.extracts, [table], mode=LoadMode.QUARANTINE)
    return warehouse.read(table).drop("source_batch_no")


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables in one logged run and count files, rows and changes per table."""
    sandbox = Sandbox(spark, data_dir)
    return load_and_summarise(
        sandbox.warehouse_with_copies(*DETAIL_TABLES), sandbox.extracts
    )


def load_extract_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the extract files from the landing table and load the six tables from them."""
    sandbox = Sandbox(spark, data_dir)
    extract_dir = sandbox.scratch.path("delivered")
    unpack_landing_table(sandbox.extracts, extract_dir, sandbox.scratch)
    return load_and_summarise(
        sandbox.warehouse_with_copies(*DETAIL_TABLES), extract_dir
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending file would load, with its insert, update and unchanged counts."""
    sandbox = Sandbox(spark, data_dir)
    return dry_run(sandbox, sandbox.extracts, sandbox.scratch)


def load_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch in a separate run and return the run-level and file-level audit events."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse_with_copies(*DETAIL_TABLES)
    load_extracts(warehouse, sandbox.extracts, run_per_batch=True)
    events = warehouse.read(EVENTS).where(F.col("scope") != audit.TABLE_SCOPE)
    return events.select(
        "batch_no",
        "table_name",
        "file_id",
        "action_type",
        "row_count",
        "run_id",
        "action_time",
    )


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts into a new warehouse and summarise its audit log per batch and table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*DETAIL_TABLES)
    load_extracts(warehouse, sandbox.extracts)
    return audit.load_statistics(warehouse)


def withdraw_delivery(
    spark: SparkSession, data_dir: str, batch_no: int = 2
) -> DataFrame:
    """Load all batches, roll back ``batch_no`` and return the outcome for its rows."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = keep_history(sandbox.warehouse_with_copies(*DETAIL_TABLES))
    load_extracts(warehouse, sandbox.extracts)
    return withdraw(warehouse, batch_no, sandbox.scratch)


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``Exception`` handlers, so no failure is logged."""


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during a load, resume the load and report each file's outcome.

    The crash occurs in the second batch at the worst-case point: after the postings are written
    but before the write is logged. ``rows_current`` is counted from the final tables; the other
    metrics come from the audit log.
    """
    sandbox = Sandbox(spark, data_dir)
    tables = [table.keeping(*LINEAGE_FIELDS) for table in DETAIL_TABLES]
    warehouse = sandbox.warehouse_with_copies(*tables)
    batches = (
        read_extracts(sandbox.extracts, sandbox.scratch).select("batch_no").distinct()
    )
    (crash_batch_no,) = (
        batches.orderBy("batch_no").limit(2).agg(F.max("batch_no")).first()
    )

    def simulate_crash(table: Table, batch_no: int | None) -> None:
        if table.name == POSTINGS.name and batch_no == crash_batch_no:
            raise _SimulatedCrash

    options = {"run_per_batch": True, "resume": True}
    with suppress(_SimulatedCrash):
        load_extracts(
            warehouse, sandbox.extracts, tables, **options, after_write=simulate_crash
        )
    load_extracts(warehouse, sandbox.extracts, tables, **options)

    current_row_counts = union_all(
        warehouse.read(table)
        .groupBy("source_batch_no", "source_file_id", F.lit(table.name))
        .count()
        .toDF(*FILE_KEY_COLUMNS, "rows_current")
        for table in tables
    )
    finish_count = F.count_if(F.col("action_type") == FINISH)
    return (
        audit.file_outcomes(warehouse)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.when(finish_count > 0, "loaded").otherwise("rejected").alias("status"),
            sum_or_zero("row_count").alias("rows_applied"),
            finish_count.alias("finish_events"),
        )
        .join(current_row_counts, list(FILE_KEY_COLUMNS), "left")
        .fillna(0, ["rows_current"])
        .select(
            *FILE_KEY_COLUMNS, "status", "rows_applied", "rows_current", "finish_events"
        )
    )


def warehouse_create_reset_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate, truncate and drop a warehouse, describing detail tables after each step."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.empty_warehouse()
    commands = {
        "created": warehouse.create,
        "filled": lambda: sandbox.copy_into(warehouse, *DETAIL_TABLES),
        "emptied": warehouse.truncate,
        "dropped": warehouse.drop,
    }

    def describe_table(table: Table) -> dict[str, object]:
        state = {"table_name": table.name, "table_exists": warehouse.exists(table)}
        if state["table_exists"]:
            df = spark.table(warehouse.name(table))
            state.update(
                column_names=",".join(sorted(df.columns)), row_count=df.count()
            )
        return state

    records = []
    for stage, command in commands.items():
        command()
        table_states = run_concurrently(spark, describe_table, DETAIL_TABLES)
        records += [{"stage": stage, **state} for state in table_states]
    return create_literal_dataframe(
        spark,
        records,
        "stage string, table_name string, table_exists boolean, column_names string, "
        "row_count bigint",
    )
