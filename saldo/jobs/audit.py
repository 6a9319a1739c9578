"""Append-only audit log of warehouse job runs, their timing and their outcomes.

Each event belongs to a run and is scoped to the whole run, a table or a file. The log is backed by
a :class:`Journal`: events logged together are committed atomically, and any number of jobs can
write concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import sum_or_zero
from saldo.operators.keyed import join_null_safe, last_per_key, union_all
from saldo.plans.load_logs import FAILED, FINISH, START
from saldo.schemas import EVENTS, SEGMENT, Table
from saldo.sources.extracts import FILE_KEY_COLUMNS, FILE_ORDER_COLUMNS
from saldo.sources.journal import Journal
from saldo.sources.scratch import Scratch
from saldo.sources.tables import create_literal_dataframe
from saldo.sources.warehouse import Warehouse

RUN_SCOPE = "run"
TABLE_SCOPE = "table"
FILE_SCOPE = "file"
# Scope for extract files whose names do not match any table.
UNMATCHED_SCOPE = "stray"
IGNORED = "ignored"
# Action logged for a loaded file when its batch is rolled back.
WITHDRAWN = "withdrawn"

_EVENT_KEY = ("run_id", "scope", *FILE_KEY_COLUMNS, "digest", "path", "action_type")


class RunLogger:
    """Writes audit events for a single run. Pass the id of an unfinished run to resume it."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        batch_no: int | None = None,
        run_id: str | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._continued = run_id is not None
        self._one_at_a_time = Lock()
        self.job = job
        self.batch_no = batch_no
        self.run_id = run_id or str(uuid4())

    def events(
        self, action: str, scope: str, tables: Sequence[Table | None] = (None,)
    ) -> DataFrame:
        """Build one event per table or, by default, a single event with no table."""
        common_fields = {
            "scope": scope,
            "action_type": action,
            "batch_no": self.batch_no,
        }
        rows = [
            {**common_fields, "table_name": table and table.name} for table in tables
        ]
        return create_literal_dataframe(self._warehouse.spark, rows, EVENTS.schema)

    def log(self, events_df: DataFrame, *other_dfs: DataFrame) -> None:
        """Append :meth:`events` with run metadata. A resumed run skips events already logged."""
        enriched_df = union_all([events_df, *other_dfs]).withColumns(
            {
                "run_id": F.lit(self.run_id),
                "job": F.lit(self.job),
                "action_time": F.current_timestamp(),
            }
        )
        journal = Journal(self._warehouse, EVENTS)
        if not self._continued:
            journal.add(enriched_df)
            return
        # An append may trigger compaction, which would remove files another thread is reading.
        with self._one_at_a_time:
            journal.add(
                join_null_safe(enriched_df, self.so_far(), _EVENT_KEY, "left_anti")
            )

    def so_far(self) -> DataFrame:
        """Return the events already logged for this run."""
        return self._warehouse.read(EVENTS).where(F.col("run_id") == self.run_id)


@dataclass
class JobOutcome:
    """Metrics that a job reports in its finish event."""

    row_count: int | None = None


@contextmanager
def logged(
    warehouse: Warehouse, job: str, table: Table, batch_no: int | None = None
) -> Iterator[JobOutcome]:
    """Log the enclosed block as a separate run: a start event, then a finish or failure event."""
    run_logger = RunLogger(warehouse, job, batch_no)
    outcome = JobOutcome()
    run_logger.log(run_logger.events(START, RUN_SCOPE, [table]))
    try:
        yield outcome
    except Exception:
        run_logger.log(run_logger.events(FAILED, RUN_SCOPE, [table]))
        raise
    row_count = F.lit(outcome.row_count).cast("bigint")
    run_logger.log(
        run_logger.events(FINISH, RUN_SCOPE, [table]).withColumn("row_count", row_count)
    )


def unfinished_runs(warehouse: Warehouse, job: str) -> dict[int | None, str]:
    """Map each batch to the id of the job's latest run that started but logged no outcome."""
    runs_df = (
        warehouse.read(EVENTS)
        .where((F.col("job") == job) & (F.col("scope") == RUN_SCOPE))
        .groupBy("batch_no", "run_id")
        .agg(F.min("action_time").alias("started"), F.count("*").alias("events"))
        .where(F.col("events") == 1)
        .groupBy("batch_no")
        .agg(F.max_by("run_id", "started"))
    )
    return dict(runs_df.collect())


def file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the events recording that an extract file was loaded, rejected or withdrawn."""
    events_df = warehouse.read(EVENTS)
    return events_df.where(
        (F.col("scope") == FILE_SCOPE) & (F.col("action_type") != START)
    )


def withdrawal_events(
    warehouse: Warehouse, batch_no: int, tables: Sequence[Table]
) -> DataFrame:
    """Build a withdrawal event for each file in the batch that is currently logged as loaded."""
    table_filter = F.col("table_name").isin([table.name for table in tables])
    outcomes_df = file_outcomes(warehouse).where(
        table_filter & (F.col("batch_no") == batch_no)
    )
    return (
        last_per_key(outcomes_df, FILE_KEY_COLUMNS, ["action_time"])
        .where(F.col("action_type") == FINISH)
        .select(
            "scope", *FILE_KEY_COLUMNS, "digest", F.lit(WITHDRAWN).alias("action_type")
        )
        .to(EVENTS.schema)
    )


def get_pending_files(
    warehouse: Warehouse, files_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the files in ``files_df`` that an incremental load needs to match a full load.

    These are files with no logged outcome for their current ``digest``, plus loaded files that
    must be replayed because a file that sorts before them arrived late, in this or an earlier run.
    """
    latest_outcome = F.max(F.struct("action_time", "action_type", "digest")).alias(
        "last"
    )
    is_present = F.col("digest").isNotNull()
    was_loaded = F.col("last.action_type") == FINISH
    is_new = is_present & ~F.col("digest").eqNullSafe(F.col("last.digest"))
    loaded_at = F.when(was_loaded, F.col("last.action_time"))
    file_order_window = Window.partitionBy("table_name").orderBy(*FILE_ORDER_COLUMNS)
    is_out_of_order = F.col("after_new") | (
        F.max(loaded_at).over(file_order_window) > loaded_at
    )
    pending_df = scratch.store(
        file_outcomes(warehouse)
        .join(files_df.select("table_name").distinct(), "table_name", "left_semi")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(latest_outcome)
        .join(files_df, list(FILE_KEY_COLUMNS), "full")
        .withColumn("after_new", F.bool_or(is_new).over(file_order_window))
        .withColumn("due", is_new | (was_loaded & is_out_of_order))
        .where(F.col("due") & (is_present | F.col("after_new")))
        .select(files_df.columns)
    )
    if missing_file := pending_df.where(~is_present).first():
        file_name = "-".join(str(missing_file[column]) for column in FILE_KEY_COLUMNS)
        raise FileNotFoundError(
            f"{file_name} must be applied again after a late file; put it back"
        )
    return pending_df


def to_legacy_logs(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert load events to the ``logs_total`` and ``logs_tables`` schemas for legacy reports.

    Sequential ids would require a global counter, so each event's timestamp in microseconds is
    used as its id.
    """
    event_id = F.unix_micros("action_time")
    action_date = F.col("action_time").alias("action_date")
    # Only load runs have a null table_name; all other jobs log their target table.
    run_events_df = events_df.where(
        (F.col("scope") == RUN_SCOPE) & F.isnull("table_name")
    )
    start_events_df = run_events_df.where(F.col("action_type") == START)
    table_events_df = events_df.where(F.col("scope") == TABLE_SCOPE).join(
        start_events_df.select("run_id", event_id.alias("process_log_id")), "run_id"
    )
    return (
        run_events_df.select(event_id.alias("log_id"), action_date, "action_type"),
        table_events_df.select(
            "table_name", action_date, "action_type", "process_log_id"
        ),
    )


def from_legacy_logs(run_log_df: DataFrame, table_log_df: DataFrame) -> DataFrame:
    """Convert all ``logs_total`` and ``logs_tables`` rows to events for migration to the audit log.

    The legacy logs identify a run by the id of its start row, so the run's other ``logs_total``
    rows get a null ``run_id``.
    """
    action_cols = ["action_type", F.col("action_date").alias("action_time")]
    run_events_df = run_log_df.select(
        F.when(F.col("action_type") == START, F.col("log_id").cast("string")).alias(
            "run_id"
        ),
        F.lit(RUN_SCOPE).alias("scope"),
        *action_cols,
    )
    table_events_df = table_log_df.select(
        F.col("process_log_id").cast("string").alias("run_id"),
        F.lit(TABLE_SCOPE).alias("scope"),
        "table_name",
        *action_cols,
    )
    return (
        union_all([run_events_df, table_events_df])
        .to(EVENTS.schema)
        .fillna({SEGMENT.name: 0})
    )


def load_statistics(warehouse: Warehouse) -> DataFrame:
    """Aggregate the audit log's file, row and accepted/rejected line counts by batch and table."""
    return (
        file_outcomes(warehouse)
        .groupBy("batch_no", "table_name")
        .agg(
            F.count_if(F.col("action_type") == FINISH).alias("files_loaded"),
            F.count_if(F.col("action_type") == FAILED).alias("files_rejected"),
            sum_or_zero("row_count").alias("rows_applied"),
            sum_or_zero("lines_used").alias("lines_used"),
            sum_or_zero("lines_refused").alias("lines_refused"),
        )
    )


def outcome_events(files_df: DataFrame) -> DataFrame:
    """Build a finish or failure event, with counts, for each validated file."""
    is_accepted = F.col("accepted")
    return files_df.select(
        F.lit(FILE_SCOPE).alias("scope"),
        "batch_no",
        "table_name",
        "file_id",
        "digest",
        F.when(is_accepted, FINISH).otherwise(FAILED).alias("action_type"),
        F.when(is_accepted, F.col("row_count")).alias("row_count"),
        F.when(is_accepted, F.col("sound_lines")).otherwise(0).alias("lines_used"),
        (
            F.col("flawed_lines")
            + F.when(is_accepted, 0).otherwise(F.col("sound_lines"))
        ).alias("lines_refused"),
    )
