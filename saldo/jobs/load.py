"""Load extracts into the detail layer.

Tables load concurrently. Each table's files are parsed and validated once, and all accepted files
in a run are applied in a single rewrite of the affected partitions. Applying a file is idempotent,
so after an interruption it is always safe to retry anything the audit log does not show as finished.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.jobs import audit, deliveries, stale_days
from saldo.jobs.audit import (
    FILE_SCOPE,
    IGNORED,
    RUN_SCOPE,
    UNMATCHED_SCOPE,
    TABLE_SCOPE,
    RunLogger,
)
from saldo.jobs.config import DEFAULT_CONFIG, LoadMode, read_job
from saldo.operators.counting import RowCounter
from saldo.operators.keyed import union_all
from saldo.plans.extracts import (
    ValidatedExtracts,
    map_columns_by_header,
    validate_extracts,
    summarise_file_changes,
    get_rejected_lines,
)
from saldo.plans.load_logs import FAILED, FINISH, START
from saldo.schemas import DETAIL_TABLES, QUARANTINED_LINES, STALE_DAYS, Table
from saldo.session import run_concurrently
from saldo.sources.database import Database
from saldo.sources.extracts import (
    FILE_KEY_COLUMNS,
    decode_lines,
    describe_files,
    first_matching_pattern,
    is_landing_table,
    join_file_metadata,
    read_decoded_extracts,
    read_extracts,
    find_unmatched_files,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import OverlaySource, TableSource, create_literal_dataframe
from saldo.sources.warehouse import (
    Warehouse,
    rebalance_for_write,
    prune_to_matching_partitions,
)

# Upserts a table's accepted files and returns the dates of the rewritten partitions.
Upsert = Callable[[Warehouse, ValidatedExtracts], list[date]]


def _upsert(warehouse: Warehouse, checked: ValidatedExtracts) -> list[date]:
    return warehouse.merge(checked.table, checked.rows, checked.applied_to)


def _as_events(df: DataFrame, action: str, scope: str) -> DataFrame:
    return df.withColumns({"action_type": F.lit(action), "scope": F.lit(scope)})


def _split_by_dialect(
    lines_df: DataFrame,
    default_dialect: Dialect,
    file_dialects: Mapping[str, Dialect] | None,
) -> dict[Dialect, DataFrame]:
    """Split lines into one DataFrame per dialect, based on file name patterns."""
    if not file_dialects:
        return {default_dialect: lines_df}
    file_dialects = {**file_dialects, "*": file_dialects.get("*", default_dialect)}
    matched_pattern = first_matching_pattern(list(file_dialects))
    return {
        dialect: lines_df.where(
            matched_pattern.isin(
                [p for p in file_dialects if file_dialects[p] == dialect]
            )
        )
        for dialect in file_dialects.values()
    }


@dataclass
class _LoadContext:
    """State shared by all runs within one :func:`load_extracts` call."""

    warehouse: Warehouse
    files: DataFrame
    lines: Mapping[Dialect, DataFrame]
    tables: Sequence[Table]
    mode: LoadMode
    scratch: Scratch
    upsert: Upsert
    before_write: Callable[[ValidatedExtracts], None] | None
    after_write: Callable[[Table, int | None], None] | None
    checked: dict[Table, ValidatedExtracts] = field(default_factory=dict)
    days: dict[Table, set[date]] = field(default_factory=dict)

    def execute(self, run_logger: RunLogger, *extra_events: DataFrame) -> None:
        """Load the run's batch, or all files if the run has no batch number."""
        batch_filter = (
            F.lit(True)
            if run_logger.batch_no is None
            else F.col("batch_no") == run_logger.batch_no
        )
        run_logger.log(
            run_logger.events(START, RUN_SCOPE),
            run_logger.events(START, TABLE_SCOPE, self.tables),
            _as_events(self.files.where(batch_filter), START, FILE_SCOPE),
            *extra_events,
        )

        def load_table(table: Table) -> None:
            validated = self._check(table).where(batch_filter)
            if self.mode is LoadMode.QUARANTINE:
                rejected_df = union_all(
                    get_rejected_lines(lines_df.where(batch_filter), validated, dialect)
                    for dialect, lines_df in self.lines.items()
                )
                self.warehouse.replace_partitions(
                    QUARANTINED_LINES,
                    rejected_df.withColumn("run_id", F.lit(run_logger.run_id)),
                )
            self._write(validated, run_logger)
            outcomes_df = audit.outcome_events(
                validated.files.join(self.files, list(FILE_KEY_COLUMNS))
            )
            run_logger.log(run_logger.events(FINISH, TABLE_SCOPE, [table]), outcomes_df)

        try:
            run_concurrently(self.warehouse.spark, load_table, self.tables)
        except Exception:
            run_logger.log(run_logger.events(FAILED, RUN_SCOPE))
            raise
        failures_df = run_logger.so_far().where(F.col("action_type") == FAILED)
        run_logger.log(
            run_logger.events(FAILED if failures_df.count() else FINISH, RUN_SCOPE)
        )

    def _check(self, table: Table) -> ValidatedExtracts:
        """Validate all batches on first use and cache the result, so each file is parsed once."""
        if table not in self.checked:
            allow_invalid = self.mode is LoadMode.QUARANTINE
            validation_results = (
                validate_extracts(
                    lines_df,
                    table,
                    self.scratch,
                    tolerate_flaws=allow_invalid,
                    dialect=dialect,
                )
                for dialect, lines_df in self.lines.items()
            )
            self.checked[table] = reduce(ValidatedExtracts.union, validation_results)
        return self.checked[table]

    def _write(self, checked: ValidatedExtracts, run_logger: RunLogger) -> None:
        table = checked.table
        if self.before_write:
            self.before_write(checked)
        full_refresh = self.mode is LoadMode.REFRESH
        stale_days.mark_stale(self.warehouse, checked, full_refresh)
        deliveries.record_history(self.warehouse, checked, full_refresh)
        if full_refresh:
            self.warehouse.replace(table, checked.latest_rows())
        else:
            self.days.setdefault(table, set()).update(
                self.upsert(self.warehouse, checked)
            )
        if self.after_write:
            self.after_write(table, run_logger.batch_no)


def load_extracts(
    warehouse: Warehouse,
    extracts_path: str,
    tables: Sequence[Table] = DETAIL_TABLES,
    *,
    job: str = "load",
    mode: LoadMode = LoadMode.UPSERT,
    dialect: Dialect = DEFAULT_DIALECT,
    file_dialects: Mapping[str, Dialect] | None = None,
    by_header: bool = False,
    run_per_batch: bool = False,
    resume: bool = False,
    upsert: Upsert = _upsert,
    before_write: Callable[[ValidatedExtracts], None] | None = None,
    after_write: Callable[[Table, int | None], None] | None = None,
) -> dict[Table, list[date]]:
    """Validate the extracts at ``extracts_path`` and load the accepted files into their tables.

    Rejected files are skipped without stopping the load; they and their run are logged as failed.
    Files that match no table are also logged. Turnover days invalidated by the load are marked
    stale through :mod:`saldo.jobs.stale_days`.

    Each file is parsed with the first entry in ``file_dialects`` whose glob pattern matches its
    full name, falling back to ``dialect``.

    Fields map to columns by position, or by name with ``by_header``. With ``run_per_batch``, each
    batch is logged as a separate run. With ``resume``, only the files from
    :func:`audit.get_pending_files` are loaded and any unfinished run is continued. The
    ``before_write`` and ``after_write`` hooks run around each table's ``upsert``, in its thread.

    Returns the upserted partition dates for each date-partitioned table.
    """
    if mode is LoadMode.REFRESH and (run_per_batch or resume):
        raise ValueError(
            "a refresh replaces the table, so it needs all of its files in one run"
        )
    if warehouse.exists(STALE_DAYS):
        warehouse.create([STALE_DAYS])
    with Scratch(warehouse.spark) as scratch:
        lines_df = read_extracts(extracts_path, scratch, tables)
        files_df = scratch.store(describe_files(lines_df))
        unfinished_runs = audit.unfinished_runs(warehouse, job) if resume else {}
        if resume:
            files_df = audit.get_pending_files(warehouse, files_df, scratch)
            lines_df = join_file_metadata(lines_df, files_df, "left_semi")

        batches: list[int | None] = [None]
        if run_per_batch:
            pending_batches = {
                row.batch_no for row in files_df.select("batch_no").distinct().collect()
            }
            batches = sorted(pending_batches | (unfinished_runs.keys() - {None}))
        lines_by_dialect = {}
        for file_dialect, dialect_df in _split_by_dialect(
            lines_df, dialect, file_dialects
        ).items():
            dialect_df = decode_lines(
                dialect_df, scratch, file_dialect.encoding, files_df
            )
            if by_header:
                dialect_df = map_columns_by_header(
                    dialect_df, tables, scratch, file_dialect
                )
            lines_by_dialect[file_dialect] = dialect_df
        extra_events = []
        if not is_landing_table(extracts_path):
            unmatched_df = find_unmatched_files(warehouse.spark, extracts_path, tables)
            extra_events.append(_as_events(unmatched_df, IGNORED, UNMATCHED_SCOPE))
        hooks = (upsert, before_write, after_write)
        context = _LoadContext(
            warehouse, files_df, lines_by_dialect, tables, mode, scratch, *hooks
        )
        for batch_no in batches:
            context.execute(
                RunLogger(warehouse, job, batch_no, unfinished_runs.get(batch_no)),
                *extra_events,
            )
            extra_events = []
    return {table: sorted(context.days.get(table, ())) for table in tables}


def run_configured_load(
    warehouse: Warehouse,
    extracts_path: str,
    job: str,
    config_path: Path | str = DEFAULT_CONFIG,
    *,
    resume: bool = False,
) -> list[date]:
    """Load the table that the configuration file references or declares for ``job``.

    A declared table is created if it does not exist. Returns the upserted partition dates.
    """
    load_job = read_job(job, config_path, warehouse)
    days_by_table = load_extracts(
        warehouse.open([load_job.table]),
        extracts_path,
        [load_job.table],
        job=job,
        mode=load_job.mode,
        dialect=load_job.dialect,
        file_dialects=load_job.file_dialects,
        by_header=load_job.by_header,
        resume=resume,
    )
    return days_by_table[load_job.table]


def load_and_summarise(
    warehouse: Warehouse, extracts_path: str, tables: Sequence[Table] = DETAIL_TABLES
) -> DataFrame:
    """Load all extracts in one run and return file, row and change counts per table.

    Changes are counted during the write, so the existing rows are joined only once.
    """
    summaries = []

    def upsert_and_count(
        warehouse: Warehouse, checked: ValidatedExtracts
    ) -> list[date]:
        table, counters = checked.table, []

        def merge_and_count(existing_df: DataFrame) -> DataFrame:
            merged_df = rebalance_for_write(table, checked.compared_with(existing_df))
            counters.append(
                RowCounter(
                    merged_df, inserted=F.col("inserted"), changed=F.col("changed")
                )
            )
            return counters[0].rows

        days = warehouse.merge(table, checked.rows, merge_and_count, regroup=False)
        inserted, changed = (
            sum(c.total(metric) for c in counters) for metric in ("inserted", "changed")
        )
        file_status_df = checked.files.select("accepted")
        flags_df = union_all(
            [file_status_df, warehouse.read(table).select(F.lit(True).alias("row"))]
        )
        summary_df = flags_df.agg(
            F.count_if("accepted").alias("files_loaded"),
            F.count_if(~F.col("accepted")).alias("files_rejected"),
            F.count("row").alias("rows_after"),
            (F.count("row") - inserted).alias("rows_before"),
            F.lit(changed).alias("rows_changed"),
        )
        summaries.append({"table_name": table.name, **summary_df.first().asDict()})
        return days

    load_extracts(warehouse, extracts_path, tables, upsert=upsert_and_count)
    return create_literal_dataframe(
        warehouse.spark,
        summaries,
        "table_name string, files_loaded bigint, files_rejected bigint, "
        "rows_before bigint, rows_after bigint, rows_changed bigint",
    )


def _validate_all_extracts(
    extracts_path: str, scratch: Scratch
) -> list[ValidatedExtracts]:
    lines_df = read_decoded_extracts(extracts_path, scratch)
    return run_concurrently(
        scratch.spark, lambda t: validate_extracts(lines_df, t, scratch), DETAIL_TABLES
    )


def load_into_database(
    warehouse: Warehouse, extracts_path: str, database: Database, scratch: Scratch
) -> DataFrame:
    """Upsert accepted extracts into a database's detail tables, using the warehouse only for logs.

    All files are validated before anything is written, and each table is loaded in a single
    transaction. The load is idempotent. Returns each file with its ``accepted`` flag.
    """
    validation_results = _validate_all_extracts(extracts_path, scratch)
    for validated in validation_results:
        with audit.logged(warehouse, "load_database", validated.table) as outcome:
            latest_df = scratch.store(validated.latest_rows())
            database.create_keyed(validated.table)
            database.append(validated.table, latest_df, replace_keys=True)
            outcome.row_count = latest_df.count()
    return union_all(validated.files for validated in validation_results)


def simulate_load(
    source: TableSource, extracts_path: str, scratch: Scratch
) -> TableSource:
    """Return a view of the detail layer with the extracts applied, without modifying any table."""
    validation_results = _validate_all_extracts(extracts_path, scratch)
    return OverlaySource(
        source,
        {v.table: v.applied_to(source.read(v.table)) for v in validation_results},
    )


def dry_run(source: TableSource, extracts_path: str, scratch: Scratch) -> DataFrame:
    """Report whether each file would be accepted and what it would change, without loading it."""

    def summarise_changes(checked: ValidatedExtracts) -> DataFrame:
        existing_df, _ = prune_to_matching_partitions(
            checked.table, source.read(checked.table), checked.rows
        )
        return summarise_file_changes(checked, existing_df)

    return union_all(
        map(summarise_changes, _validate_all_extracts(extracts_path, scratch))
    )
