"""The command line: ``python -m saldo --help``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saldo import queries
from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.jobs import (
    corrections,
    entry_lists,
    exchange,
    extract_files,
    load,
    marts,
    month_end,
)
from saldo.jobs.config import DEFAULT_CONFIG
from saldo.jobs.deliveries import keep_history, withdraw
from saldo.plans import extracts, profiling
from saldo.schemas import (
    DETAIL_TABLES,
    EVENTS,
    WAREHOUSE_TABLES,
    Table,
    get_detail_table,
)
from saldo.session import local_mode_settings, start_session
from saldo.sources.database import Database
from saldo.sources.extracts import read_decoded_extracts
from saldo.sources.scratch import Scratch
from saldo.sources.warehouse import Warehouse
from saldo.streaming import ledger, monitors
from saldo.streaming.extracts import watch_extracts
from saldo.streaming.runner import Pace

Query = Callable[[SparkSession, str], DataFrame]
Action = Callable[[SparkSession, Namespace], object]
AddCommand = Callable[..., ArgumentParser]

_MAX_DISPLAY_ROWS = 50

_KEYED_TABLES = {table.name: table for table in WAREHOUSE_TABLES if table.key}

_FEED_STREAMS = {
    "postings": ledger.keep_postings,
    "turnover": ledger.keep_turnover,
    "hourly-volume": monitors.watch_hourly_volume,
    "delays": monitors.watch_delays,
    "double-entries": monitors.watch_double_entries,
}
_DATED_FEED_STREAMS = {"form101": ledger.keep_form101, "balances": ledger.keep_balances}


def available_queries() -> dict[str, Query]:
    """The ready-made queries by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(entry.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = function
    return dict(sorted(found.items()))


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix).open()


def _read_database_config(spark: SparkSession, args: Namespace) -> Database:
    """The connection comes from a file, which keeps its password off the command line."""
    properties = tomllib.loads(args.connection.read_text(encoding="utf-8"))
    return Database(spark, properties.pop("url"), properties)


def _selected_tables(args: Namespace) -> list[Table]:
    return [
        table
        for table in WAREHOUSE_TABLES
        if not args.table or table.name in args.table
    ]


# Each command is named after its function, whose docstring is its help.


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create the namespaces and tables, and complete writes that were stopped."""
    _warehouse(spark, args).create(_selected_tables(args))


def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Remove all rows of the tables."""
    _warehouse(spark, args).truncate(_selected_tables(args))


def _drop(spark: SparkSession, args: Namespace) -> None:
    """Remove the tables and their namespaces."""
    _warehouse(spark, args).drop(_selected_tables(args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables in few files, while no job writes to them."""
    warehouse = _warehouse(spark, args)
    for table in _selected_tables(args):
        warehouse.compact(table)


def _log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the warehouse's log, newest first."""
    return _warehouse(spark, args).read(EVENTS).sort("action_time", ascending=False)


def _add_maintenance_commands(command: AddCommand) -> None:
    names = [table.name for table in WAREHOUSE_TABLES]
    for action in (_create, _truncate, _drop, _compact):
        command(action, "warehouse").add_argument(
            "--table", action="append", choices=names
        )
    command(_log, "warehouse")


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile extracts against their keys."""
    keys = {table: table.key for table in DETAIL_TABLES}
    for name, columns in args.key or ():
        keys[get_detail_table(name)] = columns.split(",")
    return profiling.profile_keys(
        read_decoded_extracts(args.extracts, Scratch(spark)), keys
    )


def _dialect_from_args(args: Namespace) -> Dialect:
    return Dialect(
        args.delimiter, args.encoding, tuple(args.date_format), args.row_numbers
    )


def _profile_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile any delimited file by the columns in its header."""
    return extract_files.profile_file(
        args.file, Scratch(spark), args.key, _dialect_from_args(args)
    )


def _profile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the columns, types and possible keys of each of many delimited files."""
    return extract_files.profile_files(
        args.files, Scratch(spark), _dialect_from_args(args)
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the flaws of extracts."""
    return extracts.find_constraint_violations(
        read_decoded_extracts(args.extracts, Scratch(spark))
    )


def _transcode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite extracts as comma-separated UTF-8."""
    return extract_files.transcode(args.extracts, args.target_folder, Scratch(spark))


def _dry_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what loading each extract would do, and change nothing."""
    return load.dry_run(_warehouse(spark, args), args.extracts, Scratch(spark))


def _load(spark: SparkSession, args: Namespace) -> object:
    """Load extracts into the detail layer."""
    warehouse = _warehouse(spark, args)
    if args.keep_history:
        keep_history(warehouse)
    if args.job:
        return load.run_configured_load(
            warehouse, args.extracts, args.job, args.config, resume=args.resume
        )
    if args.run_per_batch or args.resume:
        return load.load_extracts(
            warehouse,
            args.extracts,
            run_per_batch=args.run_per_batch,
            resume=args.resume,
        )
    return load.load_and_summarise(warehouse, args.extracts)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Load extracts, and recompute the days of turnover that they affect."""
    for day in corrections.load_and_refresh(_warehouse(spark, args), args.extracts):
        print(day)


def _withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a delivery back out of the detail layer, keeping later ones."""
    return withdraw(_warehouse(spark, args), args.batch_no, Scratch(spark))


def _add_load_commands(command: AddCommand) -> None:
    command(_profile, "extracts").add_argument(
        "--key",
        nargs=2,
        action="append",
        metavar=("TABLE", "COLUMNS"),
        help="another key to try",
    )
    one = command(_profile_file, "file")
    one.add_argument(
        "--key", action="append", default=[], help="count only such columns' values"
    )
    for sub in (one, command(_profile_files, "files")):
        sub.add_argument("--delimiter", default=DEFAULT_DIALECT.delimiter)
        sub.add_argument("--encoding", help="the encoding, if not UTF-8 or CP866")
        sub.add_argument(
            "--date-format", action="append", default=[], help="such as dd/MM/yyyy"
        )
        sub.add_argument(
            "--row-numbers", action="store_true", help="skip each line's first cell"
        )
    command(_validate, "extracts")
    command(_transcode, "extracts", "target_folder")
    command(_dry_run, "warehouse", "extracts")
    sub = command(_load, "warehouse", "extracts")
    scope = sub.add_mutually_exclusive_group()
    scope.add_argument("--job", help="load only the table of this configured job")
    scope.add_argument(
        "--run-per-batch", action="store_true", help="log a run for each delivery"
    )
    sub.add_argument(
        "--config", default=DEFAULT_CONFIG, help="the file that defines the jobs"
    )
    sub.add_argument(
        "--resume", action="store_true", help="skip files that the log shows as done"
    )
    sub.add_argument(
        "--keep-history",
        action="store_true",
        help="from now on, let deliveries be withdrawn",
    )
    command(_correct, "warehouse", "extracts")
    command(_withdraw, "warehouse").add_argument("batch_no", type=int)


def _turnover(spark: SparkSession, args: Namespace) -> None:
    """Fill the turnover mart for a day or a period."""
    marts.fill_turnover(_warehouse(spark, args), args.first_day, args.last_day)


def _balances(spark: SparkSession, args: Namespace) -> None:
    """Fill the daily balance mart for a month."""
    marts.fill_daily_balances(_warehouse(spark, args), args.run_date)


def _form101(spark: SparkSession, args: Namespace) -> None:
    """Build Form 101 for one or more months."""
    marts.fill_form101(
        _warehouse(spark, args),
        args.run_date,
        repeat_opening=args.repeat_opening,
        open_ended=args.open_ended,
        rebuild_openings=args.rebuild_openings,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write Form 101 to one CSV file."""
    exchange.export_report(_warehouse(spark, args), args.report_file)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Append a report file to the report's copy."""
    exchange.import_csv(
        _warehouse(spark, args), args.report_file, missing_words=args.missing_word
    )


def _close_month(spark: SparkSession, args: Namespace) -> None:
    """Run the whole chain from extracts to the report file; print other months' corrected days."""
    warehouse = _warehouse(spark, args)
    for day in month_end.close_month(
        warehouse, args.extracts, args.run_date, args.report_file
    ):
        print(day)


def _add_report_commands(command: AddCommand) -> None:
    day = date.fromisoformat
    sub = command(_turnover, "warehouse")
    sub.add_argument("first_day", type=day)
    sub.add_argument("last_day", type=day, nargs="?")
    command(_balances, "warehouse").add_argument("run_date", type=day)
    sub = command(_form101, "warehouse")
    sub.add_argument("run_date", type=day, nargs="+")
    sub.add_argument(
        "--repeat-opening", action="store_true", help="count openings per active day"
    )
    sub.add_argument(
        "--open-ended", action="store_true", help="read null ends as still valid"
    )
    sub.add_argument(
        "--rebuild-openings", action="store_true", help="derive missing openings"
    )
    command(_export, "warehouse", "report_file")
    command(_import, "warehouse", "report_file").add_argument(
        "--missing-word",
        action="append",
        default=[],
        help="a spelling of null, such as NaN",
    )
    sub = command(_close_month, "warehouse", "extracts", "report_file")
    sub.add_argument("run_date", type=day)


def _send(spark: SparkSession, args: Namespace) -> None:
    """Append a table's rows to its namesake in a database."""
    warehouse = _warehouse(spark, args)
    table = _KEYED_TABLES[args.table]
    exchange.send_to_database(
        warehouse, table, _read_database_config(spark, args), upsert=args.upsert
    )


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a whole table from a database."""
    warehouse = _warehouse(spark, args)
    table = _KEYED_TABLES[args.table]
    return exchange.fetch_from_database(
        warehouse, table, _read_database_config(spark, args), Scratch(spark)
    )


def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert extracts into the detail tables of a database, and log it in the warehouse."""
    warehouse = _warehouse(spark, args)
    database = _read_database_config(spark, args)
    return load.load_into_database(warehouse, args.extracts, database, Scratch(spark))


def _count_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count an entry list by discipline, and store the counts as Parquet."""
    if not args.lookup:
        return entry_lists.store_counts(spark, args.entries, args.target_folder)
    lookup = entry_lists.read_lookup(spark, args.lookup)
    return entry_lists.store_coverage(spark, args.entries, lookup, args.target_folder)


def _add_exchange_commands(command: AddCommand) -> None:
    send = command(_send, "warehouse")
    fetch = command(_fetch, "warehouse")
    for sub in (send, fetch, command(_load_database, "warehouse", "extracts")):
        sub.add_argument(
            "connection", type=Path, help="TOML file with a JDBC url and properties"
        )
    for sub in (send, fetch):
        sub.add_argument("table", choices=_KEYED_TABLES)
    send.add_argument(
        "--upsert", action="store_true", help="replace rows with the same key"
    )
    command(_count_entries, "entries", "target_folder").add_argument(
        "--lookup",
        help="count only the disciplines of this tab-separated list, zeros included",
    )


def _follow_feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a table current from a posting feed."""
    warehouse = _warehouse(spark, args)
    pace = Pace(args.every)
    if args.keep in _FEED_STREAMS:
        return _FEED_STREAMS[args.keep](warehouse, args.feed, pace)
    if not args.date:
        raise SystemExit(f"{args.keep} needs --date")
    return _DATED_FEED_STREAMS[args.keep](warehouse, args.feed, args.date, pace)


def _follow_extracts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load a table's extracts as they land."""
    table = get_detail_table(args.table)
    return watch_extracts(
        _warehouse(spark, args), args.extracts, table, Pace(args.every)
    )


def _follow_loads(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the status of load runs current from their logs."""
    warehouse = _warehouse(spark, args)
    return monitors.watch_loads(
        warehouse, args.run_log, args.table_log, Pace(args.every)
    )


def _add_stream_commands(command: AddCommand) -> None:
    feed = command(_follow_feed, "warehouse", "feed")
    feed.add_argument("keep", choices=[*_FEED_STREAMS, *_DATED_FEED_STREAMS])
    feed.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the run date of form101, the first day of balances",
    )
    folder = command(_follow_extracts, "warehouse", "extracts")
    folder.add_argument("table", choices=[table.name for table in DETAIL_TABLES])
    logs = command(_follow_loads, "warehouse", "run_log", "table_log")
    for sub in (feed, folder, logs):
        sub.add_argument(
            "--every", help='poll at an interval like "1 minute" instead of stopping'
        )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a warehouse or on a folder of Parquet tables."""
    query = available_queries()[args.name]
    if not args.date:
        return query(spark, args.folder)
    if "run_date" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no date")
    return query(spark, args.folder, run_date=args.date)


def _add_query_commands(command: AddCommand) -> None:
    names = list(available_queries())
    sub = command(_query, "folder")
    sub.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    sub.add_argument(
        "--date", type=date.fromisoformat, help="the run date of a dated report"
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="saldo", description="A bank ledger warehouse on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    parser.add_argument(
        "--output", help="write a tabular result to this new Parquet dataset"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Action, *paths: str) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(path, help=f"path of the {path.replace('_', ' ')}")
        if "warehouse" in paths:
            sub.add_argument(
                "--prefix", default="", help="prefix of its catalog namespaces"
            )
        return sub

    _add_maintenance_commands(command)
    _add_load_commands(command)
    _add_report_commands(command)
    _add_exchange_commands(command)
    _add_stream_commands(command)
    _add_query_commands(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; show or store its result if that is a table, and wait for a stream."""
    args = _parser().parse_args(argv)
    settings = local_mode_settings(args.cores) if args.cores else None
    spark = SparkSession.getActiveSession() or start_session(settings)
    result = args.action(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
