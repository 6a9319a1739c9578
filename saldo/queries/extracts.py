"""Profile and validate pending extracts without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs.extract_files import profile_files, transcode
from saldo.plans import extracts, profiling
from saldo.queries.trial import Sandbox
from saldo.schemas import BALANCES, DETAIL_TABLES
from saldo.sources.extracts import read_decoded_extracts
from saldo.sources.warehouse import prune_to_matching_partitions


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    return read_decoded_extracts(sandbox.extracts, sandbox.scratch)


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate rows and distinct key values in each table's extracts."""
    keys_by_table = {table: table.key for table in DETAIL_TABLES}
    return profiling.profile_keys(_read_extract_lines(spark, data_dir), keys_by_table)


def profile_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column's width, value categories and inferred type."""
    return profiling.profile_columns(_read_extract_lines(spark, data_dir))


def profile_unknown_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file using its own header: inferred types, candidate keys and duplicate rows."""
    sandbox = Sandbox(spark, data_dir)
    return profile_files(sandbox.extracts, sandbox.scratch).drop(
        "batch_no", "table_name"
    )


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five decoded data lines of each file."""
    return extracts.preview_lines(_read_extract_lines(spark, data_dir))


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between headers and the target schema that positional loading would hide."""
    return extracts.detect_header_drift(_read_extract_lines(spark, data_dir))


def extract_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constraint violations by file, line and column, for upstream producers to correct."""
    return extracts.find_constraint_violations(_read_extract_lines(spark, data_dir))


def extract_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each file and whether the loader sums, merges or rejects them."""
    return extracts.find_key_conflicts(_read_extract_lines(spark, data_dir))


def repair_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable dates and numbers, with a repaired value where one is unambiguous."""
    return extracts.repair_values(_read_extract_lines(spark, data_dir))


def transcode_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file to UTF-8 CSV and return the lines with their source encoding."""
    sandbox = Sandbox(spark, data_dir)
    lines = transcode(sandbox.extracts, sandbox.scratch.path("utf8"), sandbox.scratch)
    return lines.select("file_id", "line_no", "encoding", "csv_line")


def balance_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid balance line as an insert, update or no-op, with the previous value."""
    sandbox = Sandbox(spark, data_dir)
    lines = read_decoded_extracts(sandbox.extracts, sandbox.scratch, [BALANCES])
    validated = extracts.validate_extracts(lines, BALANCES, sandbox.scratch)
    existing_balances, _ = prune_to_matching_partitions(
        BALANCES, sandbox.read(BALANCES), validated.rows
    )
    return (
        extracts.build_change_history(validated, existing_balances)
        .withColumns(
            {
                f"{version}_balance": F.col(f"{version}.balance_out")
                for version in ("old", "new")
            }
        )
        .drop("batch_no", "table_name", "old", "new")
    )
