"""Queries over historical load logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import load_logs
from saldo.queries.trial import Sandbox
from saldo.schemas import RUN_LOG, TABLE_LOG


def latest_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's load progress in the latest run."""
    return load_logs.summarise_latest_run(
        *Sandbox(spark, data_dir).read_all(RUN_LOG, TABLE_LOG)
    )


def table_load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load durations and counts of finished and retried loads per table and month."""
    sandbox = Sandbox(spark, data_dir)
    return load_logs.compute_load_durations(sandbox.read(TABLE_LOG), sandbox.scratch)
