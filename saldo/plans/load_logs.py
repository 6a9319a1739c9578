"""Reports on the two load logs: ``logs_total`` for runs and ``logs_tables`` for their tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import month_start, seconds_between, utc_day
from saldo.operators.ordered import exact_median
from saldo.operators.skew import HotKeys
from saldo.schemas import DETAIL_TABLES
from saldo.sources.scratch import Scratch

START = "start"
FINISH = "finish"
FAILED = "failed"


def _is_action(action: str) -> Column:
    return F.col("action_type") == action


def summarise_latest_run(run_log: DataFrame, table_log: DataFrame) -> DataFrame:
    """Summarise each table's load progress in the run with the highest ``log_id``."""
    latest_run = (
        run_log.where(_is_action(START))
        .select("log_id", F.col("action_date").alias("run_started_at"))
        .orderBy(F.desc("log_id"))
        .limit(1)
    )
    table_stats = (
        table_log.withColumnRenamed("process_log_id", "log_id")
        .join(F.broadcast(latest_run), "log_id")
        .groupBy("log_id", "table_name")
        .agg(
            F.count_if(_is_action(START)).alias("starts"),
            F.count_if(_is_action(FINISH)).alias("finishes"),
            F.max("action_date").alias("last_action_at"),
        )
    )
    return latest_run.join(table_stats, "log_id", "left").fillna(
        0, ["starts", "finishes"]
    )


def compute_load_durations(table_log: DataFrame, scratch: Scratch) -> DataFrame:
    """Count started, finished and retried loads per table and month.

    Also reports the median and maximum duration of finished loads.
    """
    start_time = F.when(_is_action(START), F.col("action_date"))
    duration_seconds = seconds_between(
        F.min(start_time), F.max(F.when(_is_action(FINISH), F.col("action_date")))
    )
    loads = (
        table_log.dropna()
        .groupBy("process_log_id", "table_name")
        .agg(
            month_start(utc_day(F.min(start_time))).alias("month_start"),
            (F.min(start_time) < F.max(start_time)).alias("retried"),
            F.when(duration_seconds >= 0, duration_seconds).alias("seconds"),
        )
        .where(F.col("month_start").isNotNull())
    )
    group_cols = ["table_name", "month_start"]
    return (
        loads.groupBy(group_cols)
        .agg(
            F.count("*").alias("loads"),
            F.count("seconds").alias("finished_loads"),
            F.count_if("retried").alias("retried_loads"),
            F.max("seconds").alias("max_seconds"),
        )
        .join(exact_median(loads, group_cols, "seconds", scratch), group_cols, "left")
        .select(
            *group_cols,
            "loads",
            "finished_loads",
            "retried_loads",
            F.col("median").alias("median_seconds"),
            "max_seconds",
        )
    )


def get_run_events(run_log: DataFrame, table_log: DataFrame) -> DataFrame:
    """Union run start events, which have a null ``table_name``, with table finish events."""
    start_events = run_log.dropna().where(_is_action(START))
    finish_events = (
        table_log.dropna()
        .where(_is_action(FINISH))
        .withColumnRenamed("process_log_id", "log_id")
    )
    return start_events.unionByName(finish_events, allowMissingColumns=True).select(
        "log_id", "table_name", "action_date"
    )


def compute_run_status(
    events: DataFrame,
    deadline: timedelta = timedelta(minutes=30),
    expected_table_count: int = len(DETAIL_TABLES),
) -> DataFrame:
    """Classify each run from :func:`get_run_events` as on time, late or incomplete."""
    runs = (
        events.where(F.isnull("table_name"))
        .groupBy("log_id")
        .agg(F.min("action_date").alias("started_at"))
    )
    finish_events = events.where(F.col("table_name").isNotNull())
    elapsed_seconds = seconds_between("started_at", "action_date")
    finished_counts = (
        HotKeys.of(finish_events, "log_id")
        .join(finish_events, runs, "log_id", "table_name", "action_date")
        .where(elapsed_seconds >= 0)
        .groupBy("log_id", "table_name")
        .agg(F.min(elapsed_seconds).alias("seconds"))
        .groupBy("log_id")
        .agg(
            F.count("*").alias("tables_finished"),
            F.count_if(F.col("seconds") <= deadline.total_seconds()).alias(
                "tables_on_time"
            ),
        )
    )
    return (
        runs.join(finished_counts, "log_id", "left")
        .fillna(0, ["tables_finished", "tables_on_time"])
        .withColumn(
            "status",
            F.when(F.col("tables_on_time") >= expected_table_count, "on_time")
            .when(F.col("tables_finished") >= expected_table_count, "late")
            .otherwise("incomplete"),
        )
    )
