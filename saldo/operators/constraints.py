"""Validate constraints that Parquet tables declare but cannot enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import sum_or_zero
from saldo.schemas import ForeignKey, Table


def _violation_columns(
    constraint_type: str, column_names: str, violation_count: Column
) -> list[Column]:
    return [
        F.lit(constraint_type).alias("constraint_type"),
        F.lit(column_names).alias("column_names"),
        violation_count.alias("violations"),
    ]


def constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of each declared constraint on a keyed table, including zero counts.

    A primary key shared by n rows counts as n - 1 violations.
    """
    checks = []
    for field in table.fields:
        if field.required:
            checks.append(
                _violation_columns(
                    "not_null", field.name, F.count_if(F.isnull(field.name))
                )
            )
        if field.max_length is not None:
            too_long_count = F.count_if(F.length(field.name) > field.max_length)
            checks.append(_violation_columns("max_length", field.name, too_long_count))
    field_checks_df = df.agg(
        F.array(*[F.struct(*check) for check in checks]).alias("checks")
    )
    key_check_df = (
        df.groupBy(*table.key)
        .count()
        .agg(
            *_violation_columns(
                "primary_key", ",".join(table.key), sum_or_zero(F.col("count") - 1)
            )
        )
    )
    violations_df = key_check_df.unionByName(field_checks_df.select(F.inline("checks")))
    return violations_df.select(F.lit(table.name).alias("table_name"), "*")


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return foreign key values in ``child_df`` missing from ``parent_df``, with their row counts.

    Rows are aggregated before the join, so even a heavily skewed key joins as a single row.
    """
    return (
        child_df.unpivot([], list(foreign_key.columns), "column_name", "missing_key")
        .where(F.col("missing_key").isNotNull())
        .groupBy("column_name", "missing_key")
        .agg(F.count("*").alias("row_count"))
        .join(
            parent_df,
            F.col("missing_key") == F.col(foreign_key.parent_column),
            "left_anti",
        )
        .select(F.lit(foreign_key.child.name).alias("table_name"), "*")
    )
