"""Load history, control totals and rollback for batches delivered to a detail table.

A table's *history* holds every accepted row together with its source file. Rows that already
existed before any of those files wrote to their key are also included, with a null source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.operators.keyed import union_all, upsert
from saldo.plans.extracts import SOURCE_ORDER, ValidatedExtracts
from saldo.schemas import AMOUNT, BIGINT, LINEAGE_FIELDS, Table

CONTROL_TOTAL = DecimalType(38, 8)


def extend_history(
    history: DataFrame, existing: DataFrame, validated: ValidatedExtracts
) -> DataFrame:
    """Upsert accepted rows into the history, adding untracked ``existing`` rows they overwrite."""
    table = validated.table
    key_cols = validated.table.match_key
    originals = existing.join(validated.rows, key_cols, "left_semi").join(
        history, key_cols, "left_anti"
    )
    updated_history = upsert(
        history, validated.sourced_rows(), [*key_cols, *SOURCE_ORDER]
    )
    return union_all([updated_history, originals.select(table.columns)])


def is_from_batch(batch_no: int) -> Column:
    """Return whether a history row came from the given batch."""
    return F.col("source_batch_no").eqNullSafe(batch_no)


def find_rollback_rows(history: DataFrame, table: Table, batch_no: int) -> DataFrame:
    """Find keys whose latest row came from the batch, with that row as the ``withdrawn`` struct.

    ``restored`` is the row it replaced, or null if the batch inserted the key.
    """
    row = F.struct(*[field.name for field in (*LINEAGE_FIELDS, *table.values)])
    return (
        history.groupBy(table.match_key)
        .agg(
            F.max(row).alias("withdrawn"),
            F.max(F.when(~is_from_batch(batch_no), row)).alias("restored"),
        )
        .where(F.col("withdrawn.source_batch_no") == batch_no)
    )


def build_rollback_report(rollback_rows: DataFrame, table: Table) -> DataFrame:
    """Map :func:`find_rollback_rows` output to the report schema shared by all detail tables."""
    key_id, *other_ids, key_date = table.match_key

    def build_value_struct(struct_col: str) -> Column:
        return F.struct(*[f"{struct_col}.{field.name}" for field in table.values])

    return rollback_rows.select(
        F.lit(table.name).alias("table_name"),
        F.col(key_date).alias("key_date"),
        F.col(key_id).alias("key_id"),
        F.coalesce(*other_ids, F.lit(None).cast(BIGINT)).alias("other_id"),
        F.col("withdrawn.source_file_id").alias("withdrawn_file_id"),
        F.col("restored.source_file_id").alias("restored_file_id"),
        F.when(F.isnull("restored"), "removed")
        .when(build_value_struct("restored") == build_value_struct("withdrawn"), "same")
        .otherwise("restored")
        .alias("outcome"),
    )


def compute_load_totals(
    after_load: DataFrame, before_load: DataFrame, table: Table
) -> DataFrame:
    """Compute a detail table's control totals per key date, compared with ``before_load``.

    ``amount_total`` sums all decimal columns, ignoring nulls.
    """
    values = F.struct(*[field.name for field in table.values])
    old_values = F.col("old")
    amounts = [
        F.col(field.name)
        for field in table.values
        if isinstance(field.type, DecimalType)
    ]
    row_total = reduce(
        lambda acc, x: F.coalesce(acc + x, acc, x), amounts, F.lit(None).cast(AMOUNT)
    )
    return (
        after_load.join(
            before_load.select(*table.key, values.alias("old")), table.match_key, "left"
        )
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.col(table.match_key[-1]).alias("key_date"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(old_values.isNull()).alias("inserted_rows"),
            F.count_if(old_values != values).alias("changed_rows"),
            F.sum(row_total).cast(CONTROL_TOTAL).alias("amount_total"),
        )
    )
