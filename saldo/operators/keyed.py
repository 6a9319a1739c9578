"""Union, upsert, deduplication and join helpers for keyed DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by key. Keys in ``updates`` must be unique."""
    return target.join(updates, list(key_cols), "left_anti").unionByName(
        updates.select(target.columns)
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Spark keeps one row per key and task before the shuffle."""
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *[F.desc(name) for name in order_by]
    )
    ranked = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns with null-safe equality."""
    right_names = {name: f"_right_{name}" for name in key_cols}
    join_condition = reduce(
        and_, (F.col(old).eqNullSafe(F.col(new)) for old, new in right_names.items())
    )
    return left.join(right.withColumnsRenamed(right_names), join_condition, how).drop(
        *right_names.values()
    )
