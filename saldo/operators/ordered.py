"""Skew-resistant running totals, medians and lags within groups of any size.

A window function sorts each group in one task, and a group may be most of the table. These
operators range-partition the rows into *blocks* of roughly equal size, so a large group spans
many blocks. Windows run within a block, and one summary row per group and block carries state
across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.keyed import join_null_safe
from saldo.operators.skew import broadcast_if_small
from saldo.session import get_shuffle_partitions
from saldo.sources.scratch import Scratch

# select_by_running_total splits each block into chunks (``_piece``) of this many consecutive rows.
PIECE_ROWS = 256


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_block``.

    Callers must materialise the result: the boundaries are sampled and can vary between reads.
    """
    return df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())


def _partition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition directly by block ID, as hashing would put several blocks in the same task."""
    return blocks.repartitionById(get_shuffle_partitions(blocks.sparkSession), "_block")


def _block_totals(
    blocks: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``group_total`` and the sum of any earlier blocks, ``_before``, per group and block."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocks.groupBy(*group_by, "_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *group_by,
            "_block",
            F.sum("_sum").over(preceding_window).alias("_before"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )


def _running_sum_with_offset(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a running sum offset by the ``_before`` column."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.coalesce("_before", F.lit(0)) + F.sum(value_col).over(running_window)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the ``running_total`` of a non-null column. ``order_by`` must be unique per group."""
    blocks = scratch.store(_range_partition(df, [*group_by, *order_by]))
    block_key = [*group_by, "_block"]
    # At most one row per block, as only a block's first group can start in an earlier block.
    offsets = F.broadcast(
        _block_totals(blocks, group_by, value_col).dropna(subset="_before")
    )
    return join_null_safe(
        _partition_by_block(blocks), offsets, block_key, "left"
    ).select(
        *df.columns,
        _running_sum_with_offset(value_col, block_key, order_by).alias("running_total"),
    )


def select_by_running_total(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    wanted: Callable[[Column, Column, Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Select the rows at which a group's running total of ``weight`` crosses a threshold.

    The predicate ``wanted(low, high, total)`` tests whether a threshold lies in ``(low, high]``
    for a group that sums to ``total``. It is applied to whole chunks first, so only the few that
    match are shuffled again. Weights must be non-null and non-negative, and ``order_by`` must be
    unique per group. The result includes ``running_total`` and ``group_total``.
    """
    sort_cols = [*group_by, *order_by]
    block_key = [*group_by, "_block"]
    chunk_key = [*group_by, "_piece"]
    chunk_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(PIECE_ROWS)
    )
    sorted_df = scratch.store(
        _range_partition(df, sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumn("_piece", chunk_id)
    )
    chunks = sorted_df.groupBy(*block_key, "_piece").agg(F.sum(weight).alias("_weight"))
    offset = F.col("_before")
    group_total = F.col("group_total")
    running_total = F.col("running_total")
    matching_chunks = (
        join_null_safe(chunks, _block_totals(chunks, group_by, "_weight"), block_key)
        .withColumn(
            "_before",
            _running_sum_with_offset("_weight", block_key, ["_piece"])
            - F.col("_weight"),
        )
        .where(wanted(offset, offset + F.col("_weight"), group_total))
        .select(*chunk_key, offset, group_total)
    )
    return (
        join_null_safe(
            sorted_df, broadcast_if_small(scratch.store(matching_chunks)), chunk_key
        )
        .withColumn(
            "running_total", _running_sum_with_offset(weight, chunk_key, order_by)
        )
        .where(wanted(running_total - F.col(weight), running_total, group_total))
        .select(*df.columns, running_total, group_total)
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, scratch: Scratch
) -> DataFrame:
    """Compute the ``value_count`` and exact ``median`` of each group's non-null values.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """

    def contains_midpoint(low: Column, high: Column, total: Column) -> Column:
        return (2 * low <= total) & (2 * high >= total)

    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    middle_values = select_by_running_total(
        value_counts,
        group_by=group_by,
        order_by=[value_col],
        weight="_copies",
        wanted=contains_midpoint,
        scratch=scratch,
    )
    return middle_values.groupBy(*group_by).agg(
        F.max("group_total").alias("value_count"),
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` values of the preceding row in the group."""
    blocks = scratch.store(_range_partition(df, [*group_by, *order_by]))
    sort_key = F.struct(*order_by)

    # Only a block's last group can continue into the next block. Copy its last row into that
    # block, where it sorts first.
    next_block = F.lead("_block").over(Window.orderBy("_block"))
    boundary_rows = (
        blocks.groupBy("_block")
        .agg(F.max(F.struct(*group_by, *order_by)).alias("_last"))
        .select("_last.*", next_block.alias("_block"), F.lit(True).alias("_lent"))
    )
    block_window = Window.partitionBy(*group_by, "_block").orderBy(*order_by)
    return (
        _partition_by_block(blocks.unionByName(boundary_rows, allowMissingColumns=True))
        .withColumn("previous", F.lag(sort_key).over(block_window))
        .where(F.col("_lent").isNull())
        .select(*df.columns, "previous")
    )
