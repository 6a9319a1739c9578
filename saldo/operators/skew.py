"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.session import get_shuffle_partitions

SLICE = "_slice"

# Per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256
# Minimum share of rows for a key to count as hot, which bounds the number of hot keys.
MIN_HOT_SHARE = 0.001
# Salt buckets (slices) are smaller than shuffle partitions, so that hashing balances the load.
SLICES_PER_PARTITION = 16
# Tens of megabytes, assuming rows of a few numbers and short strings.
MAX_BROADCAST_ROWS = 500_000
# A task can sort and aggregate this many rows of wide decimals in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def fits_default_parallelism(spark: SparkSession, most_rows: int) -> bool:
    """Check whether ``most_rows`` fit in one task per core, or per shuffle partition if fewer."""
    num_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return most_rows <= num_tasks * ROWS_PER_TASK


def repartition_by_row_count(df: DataFrame, most_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to bound the rows per task. Assumes the keys are not skewed.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed by a join and the
    aggregations after it. Input that fits the default parallelism is returned unchanged.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(most_rows / ROWS_PER_TASK)
    if fits_default_parallelism(spark, most_rows):
        return df
    return df.repartition(max(num_tasks, get_shuffle_partitions(spark)), *keys)


def merge_group() -> Column:
    """Return a grouping key for merging sketches in two stages, so no task merges them all."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every ``value`` found in at least ``min_share`` of the rows, and none below half that.

    Each value has an ``estimate`` of its row count and the exact ``total``. This takes one pass
    and shuffles only sketches. With n counters, the error is at most 3.5/n of all rows; n keeps
    that below a quarter of ``min_share``, and the cutoff lies midway between the two guarantees.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        df.groupBy(merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate({column}, {num_counters})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input, with no sketches to combine, yields no rows.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("total"),
            F.expr(f"approx_top_k_estimate({merged_sketch}, {top_k})").alias("leaders"),
        )
        .select(F.inline("leaders").alias("value", "estimate"), "total")
        .where(F.col("estimate") >= 0.75 * min_share * F.col("total"))
    )


def _join_key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


@dataclass(frozen=True)
class HotKeys:
    """Salted join strategy. ``slices`` maps each hot key's hash to its number of salt buckets.

    The large side spreads a hot key's rows across its buckets, the lookup side replicates that
    key's rows to each bucket, and the salt is added to the join key. Other keys have one bucket.
    The choice of hot keys never affects the join result.
    """

    slices: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys in one or more columns of the same type, reading only those columns."""
        total_buckets = (
            get_shuffle_partitions(df.sparkSession)
            * SLICES_PER_PARTITION
            * len(columns)
        )
        hashes = df.select(
            F.explode(F.array(*map(F.xxhash64, columns))).alias("hashed")
        )
        hot_keys = frequent_values(
            hashes, "hashed", max(2 / total_buckets, MIN_HOT_SHARE)
        ).collect()
        return cls(
            {
                row.value: math.ceil(total_buckets * row.estimate / row.total)
                for row in hot_keys
            }
        )

    def includes(self, key: str) -> Column:
        """Return a condition that is true where column ``key`` holds a hot key."""
        return F.xxhash64(key).isin(*self.slices)

    def _slices_of(self, key: str) -> Column:
        if not self.slices:
            return F.lit(1)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return F.when(
            self.includes(key), F.expr(f"map({map_entries})")[F.xxhash64(key)]
        ).otherwise(1)

    def deal(self, df: DataFrame, key: str, *salt_cols: str) -> DataFrame:
        """Salt the large side by hashing ``salt_cols``, which should distinguish a key's rows."""
        return df.withColumn(SLICE, F.pmod(F.hash(*salt_cols), self._slices_of(key)))

    def copy(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        return lookup.withColumn(
            SLICE, F.explode(F.sequence(F.lit(0), self._slices_of(key) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        *salt_cols: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the first column of ``on``."""
        on = _join_key_names(on)
        salted = self.deal(df, on[0], *salt_cols)
        return salted.join(self.copy(lookup, on[0]), [*on, SLICE], how).drop(SLICE)


class Broadcast:
    """Broadcast join strategy for small lookups, with the same ``join`` API as :class:`HotKeys`."""

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        *_: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join without shuffling ``df``."""
        return df.join(F.broadcast(lookup), _join_key_names(on), how)


def join_strategy(
    lookup_count: int, df: DataFrame, *columns: str
) -> Broadcast | HotKeys:
    """Choose a broadcast join or a salted join on ``columns`` by a narrow lookup's row count."""
    return (
        Broadcast() if lookup_count <= MAX_BROADCAST_ROWS else HotKeys.of(df, *columns)
    )


def skewed_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *salt_cols: str,
    how: str = "inner",
) -> DataFrame:
    """Join using :func:`join_strategy`. Both sides should be materialised or cheap to compute."""
    strategy = join_strategy(lookup.count(), df, _join_key_names(on)[0])
    return strategy.join(df, lookup, on, *salt_cols, how=how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small. It should be narrow and cheap to count."""
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup
