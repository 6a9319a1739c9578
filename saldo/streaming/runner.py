"""Shared streaming utilities: sources, checkpoints, triggers and exactly-once updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from saldo.operators.keyed import join_null_safe, union_all
from saldo.operators.skew import MAX_BROADCAST_ROWS
from saldo.schemas import BIGINT, Field, Table
from saldo.session import STATE_SETTINGS, unless_set
from saldo.sources.files import HadoopFileSystem
from saldo.sources.scratch import Scratch
from saldo.sources.warehouse import (
    Warehouse,
    get_latest_versions,
    prune_to_matching_partitions,
)

# ID of the last micro-batch that contributed to a row.
MICRO_BATCH = Field("micro_batch", BIGINT)
# Compaction removes superseded row versions at least this often.
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Without ``poll_interval`` (such as ``"1 minute"``) the stream processes all available data and
    stops, and the next run resumes from there. ``files_per_batch`` limits the micro-batch size.
    """

    poll_interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the ``files_per_batch`` limit, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)


CATCH_UP = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's materialized ``rows``, its ID (``number``) and batch-scoped scratch space."""

    rows: DataFrame
    number: int
    scratch: Scratch

    def stamp(self, df: DataFrame) -> DataFrame:
        """Tag each row with this micro-batch's ID."""
        return df.withColumn(
            MICRO_BATCH.name, F.lit(self.number).cast(MICRO_BATCH.type)
        )


def read_stream(spark: SparkSession, path: str, table: Table, pace: Pace) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, using the table's schema."""
    if HadoopFileSystem(spark).is_file(path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        directory, _, name = path.rpartition("/")
        path = f"{directory or '.'}/{{{name}}}"
    return pace.reader(spark).schema(table.schema).parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    pace: Pace,
    handler: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, checkpointing in the warehouse.

    After a restart, the last micro-batch may be replayed with the same ID and rows. Any state is
    kept in RocksDB, unless the session configures another state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            handler(MicroBatch(scratch.store(batch_df), batch_id, scratch))

    interval = pace.poll_interval
    with unless_set(warehouse.spark, STATE_SETTINGS):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
            .start()
        )


def versioned(table: Table) -> Table:
    """Return the table versioned by micro-batch: each batch appends new versions of changed rows.

    :meth:`Warehouse.read` returns the latest version of each key.
    """
    return replace(table.keeping(MICRO_BATCH), versioned_by=MICRO_BATCH.name)


def _before(warehouse: Warehouse, table: Table, batch: MicroBatch) -> DataFrame:
    """Read stored row versions, excluding any from an interrupted attempt at this micro-batch."""
    return warehouse.read_versions(table).where(
        ~F.col(MICRO_BATCH.name).eqNullSafe(batch.number)
    )


def _compact_if_due(warehouse: Warehouse, table: Table, batch: MicroBatch) -> None:
    """Compact if due. Call before writing the batch, so that a replay sees the same prior state."""
    if batch.number and warehouse.is_fragmented(table):
        warehouse.compact(
            table, get_latest_versions(table, _before(warehouse, table, batch))
        )
    elif table.versioned_by and (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
        stored_df = _before(warehouse, table, batch)
        recent_df = stored_df.where(
            F.col(MICRO_BATCH.name) >= batch.number - BATCHES_PER_COMPACTION
        )
        changed_partitions_df, _ = prune_to_matching_partitions(
            table, stored_df, recent_df
        )
        warehouse.compact(table, get_latest_versions(table, changed_partitions_df))


def append_versions(
    warehouse: Warehouse, table: Table, batch: MicroBatch, df: DataFrame
) -> None:
    """Append rows that are safe to write again if the micro-batch is replayed."""
    _compact_if_due(warehouse, table, batch)
    warehouse.append(table, batch.stamp(df))


def append_once(
    warehouse: Warehouse, table: Table, batch: MicroBatch, df: DataFrame
) -> None:
    """Append rows with unique keys, skipping any written by an earlier attempt at this batch."""
    _compact_if_due(warehouse, table, batch)
    written_df = warehouse.read(table).where(F.col(MICRO_BATCH.name) == batch.number)
    if not written_df.isEmpty():
        df = df.join(written_df, table.match_key, "left_anti")
    warehouse.append(table, batch.stamp(df))


def accumulate(
    warehouse: Warehouse,
    table: Table,
    batch: MicroBatch,
    changes_df: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's materialized changes into a :func:`versioned` table of totals, exactly once.

    ``measures`` maps each column to the aggregate that combines its old and new values, and
    ``finalize`` derives the table's other columns. A stored row without a micro-batch ID is
    replaced by the first change to its key. Only the changed keys are written, and their rows are
    returned as a (before, after) pair.
    """
    _compact_if_due(warehouse, table, batch)
    batch_id_col = F.col(MICRO_BATCH.name)
    stored_df, _ = prune_to_matching_partitions(
        table, _before(warehouse, table, batch), changes_df
    )
    keys_df = changes_df.select(*table.key)
    keys_df = (
        F.broadcast(keys_df)
        if changes_df.count() <= MAX_BROADCAST_ROWS
        else keys_df.distinct()
    )
    matched_df = join_null_safe(
        stored_df.where(batch_id_col.isNotNull()), keys_df, table.match_key, "left_semi"
    )
    old_df = get_latest_versions(table, matched_df)
    checkpoint_error = F.raise_error(
        f"{table.name} is ahead of its stream's checkpoint"
    )
    new_batch_id = F.when(
        F.max(batch_id_col) > batch.number, checkpoint_error
    ).otherwise(batch.number)
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    new_df = (
        union_all([old_df, changes_df])
        .groupBy(*table.key)
        .agg(new_batch_id.alias(MICRO_BATCH.name), *agg_exprs)
    )
    warehouse.append(table, finalize(new_df))
    return old_df, finalize(new_df)
