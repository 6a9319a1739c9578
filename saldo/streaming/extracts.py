"""Streaming ingestion of extract files, which may arrive out of order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.operators.keyed import last_per_key
from saldo.plans.extracts import SOURCE_ORDER, validate_extracts
from saldo.schemas import BIGINT, EXTRACT_LINES, INT, LINEAGE_FIELDS, Field, Table
from saldo.sources.extracts import (
    FILE_ORDER_COLUMNS,
    decode_lines,
    is_landing_table,
    add_file_key_columns,
    read_extracts,
)
from saldo.sources.warehouse import Warehouse
from saldo.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    Pace,
    append_versions,
    start_foreach_batch,
    read_stream,
    versioned,
)

_VALIDATION_RESULT_FIELDS = (
    Field("batch_no", INT),
    Field("file_id", BIGINT),
    Field("sound_lines", BIGINT),
    Field("flawed_lines", BIGINT),
)


def watched(table: Table) -> Table:
    """Return the target table that :func:`watch_extracts` writes in place of a detail table."""
    return replace(table, namespace="watched").keeping(*LINEAGE_FIELDS)


def rejected_files_table(table: Table) -> Table:
    """Return the table where :func:`watch_extracts` records a detail table's rejected files."""
    return versioned(
        Table(
            "watched",
            f"{table.name}_rejected",
            _VALIDATION_RESULT_FIELDS,
            key=FILE_ORDER_COLUMNS,
        )
    )


def watch_extracts(
    warehouse: Warehouse, extracts_path: str, table: Table, trigger: Pace = CATCH_UP
) -> StreamingQuery:
    """Validate and upsert a detail table's extracts as complete files land in ``extracts_path``.

    A micro-batch only identifies the new extracts. Each is then read in full, even if it spans
    several part files. Every row carries its source file lineage and is only replaced by a row
    that is later in file order, so the result is unaffected by arrival order, micro-batch size
    or replays.
    """
    spark = warehouse.spark
    target_table = watched(table)
    rejected_table = rejected_files_table(table)
    warehouse.create([target_table, rejected_table])
    if is_landing_table(extracts_path):
        stream_df = read_stream(spark, extracts_path, EXTRACT_LINES, trigger)
    else:
        # This source is only used to list files; their content is not read.
        reader = (
            trigger.reader(spark)
            .format("binaryFile")
            .option("recursiveFileLookup", True)
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        stream_df = add_file_key_columns(reader.schema(schema).load(extracts_path))
    file_keys = stream_df.where(F.col("table_name") == table.name).select(
        *FILE_ORDER_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        # Safe to collect: bounded by the micro-batch's file list, which is already on the driver.
        new_files = batch.rows.distinct().collect()
        if not new_files:
            return
        # The file_id predicate enables file skipping; the composite key gives the exact match.
        file_filter = F.col("file_id").isin([file.file_id for file in new_files])
        file_filter &= F.concat_ws(" ", *FILE_ORDER_COLUMNS).isin(
            [f"{a} {b}" for a, b in new_files]
        )
        lines = read_extracts(extracts_path, batch.scratch, [table], file_filter)
        validated = validate_extracts(
            decode_lines(lines, batch.scratch), table, batch.scratch
        )
        append_versions(
            warehouse, rejected_table, batch, validated.files.where("NOT accepted")
        )

        def merge_latest_records(existing_df: DataFrame) -> DataFrame:
            candidates = existing_df.unionByName(validated.sourced_rows())
            return last_per_key(candidates, table.match_key, SOURCE_ORDER)

        warehouse.merge(target_table, validated.rows, merge_latest_records)

    return start_foreach_batch(
        file_keys, warehouse, f"extracts_{table.name}", trigger, process_batch
    )
