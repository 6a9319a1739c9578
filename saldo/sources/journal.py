"""Tables that support small concurrent appends from any number of jobs, such as the log.

Each entry is one file, written to a staging folder and then moved into a partition atomically.
Writes rotate through three partitions, called *segments*. When the active segment is full, the
next one is compacted while it has no writers and then becomes active. This bounds the number of
partitions and small files, regardless of how many entries are appended.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.schemas import SEGMENT, Table
from saldo.sources.files import HadoopFileSystem
from saldo.sources.warehouse import Warehouse

SEGMENTS = 3
ENTRIES_PER_TURN = 32
# If a job fails during segment rotation, another retries once this many entries have accumulated.
_ENTRIES_PER_ATTEMPT = 256


class Journal:
    """Appends to a warehouse table that is partitioned by :data:`SEGMENT`."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._warehouse = warehouse
        self._table = table
        self._files = HadoopFileSystem(warehouse.spark)
        self._home = f"{warehouse.root}/_journals/{table.namespace}.{table.name}"

    def add(self, df: DataFrame) -> None:
        """Append ``df`` atomically. It must be small enough for a single task to write."""
        self._warehouse.complete_replacement(self._table)
        staging_folder = self._files.new_folder(f"{self._home}/entries/{uuid4().hex}")
        try:
            typed_df = (
                df.select(self._table.columns).to(self._table.schema).drop(SEGMENT.name)
            )
            typed_df.coalesce(1).write.parquet(f"{staging_folder.path}/rows")
            generation = max(
                map(int, self._files.names_in(f"{self._home}/turns")), default=0
            )
            segment_path = f"{self._warehouse.location(self._table)}/{SEGMENT.name}={generation % SEGMENTS}"
            self._files.ensure_folder(segment_path)
            staging_folder.publish("rows", segment_path)
        finally:
            staging_folder.remove()
        self._warehouse.refresh(self._table)
        entry_count = self._files.surplus_files(segment_path)
        lock_path = f"{self._home}/claims/{generation + 1}-{entry_count // _ENTRIES_PER_ATTEMPT}"
        if entry_count > ENTRIES_PER_TURN and self._files.claim(lock_path):
            self._begin(generation + 1)

    def _begin(self, generation: int) -> None:
        in_segment = F.col(SEGMENT.name) == generation % SEGMENTS
        self._warehouse.compact(
            self._table, self._warehouse.read(self._table).where(in_segment)
        )
        self._files.touch(f"{self._home}/turns/{generation}")
