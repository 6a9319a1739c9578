"""Deduplicate lines across documents using an LSM-style index of line hashes.

The index is a directory of *runs*: Parquet tables of line hashes with identical bucketing and sort
order. Each batch of documents is sort-merge anti-joined against the runs without shuffling them,
and the remaining entries become a level 0 run. When a level fills up, its runs are compacted into
one run at the next level, so n batches leave O(log n) runs. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.llm.rows import ascii_lower, restore_columns, row_key, stash_columns
from saldo.operators.keyed import union_all
from saldo.operators.skew import skewed_join
from saldo.session import get_shuffle_partitions
from saldo.sources.files import HadoopFileSystem, ManagedFolder
from saldo.sources.scratch import Scratch

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

# Two 64-bit hashes make collisions unlikely in any realistic corpus.
_HASH_COLUMNS = ["high", "low"]
_RUN_COLUMNS = "high long, low long, documents long, keeper long"
_RUN_NAME = "level{}-batches{}to{}-buckets{}-{}"


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def hash_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return the ``row_key``, line ``number`` and hash of each normalized line.

    Normalization trims ASCII whitespace and lowercases A to Z. Lines shorter than ``min_length``
    code points after normalization are skipped.
    """
    stripped = F.btrim("line", F.lit(string.whitespace))
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select(row_key(), "text")
        .select("row_key", F.posexplode(_split_lines()).alias("number", "line"))
        .withColumn("line", stripped)
        .where(F.length(F.substring("line", 1, min_length)) == min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _HASH_COLUMNS})
        .drop("line")
    )


@dataclass(frozen=True)
class IndexRun:
    """A bucketed, sorted run covering batches ``first`` through ``last``.

    ``attempt`` makes the directory name unique, so a retry does not collide with a partial write.
    """

    level: int
    first: int
    last: int
    buckets: int
    attempt: int = field(default_factory=lambda: uuid4().time_low)

    @property
    def name(self) -> str:
        """The run's directory name."""
        return _RUN_NAME.format(*astuple(self))

    @classmethod
    def named(cls, name: str) -> IndexRun | None:
        """Parse a directory name into a run, or return None if it is not a run name."""
        match = re.fullmatch(_RUN_NAME.replace("{}", r"(\d+)"), name)
        return match and cls(*map(int, match.groups()))


class LineIndex:
    """Tracks the document count (``documents``) and largest document id (``keeper``) per line hash.

    Counting stops once a line is known to be in ``min_documents``. Batches may arrive in any order,
    but a document must appear in only one. Reopening a directory resumes the index and requires
    the same ``min_documents``. Incomplete and already compacted runs are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_in: int = 3,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a merge takes at least two runs")
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = self._files.absolute(index_dir)
        self._min_documents = min_documents
        self._fan_in = fan_in
        self._made: dict[IndexRun, ManagedFolder] = {}
        self.runs: list[IndexRun] = []
        existing_runs = filter(
            None, map(IndexRun.named, self._files.names_in(self._folder))
        )
        for run in sorted(existing_runs, key=lambda run: (run.first, -run.last)):
            if run.first == self.batches and self._files.exists(
                f"{self._path(run)}/_SUCCESS"
            ):
                self.runs.append(run)
        self._buckets = (
            self.runs[0].buckets if self.runs else get_shuffle_partitions(spark)
        )

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def news(self, lines: DataFrame) -> DataFrame:
        """Return index entries for a batch from :func:`hash_lines`, excluding no-op updates."""
        entries = (
            lines.groupBy(*_HASH_COLUMNS)
            .agg(
                F.count_distinct("row_key.id").alias("documents"),
                F.max("row_key.id").alias("keeper"),
            )
            .alias("new")
        )
        for run in self.runs:
            frequent_lines = self._read(run).where(
                F.col("documents") >= self._min_documents
            )
            same_hash = [
                F.col(f"new.{name}") == frequent_lines[name] for name in _HASH_COLUMNS
            ]
            join_condition = [
                *same_hash,
                F.col("new.keeper") <= frequent_lines["keeper"],
            ]
            entries = entries.join(
                frequent_lines.hint("merge"), join_condition, "left_anti"
            )
        return entries

    def add(self, lines: DataFrame) -> None:
        """Add a batch from :func:`hash_lines` and compact any levels that become full."""
        run = IndexRun(0, self.batches, self.batches, self._buckets)
        self._write(run, self.news(lines))
        self.runs.append(run)
        while (
            len(level_runs := [r for r in self.runs if r.level == run.level])
            >= self._fan_in
        ):
            run = IndexRun(
                run.level + 1, level_runs[0].first, level_runs[-1].last, self._buckets
            )
            self._write(run, self._merged(level_runs))
            self.runs[-len(level_runs) :] = [run]
            for obsolete_run in self._made.keys() & level_runs:
                self._made.pop(obsolete_run).remove()

    def repeated(self) -> DataFrame:
        """Return the hash and ``keeper`` of each line in at least ``min_documents`` documents."""
        is_frequent = F.col("documents") >= self._min_documents
        return self._merged(self.runs).where(is_frequent).drop("documents")

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.range(0).to(StructType.fromDDL(_RUN_COLUMNS))
        # Spark 4.1 assumes a union of bare scans preserves their bucketing, but only aligns buckets
        # if there is an operator between the scan and the union. This no-op filter provides one.
        return (
            union_all([self._read(run).where(F.col("documents") > 0) for run in runs])
            .groupBy(*_HASH_COLUMNS)
            .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
        )

    def _path(self, run: IndexRun) -> str:
        return f"{self._folder}/{run.name}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        Spark only supports bucketing through catalog tables.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _read(self, run: IndexRun) -> DataFrame:
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {run.buckets} BUCKETS LOCATION {{path}}",
                path=self._path(run),
            )
            return self._spark.table(name)

    def _write(self, run: IndexRun, entries: DataFrame) -> None:
        path = self._path(run)
        self._made[run] = self._files.new_folder(path)
        writer = entries.repartition(run.buckets, *_HASH_COLUMNS).write.bucketBy(
            run.buckets, *_HASH_COLUMNS
        )
        with self._table_name() as name:
            writer.sortBy(*_HASH_COLUMNS).saveAsTable(name, "parquet", path=path)


def drop_lines(
    documents: DataFrame, lines: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Remove the hashed ``lines`` listed in ``duplicates`` from all but their ``keeper`` document.

    Only line numbers are joined back to the documents, so each text is shuffled at most once.
    """
    lines_to_drop = (
        skewed_join(lines, duplicates, _HASH_COLUMNS, "row_key", "number")
        .where(F.col("row_key.id") != F.col("keeper"))
        .groupBy("row_key")
        .agg(F.collect_set("number").alias("dropped"))
    )
    dropped = F.col("dropped")
    n_lines = F.size("lines")
    retained_indices = F.array_except(F.sequence(F.lit(0), n_lines - 1), dropped)
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return restore_columns(
        stash_columns(documents, row_key(), "text")
        .join(lines_to_drop, "row_key", "left")
        .withColumn("lines", _split_lines()),
        documents,
        {
            "text": F.when(dropped.isNull(), F.col("text")).otherwise(deduped_text),
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
        },
    )


def deduplicate_lines(
    documents: DataFrame,
    scratch: Scratch,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    num_batches: int = 3,
) -> DataFrame:
    """Remove duplicate lines from all documents except the one with the largest id.

    A line is a duplicate if it meets ``min_length`` and occurs in at least ``min_documents``
    documents. Returns each row with its deduplicated ``text``, ``n_lines`` (the original count) and
    ``n_dropped``. The corpus is loaded into a new index in ``num_batches`` batches, which does not
    affect the result.

    Null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, but all are returned. Rows with a null id are not indexed and keep all lines.
    """
    lines = scratch.store(hash_lines(documents, min_length))
    with Scratch(scratch.spark) as index_scratch:
        index = LineIndex(scratch.spark, index_scratch.path("lines"), min_documents)
        for batch_id in range(num_batches):
            index.add(
                lines.where(
                    F.pmod(F.xxhash64("row_key.id"), F.lit(num_batches)) == batch_id
                )
            )
        duplicates = scratch.store(index.repeated())
    return drop_lines(documents, lines, duplicates)
