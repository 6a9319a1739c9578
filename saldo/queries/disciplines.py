"""Athlete entry counts by discipline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import entry_lists
from saldo.plans import disciplines
from saldo.queries.trial import Sandbox
from saldo.schemas import ATHLETES, DISCIPLINES
from saldo.sources.delimited import write_delimited


def _export_entries(sandbox: Sandbox) -> str:
    """Export the entry list unchanged in the organisers' file format and return its directory."""
    output_dir = sandbox.scratch.path("entries")
    write_delimited(
        sandbox.read(ATHLETES), output_dir, separator=entry_lists.ENTRY_SEPARATOR
    )
    return output_dir


def discipline_lookup_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the discipline lookup as a single TSV file and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    return entry_lists.publish_lookup(
        sandbox.read(DISCIPLINES), sandbox.scratch.path("lookup")
    )


def athletes_per_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported entries by raw discipline name and return the stored counts."""
    sandbox = Sandbox(spark, data_dir)
    return entry_lists.store_counts(
        spark, _export_entries(sandbox), sandbox.scratch.path("counts")
    )


def discipline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported entries for each discipline in the lookup and return the stored result."""
    sandbox = Sandbox(spark, data_dir)
    entries_dir = _export_entries(sandbox)
    output_dir = sandbox.scratch.path("coverage")
    return entry_lists.store_coverage(
        spark, entries_dir, sandbox.read(DISCIPLINES), output_dir
    )


def discipline_coverage_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, spellings and teams per discipline, ignoring case and surrounding spaces."""
    return disciplines.compute_normalised_coverage(
        *Sandbox(spark, data_dir).read_all(ATHLETES, DISCIPLINES)
    )


def first_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten disciplines sorted by name, with their entry counts."""
    counts = disciplines.count_entries_per_discipline(
        Sandbox(spark, data_dir).read(ATHLETES)
    )
    return disciplines.get_first_disciplines(counts)
