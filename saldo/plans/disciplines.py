"""Athlete entry counts by discipline, and coverage of a manually maintained reference list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_entries_per_discipline(athletes: DataFrame) -> DataFrame:
    """Count entries per exact discipline spelling, treating empty strings as null."""
    return athletes.groupBy(
        F.nullif("discipline", F.lit("")).alias("discipline")
    ).count()


def get_first_disciplines(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` disciplines in code point order, nulls first.

    Row numbering runs in a single task, so the limit is applied first.
    """
    position = F.row_number().over(Window.orderBy("discipline"))
    return (
        counts.orderBy("discipline")
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def coverage(athletes: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Join reference disciplines to entry counts on the lowercased entry spelling.

    Returns one row per matching spelling. Unmatched disciplines get a count of 0.
    """
    counts = count_entries_per_discipline(athletes).withColumn(
        "discipline", F.lower("discipline")
    )
    return (
        disciplines.join(counts, "discipline", "left")
        .fillna(0, ["count"])
        .select("row_id", "discipline", "season", "count")
    )


def compute_normalised_coverage(
    athletes: DataFrame, disciplines: DataFrame
) -> DataFrame:
    """Count entries per trimmed, lowercased discipline found in either input."""
    normalised_name = F.lower(F.trim("discipline"))
    entry_counts = (
        athletes.groupBy("discipline", "team")
        .count()
        .select(
            normalised_name.alias("discipline"),
            F.col("discipline").alias("spelling"),
            "team",
            "count",
        )
        .groupBy("discipline")
        .agg(
            F.sum("count").alias("entries"),
            F.count_distinct("spelling").alias("spellings"),
            F.count_distinct("team").alias("teams"),
        )
    )
    reference_disciplines = disciplines.groupBy(
        normalised_name.alias("discipline")
    ).agg(F.min("row_id").alias("row_id"), F.min_by("season", "row_id").alias("season"))
    return (
        reference_disciplines.join(entry_counts, "discipline", "full")
        .where(F.col("discipline") != "")
        .fillna(0, ["entries", "spellings", "teams"])
    )
