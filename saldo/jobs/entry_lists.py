"""Jobs that process a competition's entry list from ``;``-separated files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import disciplines
from saldo.schemas import DISCIPLINES
from saldo.sources.delimited import read_delimited, read_text_cells, write_single_part
from saldo.sources.files import HadoopFileSystem

ENTRY_SEPARATOR = ";"
LOOKUP_SEPARATOR = "\t"


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read an entry list's ``discipline`` and any other columns as strings with lowercase names."""
    entries_df = read_text_cells(spark, path, separator=ENTRY_SEPARATOR)
    return entries_df.toDF(*[name.lower() for name in entries_df.columns])


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the discipline lookup table in the format written by :func:`publish_lookup`."""
    return read_delimited(spark, path, DISCIPLINES, separator=LOOKUP_SEPARATOR)


def publish_lookup(lookup_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the discipline lookup as a single TSV file, and read it back.

    The file is meant for people and spreadsheets, so it does not distinguish empty strings
    from nulls.
    """
    output_df = lookup_df.to(DISCIPLINES.schema).replace("", None)
    write_single_part(
        output_df, output_dir, DISCIPLINES.key, separator=LOOKUP_SEPARATOR
    )
    return read_lookup(lookup_df.sparkSession, output_dir)


def _stored(df: DataFrame, output_dir: str) -> DataFrame:
    HadoopFileSystem(df.sparkSession).check_replaceable(output_dir)
    df.write.parquet(output_dir, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def store_counts(spark: SparkSession, entries_path: str, output_dir: str) -> DataFrame:
    """Overwrite a Parquet dataset with entry counts per discipline, and read it back."""
    return _stored(
        disciplines.count_entries_per_discipline(read_entries(spark, entries_path)),
        output_dir,
    )


def store_coverage(
    spark: SparkSession, entries_path: str, lookup_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite a Parquet dataset with counts for the lookup's disciplines, and read it back."""
    return _stored(
        disciplines.coverage(read_entries(spark, entries_path), lookup_df), output_dir
    )
