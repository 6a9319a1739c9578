"""Helpers for joining operator results back to input rows, regardless of their ids or schema."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null join key whose content hash distinguishes rows with duplicate or null ids."""
    fields = F.col(id_column).cast("long").alias("id"), F.xxhash64(
        content_column
    ).alias("content")
    return F.struct(*fields).alias("row_key")


def _temp_column_names(df: DataFrame) -> list[str]:
    return [f"_own{i}" for i in range(len(df.columns))]


def stash_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Add ``extra_columns`` and give the original columns temporary names to avoid collisions."""
    return df.select("*", *extra_columns).toDF(
        *_temp_column_names(df), *df.select(*extra_columns).columns
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Undo :func:`stash_columns`, adding or replacing the columns given in ``results``."""
    remaining = dict(results)
    restored = [
        (
            remaining.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining
            else F.col(temp_name).alias(name)
        )
        for name, temp_name in zip(original_df.columns, _temp_column_names(original_df))
    ]
    return stashed_df.select(
        *restored, *[value.alias(name) for name, value in remaining.items()]
    )
