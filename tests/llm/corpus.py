"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "row_key owner keys key vertex label size serial bucket lines dropped number ids queue cut "
    "signature token target found winner first _own0 _slice _block a.b `x`"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: object, count: int) -> list[str]:
    """Generate reproducible random words. Different seeds overlap only by chance."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnoé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def replace_words(
    words: Sequence[str], *positions: int, mark: object = ""
) -> list[str]:
    """Replace the words at the given positions with placeholders tagged with ``mark``."""
    return [
        f"other{mark}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as the value."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    for row in df.toArrow().select(COLLIDING_COLUMNS).to_pylist():
        assert list(row.values()) == COLLIDING_COLUMNS
