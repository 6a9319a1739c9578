"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use a few shuffle partitions to test cross-partition behavior cheaply on tiny tables."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
