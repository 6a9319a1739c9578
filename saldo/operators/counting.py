"""Collect row counts during a write to avoid a second scan for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Observes total and per-condition row counts when ``self.rows`` is first written.

    Do not shuffle ``self.rows`` before writing it. If executor loss causes a task to rerun, Spark
    only guarantees that its metrics are counted once in the job's final stage.
    """

    def __init__(self, df: DataFrame, **conditions: Column) -> None:
        self._observation = Observation()
        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self.rows = df.observe(self._observation, F.count("*").alias("all"), *counts)

    def total(self, condition: str = "all") -> int:
        """Return the number of written rows that satisfy the named condition."""
        # Spark reports no metrics if it determines early that the DataFrame is empty.
        if self._observation._jo.getRow().length() == 0:
            return 0
        return self._observation.get[condition]
