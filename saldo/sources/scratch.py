"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from saldo.session import is_local_mode, unless_set
from saldo.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is used for intermediate data.

    It may be unset only in local mode, which falls back to the system temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


class Scratch:
    """A private temporary folder on shared storage.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the
    application ends, so that lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = HadoopFileSystem(spark).new_folder(
            f"{get_shared_folder(spark)}/saldo-{uuid4().hex}"
        )
        self._folder.remove_at_exit()
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch folder."""
        return f"{self._folder.path}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
        result only when that is safe and can otherwise split skewed join partitions. Upstream
        shuffle files are no longer needed and are cleaned up immediately.
        """
        name = uuid4().hex
        with unless_set(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        self._stored[stored_df] = name
        return stored_df

    def discard(self, stored_df: DataFrame) -> None:
        """Delete the files of a DataFrame from :meth:`store`. It must no longer be in use."""
        self._folder.remove_entry(self._stored.pop(stored_df))
