"""Store intermediate tables in the session's shared directory so they survive executor loss."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import storage
from holdfast.sources.workspace import Workspace

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A new directory for one job's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._folder = Workspace.fresh(spark, job_name).root
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet, clean up its shuffle files, and return the stored copy."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _enable_shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = storage.locate(self._spark, self._folder)
        file_system.delete(path, True)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
