"""The directory layout shared by all jobs."""

import uuid
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import run_concurrently
from holdfast.sources import storage

# The stages of the customer table, from the least to the most refined.
STAGES = ("interim", "cleaned", "features")


@dataclass(frozen=True)
class Workspace:
    """A root directory with ``tables``, ``reports``, ``models``, ``exports`` and ``progress`` subdirectories.

    Jobs write only to their own paths under the root, so it may also contain unrelated files.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Self:
        """Return a new, empty workspace under the session's checkpoint directory."""
        return cls(
            spark,
            f"{storage.get_checkpoint_dir(spark)}/holdfast/{name}-{uuid.uuid4().hex}",
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, name: str) -> Self:
        """Return the workspace at ``root``, or a new one from ``fresh`` if no root is given."""
        return cls(spark, root) if root else cls.fresh(spark, name)

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def has_table(self, name: str) -> bool:
        """Return whether a table exists and its write completed."""
        return storage.is_write_complete(self.spark, self.path("tables", name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table, overwriting any previous version, and read it back."""
        path = self.path("tables", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.write_table, name, df) for name, df in tables.items()],
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or partially written."""
        if not self.has_table(name):
            raise FileNotFoundError(f"No finished table {name!r} in {self.root}")
        return self.spark.read.parquet(self.path("tables", name))

    def most_refined_stage(self) -> str:
        """Return the name of the most refined completed stage, raising ``FileNotFoundError`` if there is none."""
        for stage in reversed(STAGES):
            if self.has_table(stage):
                return stage
        raise FileNotFoundError(f"No customer stage has been published in {self.root}")

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as JSON Lines and read it back."""
        path = self.path("reports", name)
        df.write.mode("overwrite").json(path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(path)

    def write_reports(self, **reports: DataFrame) -> list[DataFrame]:
        """Write several reports concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.write_report, name, df) for name, df in reports.items()],
        )

    def write_export(self, name: str, df: DataFrame) -> DataFrame:
        """Export a DataFrame as CSV with a header and read it back."""
        path = self.path("exports", name)
        df.write.mode("overwrite").csv(path, header=True, escape='"')
        return self.spark.read.schema(df.schema).csv(path, header=True, escape='"')

    def write_summary(self, name: str, document: Any) -> None:
        """Write summary metrics to a single JSON file."""
        storage.write_json(self.spark, self.path("reports", f"{name}.json"), document)

    def read_summary(self, name: str) -> Any:
        """Read a summary written by ``write_summary``."""
        return storage.read_json(
            self.spark, self.path("reports", f"{name}.json"), "report"
        )
