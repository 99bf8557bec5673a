"""Incremental Parquet tables with idempotent writes and reads pruned to the data that a change affects."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from holdfast.functions.sql import to_column_map
from holdfast.functions.time import SECONDS_PER_DAY, period_index, add_seconds, utc_date
from holdfast.operators.frames import create_literal_df
from holdfast.operators.joins import salted_join
from holdfast.sources import storage

SLOT = "log_slot"
SLOT_SECONDS = 300
MERGE_EVERY = 16
MAX_PUSHED_KEYS = 1000


def with_time_slot(rows: DataFrame) -> DataFrame:
    """Add the index of the five-minute time slot that contains ``ts``."""
    return rows.withColumn(SLOT, expr(period_index("ts", SLOT_SECONDS)))


@dataclass(frozen=True)
class TimeSlots:
    """A set of clock-aligned five-minute time slots. Its size is bounded by the time range, not the row count."""

    numbers: Sequence[int]

    @classmethod
    def covering(cls, rows: DataFrame, after: int = 0) -> Self:
        """Return the slots that cover the interval from each row's ``ts`` to ``after`` seconds later."""
        bounds = [
            period_index(add_seconds("ts", seconds), SLOT_SECONDS)
            for seconds in (0, after)
        ]
        slot_ranges = (
            rows.selectExpr(*bounds).toDF("first", "last").dropna().distinct().collect()
        )
        return cls(
            sorted(
                {
                    number
                    for first, last in slot_ranges
                    for number in range(first, last + 1)
                }
            )
        )

    def widened(self, seconds: int) -> Self:
        """Return these slots padded by ``seconds`` on both sides, rounded up to whole slots."""
        padding = math.ceil(seconds / SLOT_SECONDS)
        return type(self)(
            sorted(
                {
                    number + offset
                    for number in self.numbers
                    for offset in range(-padding, padding + 1)
                }
            )
        )

    @property
    def dates(self) -> list[date]:
        """The UTC dates that contain these slots."""
        epoch_days = {
            number * SLOT_SECONDS // SECONDS_PER_DAY for number in self.numbers
        }
        return [date(1970, 1, 1) + timedelta(days=day) for day in sorted(epoch_days)]

    def hold(self, slot: str = SLOT) -> Column:
        """Build a predicate matching these slots. On a stored column, it enables Parquet row group and page skipping."""
        return expr(
            f"{slot} IN ({', '.join(f'{number}L' for number in self.numbers)})"
            if self.numbers
            else "false"
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``log_date``. Appended rows are also tagged with and sorted by their time slot."""

    spark: SparkSession
    path: str

    @property
    def _schema_path(self) -> str:
        # Store the schema separately, because an empty write leaves no Parquet file to infer it from.
        return f"{self.path}/_schema.json"

    def exists(self) -> bool:
        """Return whether the schema file exists, meaning that a write has at least started."""
        return storage.exists(self.spark, self._schema_path)

    def dates(self) -> list[date]:
        """List the partition dates in ascending order."""
        names = storage.children(self.spark, self.path) if self.exists() else []
        return sorted(
            date.fromisoformat(match[1])
            for name in names
            if (match := re.fullmatch(r"log_date=([\d-]+)", name))
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given date partitions without listing files in the others."""
        return self._scan(dates).drop(SLOT)

    def during(self, slots: TimeSlots) -> DataFrame:
        """Read the appended rows whose ``ts`` falls within the given slots."""
        return self._scan(slots.dates).filter(slots.hold()).drop(SLOT)

    def append(
        self, rows: DataFrame, keys: Sequence[str], slots: TimeSlots | None = None
    ) -> None:
        """Append rows partitioned by the UTC date of ``ts``, skipping those whose keys already exist.

        Duplicates share the same ``ts``, so only the incoming rows' ``slots`` are scanned. Pass them if already known.
        """
        if missing_keys := set(keys) - set(rows.columns):
            raise ValueError(
                f"The rows for {self.path} lack their key: {', '.join(sorted(missing_keys))}"
            )
        new_df = with_time_slot(rows).withColumns(
            to_column_map(log_date=utc_date("ts"))
        )
        if self._claim_layout(new_df):
            existing_df = self.during(slots or TimeSlots.covering(rows))
            new_df = new_df.join(
                existing_df,
                [new_df[key].eqNullSafe(existing_df[key]) for key in keys],
                "left_anti",
            )
        # Rebalancing coalesces small date partitions into one task and splits skewed ones across tasks.
        sorted_df = new_df.hint("rebalance", "log_date").sortWithinPartitions(
            "log_date", SLOT
        )
        sorted_df.write.parquet(self.path, "append", "log_date")

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the ``log_date`` partitions present in ``rows``, leaving other partitions unchanged."""
        self._claim_layout(rows)
        writer = rows.hint("rebalance", "log_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", "log_date")

    def _schema(self) -> StructType:
        return StructType.fromJson(
            storage.read_json(self.spark, self._schema_path, "stored table")
        )

    def _scan(self, dates: Sequence[date] | None) -> DataFrame:
        schema, paths = self._schema(), [self.path]
        if dates is not None:
            paths = [
                f"{self.path}/log_date={day}"
                for day in sorted(set(dates).intersection(self.dates()))
            ]
        if not paths:
            return create_literal_df(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _claim_layout(self, rows: DataFrame) -> bool:
        """Save the schema of a new table, or validate against the stored schema. Return whether the table existed."""
        if not self.exists():
            storage.write_json(
                self.spark, self._schema_path, rows.schema.toNullable().jsonValue()
            )
            return False
        stored_schema = self._schema().simpleString()
        incoming_schema = rows.schema.simpleString()
        if stored_schema != incoming_schema:
            raise ValueError(
                f"The table at {self.path} holds {stored_schema}, not {incoming_schema}"
            )
        return True


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as one partition of changes per micro-batch.

    Batch ``n`` reads the table as of batch ``n - 1`` and writes only its own partition, so retries are idempotent.
    Every 16th batch compacts the changes of the previous 15, every 256th those of the previous 255, and so on.
    Rewrites per row and partitions per read therefore grow only logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot after batch ``as_of``, which defaults to the last completed batch."""
        batch_ids = _get_live_batch_ids(
            self._last_finished() if as_of is None else as_of
        )
        changes_df = self._changes(batch_ids)
        return (
            (self._newest(changes_df) if len(batch_ids) > 1 else changes_df)
            .filter("NOT removed")
            .drop("removed", "batch")
        )

    def before(self, batch: int, keys_df: DataFrame) -> DataFrame | None:
        """Read the previous snapshot's rows for the distinct leading keys in ``keys_df``; ``None`` for the first batch."""
        if not batch:
            return None
        snapshot_df = self.read(batch - 1)
        leading_key_values = [
            row[0]
            for row in keys_df.select(self.keys[0]).distinct().take(MAX_PUSHED_KEYS + 1)
        ]
        if len(leading_key_values) <= MAX_PUSHED_KEYS:
            snapshot_df = snapshot_df.filter(col(self.keys[0]).isin(leading_key_values))
        return salted_join(snapshot_df, keys_df, keys_df.columns, "left_semi")

    def upsert(
        self, rows: DataFrame, batch: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, and delete the stored rows in ``replacing`` whose keys are not in ``rows``."""
        older_dfs = []
        if replacing is not None:
            older_dfs.append(
                replacing.withColumns({"removed": lit(True), "batch": lit(batch - 0.5)})
            )
        if batch_ids_to_compact := set(_get_live_batch_ids(batch - 1)) - set(
            _get_live_batch_ids(batch)
        ):
            older_dfs.append(self._changes(sorted(batch_ids_to_compact)))
        changes_df = rows.withColumns({"removed": lit(False), "batch": lit(batch)})
        for older_df in older_dfs:
            changes_df = changes_df.unionByName(older_df)
        latest_df = (self._newest(changes_df) if older_dfs else changes_df).drop(
            "batch"
        )
        latest_df.sortWithinPartitions(*self.keys).write.mode("overwrite").parquet(
            self._folder(batch)
        )

    def expired_folders(self) -> list[str]:
        """List the directories a retention job can delete: those not needed for reads or a retry of the last batch."""
        previous_batch = self._last_finished() - 1
        live_batch_ids = _get_live_batch_ids(previous_batch)
        return [
            self._folder(batch)
            for batch in self._begun()
            if batch < previous_batch and batch not in live_batch_ids
        ]

    def _begun(self) -> list[int]:
        names = storage.children(
            self.spark, storage.require_path(self.spark, self.path, "stored table")
        )
        return sorted(int(name.removeprefix("batch=")) for name in names if "=" in name)

    def _last_finished(self) -> int:
        for batch in reversed(self._begun()):
            if storage.is_write_complete(self.spark, self._folder(batch)):
                return batch
        raise FileNotFoundError(f"No batch has finished at {self.path}")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _changes(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        columns = changes_df.drop("batch").columns
        latest_values = max_by(
            struct(*[column for column in columns if column not in self.keys]), "batch"
        )
        # Select keys from the grouping columns, so that key filters are pushed below the aggregation.
        merged_df = changes_df.groupBy(*self.keys).agg(latest_values.alias("newest"))
        return merged_df.select(
            *[
                column if column in self.keys else f"newest.{column}"
                for column in columns
            ]
        )


def _get_live_batch_ids(last: int) -> list[int]:
    """Return the IDs of the batches whose partitions together contain all changes through batch ``last``."""
    batch_ids, span = [], 1
    while last >= 0:
        while (last + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        batch_ids.append(last)
        last -= span
    return batch_ids
