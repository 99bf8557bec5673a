"""Shared infrastructure for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources import storage
from holdfast.sources.workspace import Workspace

# RocksDB keeps state off the JVM heap, and changelog checkpointing uploads only the changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer (``store``) and output table reader (``read``).

    Spark replays a micro-batch if the query stops before committing it, so ``store`` must be idempotent.
    """

    workspace: Workspace
    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes all available
        data and terminates.
        """
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", self.workspace.path("progress", self.name))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _default_state_settings(self.rows.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a streaming query copies when it starts."""
    defaults = dict(STATE_SETTINGS)
    if storage.is_local(spark):
        # AQE cannot coalesce state partitions, and Spark's default would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
