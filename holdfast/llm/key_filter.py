"""Prefilter a large table against a key set of any size without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from holdfast.sources.storage import checkpoint_table

SLOTS = 500_000


class KeyFilter:
    """An approximate membership filter that broadcasts only the keys' hash slots, at most ``SLOTS`` values.

    Like a Bloom filter, it has no false negatives, and its false positive rate grows as it fills up. It can reduce the
    input to an exact step but cannot replace that step.
    """

    def __init__(self, keys_df: DataFrame, column: str):
        self._occupied = broadcast(
            checkpoint_table(keys_df.select(_slot(column).alias("_slot")).distinct())
        )

    def possible(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` may be in the key set. The column must have the same type as the keys."""
        return rows.join(self._occupied, _slot(column) == col("_slot"), "left_semi")

    def absent(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is definitely not in the key set (the complement of ``possible``)."""
        return rows.join(self._occupied, _slot(column) == col("_slot"), "left_anti")


def _slot(column: str) -> Column:
    return pmod(xxhash64(column), lit(SLOTS))
