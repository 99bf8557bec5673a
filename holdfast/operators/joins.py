"""Helpers for joining a large table to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.sql import quoted

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20

# Hot keys are the most frequent keys with at least HOT_KEY_ROWS rows, as estimated from a small sample.
MAX_HOT_KEYS = 256
HOT_KEY_ROWS = 50_000
PROBED_SHARE = 0.001
SALTS = 2048


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it is small. Larger ones use a shuffle join."""
    byte_size_exprs = [
        f"sum(octet_length({quoted(name)}))"
        for name, dtype in materialized_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *byte_sizes = materialized_df.selectExpr(
        "count(*)", *byte_size_exprs
    ).first()
    is_small = (
        row_count <= MAX_BROADCAST_ROWS
        and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_TEXT_BYTES
    )
    return broadcast(materialized_df) if is_small else materialized_df


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join, salting hot keys to distribute their rows across tasks.

    Adaptive query execution cannot split a skewed join when the other side is aggregated on the same keys, so the hot
    keys in ``lookup_df`` are replicated once per salt value instead. Hot key detection affects performance only.
    """
    key_hash = xxhash64(*join_keys)
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(PROBED_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = (
        sample_counts.filter(col("count") >= HOT_KEY_ROWS * PROBED_SHARE)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = [row.key for row in hot_key_counts.collect()]
    if not hot_keys:
        return rows.join(lookup_df, list(join_keys), how)

    dtypes = dict(rows.dtypes)
    is_hot = xxhash64(*[col(name).cast(dtypes[name]) for name in join_keys]).isin(
        hot_keys
    )
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % SALTS).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, SALTS - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
