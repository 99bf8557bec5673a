"""Running aggregates that stay parallel when keys are skewed."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    spark_partition_id,
    struct,
)

from holdfast.sources.storage import checkpoint_table


class _Measure(NamedTuple):
    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(own: Column, offset: Column) -> Column:
    return coalesce(own + offset, own, offset)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and minima of SQL expressions per key, up to and including the current row.

    A plain window would sort each key in one task. Instead, the table is range-partitioned, the window runs within
    each partition, and offsets from preceding partitions are joined back. ``order_by`` must be unique within a key.
    """
    measures = [
        _Measure(name, F.expr(expr), F.sum, _null_safe_add)
        for name, expr in (sums or {}).items()
    ]
    measures += [
        _Measure(name, F.expr(expr), F.min, least)
        for name, expr in (minima or {}).items()
    ]

    # Range boundaries are sampled, so checkpoint to give both branches of the plan the same partitions.
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        measure.name: measure.aggregate(measure.value).over(local_window)
        for measure in measures
    }
    result_df = partitioned_df.repartitionById(
        max(num_partitions, 1), "_range"
    ).withColumns(local_aggs)
    if num_partitions > 1:
        # Safe to broadcast: at most one key spans each boundary, so there are fewer offset rows than partitions.
        offsets_df = broadcast(
            _compute_partition_offsets(partitioned_df, keys, measures)
        )
        result_df = result_df.join(
            offsets_df, struct(*keys, "_range") == col("_piece"), "left"
        ).withColumns(
            {
                measure.name: measure.combine(
                    col(measure.name), col("_carry")[measure.name]
                )
                for measure in measures
            }
        )
    return result_df.select(*df.columns, *local_aggs)


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    """Aggregate preceding partitions into ``_carry`` for each (key, partition) ``_piece`` after the key's first."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        measure.aggregate(measure.name).over(preceding_window).alias(measure.name)
        for measure in measures
    ]
    return (
        partitioned_df.groupBy(*keys, "_range")
        .agg(
            *[
                measure.aggregate(measure.value).alias(measure.name)
                for measure in measures
            ]
        )
        .select(
            struct(*keys, "_range"), struct(*offsets), count("*").over(preceding_window)
        )
        .toDF("_piece", "_carry", "_earlier")
        .filter("_earlier > 0")
    )
