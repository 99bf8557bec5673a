"""DataFrame reshaping utilities shared across operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import to_aliased_columns, quoted, sql_struct, text
from holdfast.sources.storage import checkpoint_table

LINES_PER_BLOCK = 256
LARGE_FILE_BYTES = 1 << 18
TOP_N_SALT_BUCKETS = 256


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    data_type: str = "double",
    name: str = "column_name",
    value: str = "value",
    keep_partitioning: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` to long format, casting their values to a common type.

    Spark's ``unpivot`` discards partitioning information. Set ``keep_partitioning`` to use ``stack`` instead, which
    avoids another shuffle for windows or aggregations on a ``keep`` column the input is already partitioned by.
    """
    cast_exprs = [
        f"CAST({quoted(column)} AS {data_type}) AS {quoted(column)}"
        for column in columns
    ]
    wide_df = df.selectExpr(*map(quoted, keep), *cast_exprs)
    if keep_partitioning:
        stack_args = ", ".join(
            f"{text(column)}, {quoted(column)}" for column in columns
        )
        stack_expr = (
            f"stack({len(columns)}, {stack_args}) AS ({quoted(name)}, {quoted(value)})"
        )
        return wide_df.selectExpr(*map(quoted, keep), stack_expr)
    return wide_df.unpivot(list(keep), list(map(quoted, columns)), name, value)


def aggregate_rows(df: DataFrame, row_exprs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Build a fixed-size report in a single scan, with one row per mapping of aggregate expressions."""
    return df.selectExpr(f"{_struct_array_expr(row_exprs)} AS report").selectExpr(
        "inline(report)"
    )


def aggregate_reports(
    df: DataFrame, *reports: Iterable[Mapping[str, str]]
) -> list[DataFrame]:
    """Like ``aggregate_rows``, but build several reports in a single scan."""
    aggregated_df = checkpoint_table(
        df.selectExpr(
            *(
                f"{_struct_array_expr(row_exprs)} AS report_{n}"
                for n, row_exprs in enumerate(reports)
            )
        )
    )
    return [
        aggregated_df.selectExpr(f"inline({report})")
        for report in aggregated_df.columns
    ]


def _struct_array_expr(row_exprs: Iterable[Mapping[str, str]]) -> str:
    return f"array({', '.join(sql_struct(**fields) for fields in row_exprs)})"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's terms. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def explode_data_lines(
    files: DataFrame, lines_expr: str, keep: Sequence[str]
) -> DataFrame:
    """Explode the array expression ``lines_expr`` into rows of ``line_no`` and ``line``, skipping the header.

    Files with large ``content`` are split into blocks of lines and repartitioned, so that all cores share the parsing
    regardless of table size. Small files are not shuffled unless they have fewer partitions than cores.
    """
    blocks_expr = f"""transform(
        sequence(0, (size(lines) - 2) DIV {LINES_PER_BLOCK}),
        block -> slice(lines, block * {LINES_PER_BLOCK} + 2, {LINES_PER_BLOCK})
    )"""
    small_file_blocks, large_file_blocks = (
        files.where(f"octet_length(content) {comparison} {LARGE_FILE_BYTES}")
        .selectExpr(*keep, f"{lines_expr} AS lines")
        .selectExpr(*keep, f"posexplode({blocks_expr}) AS (block, lines)")
        for comparison in ("<", ">=")
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        files.select("content").rdd.getNumPartitions(),
    )
    return (
        spread(small_file_blocks)
        .union(large_file_blocks.repartition(num_partitions))
        .selectExpr(*keep, "block", "posexplode(lines) AS (place, line)")
        .selectExpr(*keep, f"block * {LINES_PER_BLOCK}L + place + 1 AS line_no", "line")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add group-level aggregates to each row. ``keys`` must have low cardinality, such as a column of column names.

    Aggregates with ``groupBy`` and joins the result back, since a window would process each group in a single task.
    """
    checkpointed_df = checkpoint_table(df)
    totals_df = checkpointed_df.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))
    if not keys:
        return checkpointed_df.withColumn(
            "_totals", totals_df.select(struct("*")).scalar()
        ).select(*df.columns, "_totals.*")
    return checkpointed_df.join(broadcast(totals_df), list(keys)).select(
        *df.columns, *agg_exprs
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked by ``order_by``.

    A first pass salts each group by input partition ID and limits each bucket, so no task sorts a whole skewed group.
    """
    salted_df = df.withColumn("_set", spark_partition_id() % TOP_N_SALT_BUCKETS)
    for partition_columns in ([*keys, "_set"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        salted_df = salted_df.withColumn("_place", row_number).where(
            f"_place <= {limit}"
        )
    return salted_df.drop("_set", "_place")


def with_row_number(df: DataFrame, name: str, order_by: str) -> DataFrame:
    """Add a 1-based row number. This runs in a single task, so use it only on aggregated or limited data."""
    return df.withColumn(name, expr(f"row_number() OVER (ORDER BY {order_by})"))


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric Arrow columns to a NumPy matrix with one row per record."""
    return np.column_stack(
        [np.asarray(batch.column(column), dtype=np.float64) for column in columns]
    )


def deduplicate_events(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Select the distinct rows of ``keys`` and ``columns``. Each task drops its own duplicates before the shuffle."""
    return df.select(*keys, *columns).distinct()
