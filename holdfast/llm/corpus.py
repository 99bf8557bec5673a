"""Corpus table schemas and shared helpers for reading, deduplication and fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct

from holdfast.functions.sql import quoted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str, order_col: str, *extra_cols: str
) -> DataFrame:
    """Select the given columns, drop null keys and keep the row with the greatest ``order_col`` for each key.

    Ties are broken by ``extra_cols``, compared as strings. The duplicate check scans only the key column, so full
    rows are not shuffled when the keys are already unique.
    """
    columns = [quoted(name) for name in (order_col, *extra_cols)]
    keyed_df = df.filter(col(key).isNotNull()).select(col(key).cast("bigint"), *columns)
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    sort_key = struct(columns[0], *[col(name).cast("string") for name in columns[1:]])
    return (
        keyed_df.groupBy(key)
        .agg(max_by(struct(*columns), sort_key).alias("greatest"))
        .select(key, "greatest.*")
    )


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign a 0-based fold using the CRC-32 of the key cast to a string, modulo ``num_folds``."""
    return crc32(col(key).cast("string")) % num_folds
