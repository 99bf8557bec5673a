"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id, so duplicate vectors cause no skew. Each query searches its home shard first, then
the rest in rounds of increasing size. Its k-th best score so far is a lower bound that later rounds use to prune tree
nodes and candidates. Queries are streamed through each tree in blocks; nothing is collected or broadcast.
"""

import math
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.corpus import deduplicate_by_key
from holdfast.llm.kd_tree import NO_SCORE, KDTree
from holdfast.sources.storage import checkpoint_table

SHARD_COORDINATES = 2_000_000
QUERY_BLOCK = 1024
WAVE_GROWTH = 8
LONG_LIMIT = 9.2e18


def quantize_vector(vector_col: str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is null, non-finite or overflows a long."""
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < LONG_LIMIT, floor(x)))


def top_k_neighbors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, or all of them if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and the vector with the query's own id is excluded.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a long. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. An empty input produces an
    empty result.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    valid_vectors = checkpoint_table(_filter_valid_vectors(vectors))
    valid_queries = checkpoint_table(_filter_valid_vectors(queries))
    stats_exprs = (
        "count(*)",
        "max(size(vector))",
        "max(greatest(array_max(vector), -array_min(vector)))",
    )
    num_rows, dimensions, max_abs_value = (
        value or 1
        for value in valid_vectors.union(valid_queries).selectExpr(*stats_exprs).first()
    )
    num_shards = max(
        math.ceil(num_rows * dimensions / SHARD_COORDINATES),
        valid_vectors.sparkSession.sparkContext.defaultParallelism,
    )
    search = partial(
        _search_shard,
        k,
        dimensions,
        np.float64 if dimensions * max_abs_value**2 < 2**53 else object,
    )

    home_shard = pmod(xxhash64("vec_id"), lit(num_shards))
    sharded_vectors = valid_vectors.select(
        "*", lit(None).cast("bigint").alias("floor"), home_shard.alias("shard")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k, shards_searched = None, 0
    while shards_searched < num_shards:
        round_end = min(max(shards_searched * WAVE_GROWTH, 1), num_shards)
        shard_offsets = explode(
            sequence(lit(shards_searched), lit(round_end - 1))
        ).alias("step")
        routed_queries = (
            _add_score_lower_bounds(valid_queries, top_k, k)
            .select("*", shard_offsets)
            .withColumn("step", (home_shard + col("step")) % num_shards)
        )
        matches = (
            sharded_vectors.unionByName(
                routed_queries.withColumnRenamed("step", "shard")
            )
            .repartitionById(num_shards, col("shard").cast("int"))
            .sortWithinPartitions(col("floor").isNotNull())
            .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        )
        candidates = (
            matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        )
        top_k = checkpoint_table(
            candidates.withColumn("rank", rank).filter(col("rank") <= k)
        )
        shards_searched = round_end
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select("vec_id", col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_key(
        vectors.filter(squared_norm < LONG_LIMIT), "vec_id", "vector"
    )


def _add_score_lower_bounds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    if top_k is None:
        return queries.withColumn("floor", lit(NO_SCORE))
    lower_bounds = top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(lower_bounds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )


def _search_shard(k: int, dimensions: int, number: type, batches: Batches) -> Batches:
    """Build a KD-tree from the rows with a null ``floor``, which must come first, and query it with the rest."""

    def to_matrix(rows: pa.RecordBatch) -> np.ndarray:
        values, offsets = arrays.flatten_lists(rows["vector"])
        padded = np.zeros((len(rows), dimensions), np.int64)
        padded[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
        return padded.astype(number)

    blocks = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [0, *range(batch["floor"].null_count, len(batch), QUERY_BLOCK), len(batch)]
        )
        if start < stop
    )
    tree = None
    for is_point_group, group in groupby(
        blocks, lambda block: block["floor"].null_count > 0
    ):
        if is_point_group:
            points = pa.concat_batches(list(group))
            tree = KDTree(points["vec_id"].to_numpy(), to_matrix(points))
        elif tree is not None:
            for block in group:
                query_ids, lower_bounds = arrays.numbers(block, "vec_id", "floor")
                query_indices, neighbor_ids, scores = tree.search(
                    query_ids, to_matrix(block), lower_bounds, k
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_indices],
                        "vec_id": neighbor_ids,
                        "score": scores,
                    }
                )
