"""Exact Jaccard similarity self-join over word n-gram sets, using prefix trees.

1. Count n-grams across the corpus and rank them from rare to common. N-grams unique to one document cannot contribute
   to an overlap, so only their count is kept. Documents with identical sets are collapsed into one representative.
2. Apply prefix filtering: similar sets must share one of their rarest n-grams. Each n-gram maps to a *block*, keyed by
   the first document that contains it, and each set is assigned to the blocks of its rarest n-grams. Near-duplicates
   are therefore compared in a few blocks rather than once per n-gram.
3. Self-join each block using a prefix tree. Large blocks are sharded first, and each pair of shards is a *tile*.
4. Merge the results. Each tile returns a spanning forest and a link count per set instead of emitting the pairs.

Counting links requires every tile, so its cost is quadratic in the size of a group of distinct near-duplicates.
Clustering alone avoids this: the shards of a block are first joined along a tree, and only the sets outside the block's
largest cluster are then compared with all the others.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.sql import quoted
from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import deduplicate_by_key
from holdfast.llm.prefix_tree import build_bit_matrix, find_similar_sets
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.shingles import (
    FINGERPRINT_BITS,
    HASH_MULTIPLIER,
    SHINGLE_WORDS,
    min_overlap,
    build_shingle_sets,
    hash_words,
)
from holdfast.operators.frames import spread
from holdfast.operators.joins import broadcast_if_small, salted_join
from holdfast.sources.storage import checkpoint_table

SIMILARITY_PERCENT = 75
BUCKET_GRAMS = 1_500_000
SHARD_SETS = 512
SHARD_GRAMS = 250_000
TILE = ("block", "low_shard", "high_shard")
ORDERED_SET = pa.schema(
    dict.fromkeys(("doc_id", "size", "copies"), pa.int64())
    | dict.fromkeys(("ranks", "blocks"), pa.list_(pa.int64()))
)

# Document frequency, estimated from a small sample, at which an n-gram is a hot key. Only affects performance.
HOT_HOLDERS = 10_000
PROBED_SHARE = 0.002
MAX_HOT_GRAMS = 250_000

_ALL_SHARDS = "sequence(0, shards - 1)"
_TREE_NEIGHBOURS = "filter(array_distinct(array(shard, shard DIV 2, 2 * shard, 2 * shard + 1)), n -> n < shards)"


class _HotNgrams(NamedTuple):
    """N-grams too frequent for one task, sorted by hash. Their global ranks use estimated document frequencies."""

    grams: np.ndarray
    holders: np.ndarray
    blocks: np.ndarray


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    count_links: bool = True,
    bucket_grams: int = BUCKET_GRAMS,
) -> DataFrame:
    """Link and cluster documents whose ``width``-word n-gram sets have a Jaccard similarity of at least ``percent``.

    Requires ``doc_id`` and ``text``; other columns are ignored. Returns one row per document with ``n_shingles`` (its
    set size), ``component_id`` (the smallest id in its connected component) and, if ``count_links`` is set, ``n_links``
    (the number of documents it is directly linked to).

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words is one n-gram.
    Null texts and texts without words are never linked. Rows with a null id are dropped, and rows with the same id are
    deduplicated, keeping the greatest text. Empty input produces an empty result.

    Each task counts about ``bucket_grams`` n-grams, at roughly 100 bytes each; this setting does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent")
    texts = spread(deduplicate_by_key(docs, "doc_id", "text"))
    with ScratchDirectory(docs.sparkSession, "similarity") as scratch:
        digests_df = scratch.store(
            texts.mapInArrow(
                partial(_hash_shingle_sets, width),
                "doc_id bigint, n_shingles bigint, digest binary",
            )
        )
        sets_df = scratch.store(
            digests_df.where("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max("n_shingles").alias("size"),
                count("*").alias("copies"),
            )
        )
        buckets = math.ceil(
            (digests_df.agg(F.sum("n_shingles")).first()[0] or 1) / bucket_grams
        )
        candidates_df = scratch.store(
            _build_candidate_sets(
                _find_shared_ngrams(texts, width, buckets), sets_df, buckets, percent
            )
        )
        roots_df, links_df = _self_join_blocks(
            candidates_df, percent, count_links, scratch
        )
        clusters_df = (
            sets_df.withColumnRenamed("doc_id", "node")
            .join(roots_df, "node", "left")
            .join(links_df, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(root, node) AS root",
                "coalesce(links, 0) + copies - 1 AS links",
            )
        )
        result_df = salted_join(digests_df, clusters_df, ["digest"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return checkpoint_table(result_df if count_links else result_df.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each cluster from ``cluster_near_duplicates``."""
    deduplicated_df = deduplicate_by_key(
        docs, "doc_id", "text", *docs.drop("doc_id", "text").columns
    )
    clusters_df = cluster_near_duplicates(
        deduplicated_df, percent, width, count_links=False
    )
    duplicates_df = clusters_df.where("doc_id != component_id").select("doc_id")
    return deduplicated_df.join(
        broadcast_if_small(duplicates_df), "doc_id", "left_anti"
    ).select(*map(quoted, docs.columns))


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in arrays.split_batches_by_size(batches):
        yield batch["doc_id"].to_numpy(), *build_shingle_sets(
            *hash_words(batch["text"]), width
        )


def _hash_shingle_sets(width: int, batches: Batches) -> Batches:
    for ids, grams, offsets in _iter_shingle_sets(batches, width):
        digests = [
            xxhash.xxh3_128_digest(grams[start:stop])
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"doc_id": ids, "n_shingles": np.diff(offsets), "digest": digests}
        )


def _find_hot_ngrams(texts: DataFrame, width: int) -> _HotNgrams:
    def emit_postings(batches: Batches) -> Batches:
        for ids, grams, offsets in _iter_shingle_sets(batches, width):
            yield pa.record_batch(
                {
                    "gram": grams,
                    "doc_id": ids[arrays.offsets_to_parent_indices(offsets)],
                }
            )

    hot_df = (
        texts.sample(PROBED_SHARE, seed=0)
        .mapInArrow(emit_postings, "gram bigint, doc_id bigint")
        .groupBy("gram")
        .agg(
            ceil(count("*") / PROBED_SHARE).alias("holders"),
            F.min("doc_id").alias("block"),
        )
        .where(col("holders") >= HOT_HOLDERS)
        .orderBy(desc("holders"), "gram")
        .limit(MAX_HOT_GRAMS)
    )
    return _HotNgrams(
        *arrays.numbers(hot_df.toArrow().sort_by("gram"), "gram", "holders", "block")
    )


def _find_shared_ngrams(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Return the packed document ``ids``, global ranks and blocks of shared n-grams, bucketed by document."""
    hot = _find_hot_ngrams(texts, width)
    return (
        texts.mapInArrow(
            partial(_partition_ngrams, width, hot, buckets),
            "bucket int, grams binary, ids binary",
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_count_bucket_ngrams, hot, buckets),
            "bucket int, ids binary, ranks binary, blocks binary",
        )
    )


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column as raw int64 bytes, one row per bucket, to avoid shuffling one row per n-gram."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = arrays.run_bounds(bucket[order])
    packed = {
        name: arrays.to_binary_array(column[order], bounds)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _unpack_columns(batches: list[pa.RecordBatch], *columns: str) -> list[np.ndarray]:
    return [
        np.concatenate(
            [arrays.flatten_bytes(batch[name])[0] for batch in batches]
        ).view(np.int64)
        for name in columns
    ]


def _partition_ngrams(
    width: int, hot: _HotNgrams, buckets: int, batches: Batches
) -> Batches:
    """Bucket (n-gram, document id) pairs by n-gram. Hot n-grams are salted across all buckets."""
    for ids, grams, offsets in _iter_shingle_sets(batches, width):
        ids = ids[arrays.offsets_to_parent_indices(offsets)]
        bucket = grams % buckets
        hot_indices, _ = arrays.find_in_sorted(hot.grams, grams)
        bucket[hot_indices] = _document_bucket(ids[hot_indices], buckets)
        yield _pack_by_bucket(bucket, grams=grams, ids=ids)


def _document_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (ids.view(np.uint64) * np.uint64(HASH_MULTIPLIER) >> np.uint64(32)).view(
        np.int64
    ) % buckets


def _count_bucket_ngrams(hot: _HotNgrams, buckets: int, batches: Batches) -> Batches:
    """Compute document frequencies for one bucket, then rebucket its shared n-grams by document."""
    if not (packed_batches := list(batches)):
        return
    grams, ids = _unpack_columns(packed_batches, "grams", "ids")
    order = np.argsort(grams)
    grams, ids = grams[order], ids[order]
    bounds = arrays.run_bounds(grams)
    grams = grams[bounds[:-1]]
    doc_freqs = np.diff(bounds)
    blocks = np.minimum.reduceat(ids, bounds[:-1])
    hot_indices, lookup_indices = arrays.find_in_sorted(hot.grams, grams)
    doc_freqs[hot_indices], blocks[hot_indices] = (
        hot.holders[lookup_indices],
        hot.blocks[lookup_indices],
    )

    shared_indices = np.flatnonzero(doc_freqs > 1)
    local_counts = bounds[shared_indices + 1] - bounds[shared_indices]
    ids = ids[arrays.concat_ranges(bounds[shared_indices], local_counts)]
    gram_indices = np.repeat(shared_indices, local_counts)
    order = np.argsort(ids)
    ids = ids[order]
    gram_indices = gram_indices[order]
    ranks = (
        np.log2(doc_freqs[gram_indices]).astype(np.int64) << FINGERPRINT_BITS
        | grams[gram_indices]
    )
    yield _pack_by_bucket(
        _document_bucket(ids, buckets),
        ids=ids,
        ranks=ranks,
        blocks=blocks[gram_indices],
    )


def _build_candidate_sets(
    shared_ngrams_df: DataFrame, sets_df: DataFrame, buckets: int, percent: int
) -> DataFrame:
    """Return sets with enough shared n-grams to possibly match, with their sorted shared ``ranks`` and ``blocks``."""

    def partition_sets(batches: Batches) -> Batches:
        for batch in batches:
            ids, sizes, copies = arrays.numbers(batch, "doc_id", "size", "copies")
            yield _pack_by_bucket(
                _document_bucket(ids, buckets), set_ids=ids, sizes=sizes, copies=copies
            )

    def assemble_sets(batches: Batches) -> Batches:
        if not (packed_batches := list(batches)):
            return
        ids, ranks, blocks = _unpack_columns(packed_batches, "ids", "ranks", "blocks")
        set_ids, sizes, copies = _unpack_columns(
            packed_batches, "set_ids", "sizes", "copies"
        )
        order = np.argsort(ids)
        starts, stops = (
            np.searchsorted(ids, set_ids, side, order) for side in ("left", "right")
        )
        prefix_lengths = stops - starts - min_overlap(sizes, percent) + 1
        rows = []
        for i in np.flatnonzero(prefix_lengths > 0):
            indices = order[starts[i] : stops[i]]
            indices = indices[np.argsort(ranks[indices])]
            rows.append(
                (
                    set_ids[i],
                    sizes[i],
                    copies[i],
                    ranks[indices],
                    np.unique(blocks[indices[: prefix_lengths[i]]]),
                )
            )
        yield arrays.rows_to_batch(rows, ORDERED_SET)

    bucketed_sets_df = sets_df.mapInArrow(
        partition_sets, "bucket int, set_ids binary, sizes binary, copies binary"
    )
    combined_df = shared_ngrams_df.unionByName(
        bucketed_sets_df, allowMissingColumns=True
    ).repartitionById(buckets, "bucket")
    return combined_df.mapInArrow(assemble_sets, from_arrow_schema(ORDERED_SET))


def _self_join_blocks(
    candidates_df: DataFrame, percent: int, all_tiles: bool, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each linked set's ``root`` and number of ``links``. Counts are only complete with ``all_tiles``."""
    exploded_df = candidates_df.withColumn("block", explode("blocks"))
    blocks_df = scratch.store(
        exploded_df.groupBy("block")
        .agg(count("*").alias("sets"), _shard_count())
        .where("sets > 1")
    )
    sharded_df = salted_join(exploded_df, blocks_df, ["block"]).withColumn(
        "shard", expr("pmod(xxhash64(doc_id), shards)")
    )
    forests_df = scratch.store(
        _join_shards(
            sharded_df, _ALL_SHARDS if all_tiles else _TREE_NEIGHBOURS, percent
        )
    )
    roots_df = connected_components(forests_df, scratch)
    if (
        not all_tiles
        and not (
            large_blocks_df := blocks_df.where("shards > 2").select("block")
        ).isEmpty()
    ):
        roots_df = _link_remaining_sets(
            salted_join(exploded_df, large_blocks_df, ["block"]),
            roots_df,
            percent,
            scratch,
        )
    return roots_df, forests_df.groupBy("node").agg(F.sum("links").alias("links"))


def _shard_count(condition: str = "true", name: str = "shards") -> Column:
    """Build an aggregate expression for the number of shards needed by a block's sets that match ``condition``."""
    total_grams_sql = f"sum(if({condition}, least(size(ranks), {SHARD_GRAMS // 2}), 0))"
    return expr(
        f"ceil(greatest(count_if({condition}) / {SHARD_SETS}, {total_grams_sql} / {SHARD_GRAMS})) AS {name}"
    )


def _link_remaining_sets(
    exploded_df: DataFrame, roots_df: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Compare each set outside its block's largest cluster with the rest of the block, and return the updated roots."""
    clustered_df = exploded_df.join(
        roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered_df = scratch.store(
        clustered_df.withColumn("root", coalesce("root", "doc_id"))
    )
    cluster_sizes_df = clustered_df.groupBy("block", "root").count()
    largest_clusters_df = cluster_sizes_df.groupBy("block").agg(
        expr("max_by(root, struct(count, root)) AS largest")
    )
    flagged_df = salted_join(clustered_df, largest_clusters_df, ["block"]).withColumn(
        "is_stray", expr("root != largest")
    )
    blocks_df = flagged_df.groupBy("block").agg(
        _shard_count("is_stray", "of_strays"), _shard_count("NOT is_stray", "of_class")
    )
    sharded_df = salted_join(
        flagged_df, scratch.store(blocks_df.where("of_strays > 0")), ["block"]
    ).selectExpr(
        "*",
        "if(is_stray, pmod(xxhash64(doc_id), of_strays), of_strays + pmod(xxhash64(doc_id), of_class)) AS shard",
        "if(is_stray, of_strays + of_class, of_strays) AS shards",
    )
    return connected_components(
        roots_df.unionByName(
            _join_shards(sharded_df, _ALL_SHARDS, percent).drop("links")
        ),
        scratch,
    )


def _join_shards(
    sharded_df: DataFrame, other_shards_sql: str, percent: int
) -> DataFrame:
    """Join each ``shard`` of a ``block`` with the shards listed by the array expression ``other_shards_sql``."""
    return (
        sharded_df.withColumn("other", expr(f"explode({other_shards_sql})"))
        .selectExpr(
            "block",
            "least(shard, other) AS low_shard",
            "greatest(shard, other) AS high_shard",
            *("shard", "doc_id", "size", "copies", "ranks"),
            "filter(blocks, earlier -> earlier < block) AS earlier_blocks",
        )
        .repartition(*TILE)
        .sortWithinPartitions(*TILE, "shard")
        .mapInArrow(
            partial(_join_tiles, percent), "node bigint, root bigint, links bigint"
        )
    )


def _join_tiles(percent: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_group(batches, TILE):
        tiles = [
            batch.slice(start, stop - start)
            for start, stop in pairwise(arrays.group_bounds(batch, TILE))
        ]
        roots, link_counts = map(
            np.concatenate, zip(*[_join_tile(tile, percent) for tile in tiles])
        )
        nodes = batch["doc_id"].to_numpy()
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _join_tile(tile: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's smallest connected id and link count, using only pairs whose first common block is this one."""
    ids, sizes, copies, shards = arrays.numbers(
        tile, "doc_id", "size", "copies", "shard"
    )
    build_rows, probe_rows = (
        np.flatnonzero(shards == side)
        for side in arrays.numbers(tile, "low_shard", "high_shard")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    if not len(build_rows) or not len(probe_rows):
        return roots, link_counts

    blocks, offsets = arrays.flatten_lists(tile["earlier_blocks"])
    earlier_block_bits = build_bit_matrix(
        arrays.offsets_to_parent_indices(offsets),
        np.unique(blocks, return_inverse=True)[1],
        len(ids),
    )
    for row, matches in find_similar_sets(
        *arrays.flatten_lists(tile["ranks"]), sizes, build_rows, probe_rows, percent
    ):
        new_matches = matches[
            ~(earlier_block_bits[matches] & earlier_block_bits[row]).any(axis=1)
        ]
        link_counts[row] += copies[new_matches].sum()
        link_counts[new_matches] += copies[row]
        roots_to_merge = np.append(roots[new_matches], roots[row])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots, link_counts
