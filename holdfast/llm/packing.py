"""Pack tokenized documents into fixed-length sequences with little padding.

Documents are tokenized once and split into full-window chunks plus a remainder. Planning uses only the histogram of
chunk lengths and produces a table of *slots*, which maps the n-th chunk of each length to its output position.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.corpus import deduplicate_by_key
from holdfast.llm.packing_plan import PackingPattern, plan_patterns
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.tokens import TOKEN_ID, Encoder, Vocabulary
from holdfast.operators.frames import create_literal_df, spread
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import checkpoint_table

WINDOW_TOKENS = 1024
MAX_WINDOW_TOKENS = 8192
MAX_PADDING_RATIO = 0.01
CHUNKS_PER_SALT_BUCKET = 100_000
MIN_SALT_BUCKETS = 8192
SLOT_SCHEMA = "slot_length bigint, first_rank bigint, pieces bigint, position bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = WINDOW_TOKENS,
    end_id: int = 0,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of at most ``window`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per chunk with ``doc_id``, ``start`` and
    ``length`` within the document, ``ids`` as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Sequences are numbered from 0 and filled contiguously from offset 0. Chunks whose sequence would exceed
    ``max_padding_ratio`` are concatenated and split at sequence boundaries, so only the last sequence can exceed it.

    Null text is treated as empty and yields a single token. Rows with a null ``doc_id`` are dropped, and duplicates are
    resolved by keeping the maximum text. Empty input returns an empty result. The layout is independent of input order
    and partitioning.
    """
    if not 1 <= window <= MAX_WINDOW_TOKENS:
        raise ValueError(f"A window must hold 1 to {MAX_WINDOW_TOKENS} ids")
    spark = docs.sparkSession
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    texts = spread(deduplicate_by_key(docs, "doc_id", "text"))
    chunks_df = ScratchDirectory(spark, "packing").store(
        texts.mapInArrow(
            partial(_tokenize_and_chunk, vocabulary, window, end_id), schema
        )
    )

    histogram = np.zeros(window + 1, np.int64)
    lengths, counts = arrays.numbers(
        chunks_df.groupBy("length").count().toArrow(), "length", "count"
    )
    histogram[lengths] = counts
    slots_df = create_literal_df(
        spark,
        _generate_slots(plan_patterns(histogram), window, max_padding_ratio),
        SLOT_SCHEMA,
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    assigned_df = _rank_chunks(chunks_df, histogram).join(
        broadcast(slots_df), join_condition
    )
    return _assign_sequences(
        assigned_df.withColumn(
            "position", expr("position + (rank - first_rank) * stride")
        ),
        window,
    )


def assemble_sequences(
    chunks_df: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded length ``n_tokens`` and ordered ``pieces``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    pad_hex = np.array(pad_id, TOKEN_ID).tobytes().hex()
    return (
        chunks_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            f"""rpad(
                aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)),
                {TOKEN_ID.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {window}), X'{pad_hex}'
            ) AS ids""",
            "n_tokens",
            "transform(pieces, piece -> struct(piece.offset, piece.doc_id, piece.start, piece.length)) AS pieces",
        )
    )


def _tokenize_and_chunk(
    vocabulary: Vocabulary, window: int, end_id: int, batches: Batches
) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in arrays.split_batches_by_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = arrays.lengths_to_offsets(-(-doc_lengths // window))
        doc_indices = arrays.offsets_to_parent_indices(chunk_offsets)
        starts = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * window
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        chunk_columns = {
            "start": starts,
            "length": lengths,
            "ids": arrays.to_binary_array(
                token_ids, arrays.lengths_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                **chunk_columns,
                "doc_tokens": doc_lengths[doc_indices],
            }
        )


def _rank_chunks(chunks_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the chunks of each length from 0. Skewed lengths are salted so no single task sorts all of their chunks."""
    bucket_counts = (
        histogram
        // min(histogram.sum() // MIN_SALT_BUCKETS + 1, CHUNKS_PER_SALT_BUCKET)
        + 1
    )
    bucket_count_sql = f"array({', '.join(map(str, bucket_counts))})[int(length)]"
    salted_df = chunks_df.withColumn(
        "lane", expr(f"pmod(xxhash64(doc_id, start), {bucket_count_sql})")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = checkpoint_table(
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    ranked_df = salted_df.withColumn("place", local_rank).join(
        broadcast_if_small(offsets_df), ["length", "lane"]
    )
    return ranked_df.withColumn("rank", expr("earlier + place - 1"))


def _generate_slots(
    patterns: list[PackingPattern], window: int, max_padding_ratio: float
) -> Iterator[tuple[int, ...]]:
    """Yield ``SLOT_SCHEMA`` rows. Positions are global token offsets across all sequences, including padding."""
    assigned_counts = Counter()
    deferred_counts = Counter()
    position = 0
    for lengths, repeats in patterns:
        if window - sum(lengths) > max_padding_ratio * window:
            for length in lengths:
                deferred_counts[length] += repeats
            continue
        for length, offset in zip(lengths, arrays.lengths_to_offsets(lengths).tolist()):
            yield length, assigned_counts[length], repeats, position + offset, window
            assigned_counts[length] += repeats
        position += repeats * window
    for length, num_chunks in sorted(deferred_counts.items(), reverse=True):
        yield length, assigned_counts[length], num_chunks, position, length
        position += num_chunks * length


def _assign_sequences(chunks_df: DataFrame, window: int) -> DataFrame:
    """Convert global positions to sequence IDs and offsets, splitting chunks that cross a sequence boundary."""
    capacity_sql = f"{window} - position % {window}"
    splits_sql = f"array(struct(0L, least(length, {capacity_sql})), struct({capacity_sql}, length - ({capacity_sql})))"
    return (
        chunks_df.selectExpr("*", f"inline({splits_sql}) AS (skipped, taken)")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, {TOKEN_ID.itemsize} * skipped + 1, {TOKEN_ID.itemsize} * taken) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
        )
    )
