"""Exact substring deduplication across a corpus using a sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is the position of its minimizer: the *seed* (a
substring one third as long) with the smallest hash. Identical windows have identical seeds at the same offsets, and
adjacent windows usually share an anchor, forming a *segment*. Only suffixes at anchors whose seed occurs more than once
are sorted, so only a small fraction of the bytes is shuffled.

Segments are partitioned by seed, and each task sorts the forward and backward suffixes at its anchors. A window is
repeated if the bytes around another anchor match those around its own far enough in both directions.

Skewed seeds are salted across several tasks. Each task finds its local repeats, splits its segments into narrower bands
of windows, deduplicates them, and rekeys them for the next round by the longer substring their windows share.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.corpus import deduplicate_by_key
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.suffix_sort import PrefixHashes, SuffixArray, sort_suffixes
from holdfast.operators.frames import spread
from holdfast.operators.joins import salted_join
from holdfast.sources.storage import checkpoint_table

WINDOW_BYTES = 200
GROUP_STRETCHES = 1024
BANDS_PER_CUT = 12
SCAN_BYTES = 1 << 17
GROUP = ("key", "part")

# Rows with a null key are confirmed repeated spans; all other rows are segments awaiting comparison.
STRETCH = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "stop", "anchor", "key"), pa.int64()),
        "bytes": pa.binary(),
    }
)
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


@dataclass(frozen=True)
class _WindowConfig:
    window: int

    @property
    def seed(self) -> int:
        return max(self.window // 3, 1)

    @property
    def offsets(self) -> int:
        """Number of possible anchor positions in a window."""
        return self.window - self.seed + 1


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per document with ``n_bytes``, the maximal
    removed ``spans`` as ``start`` and ``stop`` byte offsets, and the ``kept`` bytes. A span may split a UTF-8 character.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and duplicates are
    resolved by keeping the maximum text. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window must have at least one byte")
    texts = deduplicate_by_key(docs, "doc_id", "text")
    with ScratchDirectory(docs.sparkSession, "repeats") as scratch:
        repeats_df = reduce(
            DataFrame.union, _find_repeated_spans(texts, _WindowConfig(window), scratch)
        )
        spans_df = checkpoint_table(
            repeats_df.groupBy("doc_id").agg(
                collect_list(struct("start", "stop")).alias("spans")
            )
        )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return texts.join(spans_df.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )


def _find_repeated_spans(
    texts: DataFrame, config: _WindowConfig, scratch: ScratchDirectory
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans whose union covers exactly the repeated windows."""
    schema = from_arrow_schema(STRETCH)
    band = 1
    while band < config.offsets:
        band *= BANDS_PER_CUT

    current_df = scratch.store(spread(texts).mapInArrow(partial(_scan, config), schema))
    has_bytes = False
    yield current_df.where("key IS NULL")
    while not (segments_df := current_df.where("key IS NOT NULL")).isEmpty():
        key_counts_df = segments_df.groupBy("key").count().where("count > 1")
        duplicate_keys_df = scratch.store(
            key_counts_df.select(
                "key", ceil(col("count") / GROUP_STRETCHES).alias("parts")
            )
        )
        candidates_df = salted_join(segments_df, duplicate_keys_df, ["key"])
        if not has_bytes:
            candidates_df = _fetch_segment_bytes(candidates_df, texts)
        band = max(band // BANDS_PER_CUT, 1)
        salted_df = candidates_df.withColumn(
            "part", pmod(xxhash64("doc_id", "start"), "parts")
        )
        partitioned_df = salted_df.repartition(*GROUP).sortWithinPartitions(*GROUP)
        current_df = scratch.store(
            partitioned_df.mapInArrow(partial(_compare_segments, config, band), schema)
        )
        has_bytes = True
        yield current_df.where("key IS NULL")


def _scan(config: _WindowConfig, batches: Batches) -> Batches:
    """Yield each text's segments. Long texts are scanned in overlapping chunks so every window fits in one chunk."""
    for batch in arrays.split_batches_by_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        chunk_segments = [
            _find_anchor_segments(
                config,
                data[chunk_start : chunk_start + SCAN_BYTES + config.window - 1],
                offsets - chunk_start,
                chunk_start,
            )
            for chunk_start in range(0, len(data) - config.window + 1, SCAN_BYTES)
        ]
        if not chunk_segments:
            continue
        starts, stops, anchors, keys, digests = map(
            np.concatenate, zip(*chunk_segments)
        )
        has_duplicate, is_first = _find_duplicate_segments(data, starts, stops, digests)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        starts, stops, anchors = (
            positions - offsets[doc_indices] for positions in (starts, stops, anchors)
        )
        yield _build_segment_batch(
            *_merge_spans(
                doc_ids[has_duplicate], starts[has_duplicate], stops[has_duplicate]
            )
        )
        yield _build_segment_batch(doc_ids, starts, stops, anchors, keys).filter(
            is_first
        )


def _find_anchor_segments(
    config: _WindowConfig, data: np.ndarray, doc_offsets: np.ndarray, chunk_start: int
) -> tuple[np.ndarray, ...]:
    """Return start, stop, anchor, seed hash and content hash for each run of windows sharing an anchor and document."""
    hashes = PrefixHashes(data)
    seed_hashes = hashes.of_all(config.seed)
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    minimizers = seed_hashes & ~position_mask | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    width = 1
    while width < config.offsets:
        step = min(width, config.offsets - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    run_bounds = arrays.run_bounds(minimizers)
    anchors = (minimizers[run_bounds[:-1]] & position_mask).astype(np.int64)
    next_doc_indices = np.searchsorted(doc_offsets, anchors, "right")
    starts = np.maximum(run_bounds[:-1], doc_offsets[next_doc_indices - 1])
    stops = np.minimum(
        run_bounds[1:] - 1 + config.window, doc_offsets[next_doc_indices]
    )
    starts, stops, anchors = (
        positions[stops - starts >= config.window]
        for positions in (starts, stops, anchors)
    )
    keys = seed_hashes[anchors].view(np.int64)
    digests = hashes.of(starts, stops - starts)
    return (
        starts + chunk_start,
        stops + chunk_start,
        anchors + chunk_start,
        keys,
        digests,
    )


def _find_duplicate_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return masks for segments with an exact duplicate in the batch (e.g. periodic text) and for first occurrences."""
    _, unique_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    first_indices = unique_indices[inverse]
    is_first = np.ones(len(starts), dtype=bool)
    raw_bytes = data.tobytes()
    candidate_indices = np.flatnonzero(first_indices != np.arange(len(starts)))
    bounds = (
        positions[indices].tolist()
        for indices in (candidate_indices, first_indices[candidate_indices])
        for positions in (starts, stops)
    )
    is_first[candidate_indices] = [
        raw_bytes[start:stop] != raw_bytes[first_start:first_stop]
        for start, stop, first_start, first_stop in zip(*bounds)
    ]
    has_duplicate = ~is_first
    has_duplicate[first_indices[has_duplicate]] = True
    return has_duplicate, is_first


def _fetch_segment_bytes(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidate segments to their documents and extract each segment's bytes."""
    fields = ["start", "stop", "anchor", "key", "parts"]

    def extract_bytes(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            doc_indices = arrays.offsets_to_parent_indices(
                arrays.lengths_to_offsets(batch["wanted"].value_lengths().to_numpy())
            )
            doc_bytes, (starts, stops) = arrays.to_byte_strings(
                batch["text"]
            ), arrays.numbers(segments, "start", "stop")
            segment_bytes = [
                doc_bytes[i][start:stop]
                for i, start, stop in zip(
                    doc_indices.tolist(), starts.tolist(), stops.tolist()
                )
            ]
            yield segments.append_column(
                "doc_id", batch["doc_id"].take(doc_indices)
            ).append_column("bytes", pa.array(segment_bytes))

    doc_segments_df = candidates_df.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    schema = candidates_df.select(*fields, "doc_id", "bytes").schema
    return texts.join(doc_segments_df.hint("merge"), "doc_id").mapInArrow(
        extract_bytes, schema
    )


def _compare_segments(config: _WindowConfig, band: int, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_group(
        arrays.split_batches_by_size(batches, "bytes"), GROUP
    ):
        yield _find_repeats_in_groups(config, batch)
        yield _split_segments_by_band(
            config, band, batch.filter(batch["parts"].to_numpy() > 1)
        )


def _find_repeats_in_groups(
    config: _WindowConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """For each segment that shares windows with another in its group, return the span from the first to the last."""
    doc_ids, starts, stops, anchors = arrays.numbers(
        batch, "doc_id", "start", "stop", "anchor"
    )
    (data, offsets), group_bounds = arrays.flatten_bytes(
        batch["bytes"]
    ), arrays.group_bounds(batch, GROUP)
    anchor_positions = offsets[:-1] + anchors - starts
    forward = sort_suffixes(data, anchor_positions, stops - anchors, group_bounds)
    backward = sort_suffixes(
        data[::-1], len(data) - anchor_positions, anchors - starts, group_bounds
    )

    min_offsets = np.full(len(doc_ids), config.offsets)
    max_offsets = np.full(len(doc_ids), -1)
    for offset in range(config.offsets):
        window_keys = _classes(forward, config.window - offset) * (
            len(doc_ids) + 1
        ) + _classes(backward, offset)
        order = np.argsort(window_keys, kind="stable")
        adjacent_matches = np.flatnonzero(np.diff(window_keys[order]) == 0)
        matched_rows = order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
        min_offsets[matched_rows], max_offsets[matched_rows] = (
            np.minimum(min_offsets[matched_rows], offset),
            offset,
        )
    return _build_segment_batch(
        doc_ids, anchors - max_offsets, anchors - min_offsets + config.window
    ).filter(max_offsets >= 0)


def _classes(suffixes: SuffixArray, length: int) -> np.ndarray:
    """Assign the same group ID to suffixes whose first ``length`` bytes match."""
    group_ids = np.empty_like(suffixes.order)
    group_ids[suffixes.order] = np.cumsum(suffixes.common < length)
    return group_ids


def _split_segments_by_band(
    config: _WindowConfig, band: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Split segments every ``band`` anchor offsets, deduplicate per group, and rekey by each band's shared bytes."""
    unique_subsegments = {}
    group_ids = arrays.offsets_to_parent_indices(arrays.group_bounds(batch, GROUP))
    columns = [
        column.tolist()
        for column in (group_ids, *arrays.numbers(batch, "doc_id", "start", "anchor"))
    ]
    for group_id, doc_id, start, anchor, segment in zip(
        *columns, arrays.to_byte_strings(batch["bytes"])
    ):
        anchor_offset = anchor - start
        for low in range(
            (config.window + anchor_offset - len(segment)) // band * band,
            anchor_offset + 1,
            band,
        ):
            high = min(low + band, config.offsets) - 1
            key = (
                xxhash.xxh3_64_intdigest(
                    segment[anchor_offset - low : anchor_offset - high + config.window],
                    low,
                )
                >> 1
            )
            slice_start = max(anchor_offset - high, 0)
            subsegment = segment[slice_start : anchor_offset - low + config.window]
            unique_subsegments.setdefault(
                (group_id, subsegment),
                (
                    doc_id,
                    start + slice_start,
                    start + slice_start + len(subsegment),
                    anchor,
                    key,
                    subsegment,
                ),
            )
    return (
        _build_segment_batch(*zip(*unique_subsegments.values()))
        if unique_subsegments
        else _build_segment_batch([])
    )


def _build_segment_batch(*columns) -> pa.RecordBatch:
    """Build a batch with the ``STRETCH`` schema from its leading columns, filling the rest with nulls."""
    null_columns = [
        pa.nulls(len(columns[0]), data_type)
        for data_type in STRETCH.types[len(columns) :]
    ]
    return pa.record_batch(
        [*map(pa.array, columns, STRETCH.types), *null_columns], STRETCH
    )


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document."""
    positions = np.concatenate([starts, stops])
    deltas = np.repeat([1, -1], len(starts))
    doc_ids = np.tile(doc_ids, 2)
    order = np.lexsort((positions, doc_ids))
    depth = np.cumsum(deltas[order])
    start_indices = order[(depth == 1) & (deltas[order] == 1)]
    stop_indices = order[depth == 0]
    return doc_ids[start_indices], positions[start_indices], positions[stop_indices]


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_batches_by_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        span_offsets = arrays.lengths_to_offsets(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        bounds = [field.to_numpy() for field in batch["spans"].flatten().flatten()]
        doc_indices, starts, stops = _merge_spans(
            arrays.offsets_to_parent_indices(span_offsets), *bounds
        )
        merged_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))

        boundaries = np.column_stack([starts, stops]) + offsets[doc_indices, None]
        keep_mask = np.repeat(
            np.arange(boundaries.size + 1) % 2 == 0,
            np.diff(boundaries.ravel(), prepend=0, append=len(data)),
        )
        retained_bytes = arrays.to_binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(stops - starts)[merged_offsets],
        )
        spans = arrays.to_list_array(
            pa.StructArray.from_arrays([starts, stops], fields=list(SPAN)),
            merged_offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
