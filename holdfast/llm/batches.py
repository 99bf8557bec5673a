"""Helpers for size-limited Arrow batches and offset arithmetic on flattened lists."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 64


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Batches:
    """Split batches to limit ``column`` to ``max_bytes`` per batch. A batch may exceed the limit by one value."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, stop in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = group_bounds(combined, keys)[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a record batch with the given schema."""
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return group boundaries by applying ``run_bounds`` to numeric key columns."""
    return run_bounds(*numbers(batch, *keys))


def numbers(batch: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    """Convert numeric columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy() for column in columns]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``values`` and return the indices of the matches in ``values`` and in ``sorted_array``."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    match_indices = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return match_indices, positions[match_indices]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. This is the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each numeric list as raw bytes, so Spark can transfer it without per-element processing."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of byte strings. Nulls are treated as empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode a string column to Python strings. Nulls are treated as empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences in a string column with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(to_strings(texts))
    return texts
