"""Detect benchmark contamination using MinHash containment search followed by exact verification.

A short item and a long document that quotes it have a Jaccard similarity near zero, so their signatures would rarely
match. Instead, only the item is sketched, using its smallest n-gram hashes, and the sketch values are looked up in the
document's hashes. Items are partitioned by size, and the largest size in a partition sets the sketch length: one more
than the number of n-grams such an item can miss and still meet the threshold. This guarantees no false negatives.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, size, xxhash64

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.shingles import (
    SHINGLE_WORDS,
    min_overlap,
    build_shingle_sets,
    hash_words,
)
from holdfast.operators.frames import spread
from holdfast.sources.storage import checkpoint_table

CONTAINMENT_PERCENT = 75
BLOCK_SHINGLES = 2_000_000
FILTER_SLOTS_PER_VALUE = 32
MATCH_COLUMNS = ("item_id", "item_shingles", "shared_shingles")
NOT_ALPHANUMERIC = re.compile(r"[\W_]+")


def find_contaminated_pairs(
    docs: DataFrame,
    items: DataFrame,
    percent: int = CONTAINMENT_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return pairs where a document contains at least ``percent`` of an item's distinct ``width``-word n-grams.

    ``docs`` needs ``doc_id`` and ``text``, and ``items`` needs ``item_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio, ``containment``.

    Matching ignores case and punctuation. An item with fewer than ``width`` words must appear in full. Null texts and
    texts without words never match. Rows in both tables are evaluated independently, even if their ids are null or
    duplicated, but identical item rows are deduplicated. Empty input produces an empty result.
    """

    def find_matches(
        partitions: list[_BenchmarkPartition], batches: Batches
    ) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            for rows, match_batch in _search_partitions(
                partitions, batch["text"], percent
            ):
                yield match_batch.add_column(0, "doc_id", batch["doc_id"].take(rows))

    texts = spread(docs.select(col("doc_id").cast("bigint"), "text"))
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *MATCH_COLUMNS))
    match_dfs = []
    for partitions, is_last in _build_index_blocks(items, percent, width):
        matches_df = texts.mapInArrow(partial(find_matches, partitions), schema)
        match_dfs.append(matches_df if is_last else checkpoint_table(matches_df))
    return reduce(DataFrame.union, match_dfs).withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    percent: int = CONTAINMENT_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contaminated_pairs`` would match, keeping all columns. Texts are not shuffled."""

    def filter_batches(
        partitions: list[_BenchmarkPartition], batches: Batches
    ) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            is_clean = np.ones(len(batch), dtype=bool)
            for rows, _ in _search_partitions(partitions, batch["text"], percent):
                is_clean[rows] = False
            yield batch.filter(is_clean)

    clean_df = spread(docs)
    for partitions, is_last in _build_index_blocks(items, percent, width):
        clean_df = clean_df.mapInArrow(partial(filter_batches, partitions), docs.schema)
        clean_df = clean_df if is_last else checkpoint_table(clean_df)
    return clean_df


@dataclass(frozen=True)
class _BenchmarkPartition:
    """A sorted sketch index over items with the same n-gram width and sizes within a factor of two."""

    width: int
    item_ids: pa.Array
    grams: np.ndarray
    offsets: np.ndarray
    sketch_values: np.ndarray
    sketch_items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, percent: int) -> Self:
        grams, offsets = arrays.flatten_lists(items["grams"].combine_chunks())
        sizes = np.diff(offsets)
        sketch_lengths = np.minimum(
            sizes, sizes.max() - min_overlap(sizes.max(), percent) + 1
        )
        values = grams[arrays.concat_ranges(offsets[:-1], sketch_lengths)]
        item_indices = np.repeat(np.arange(len(sizes)), sketch_lengths)
        order = np.argsort(values)
        width = items["width"][0].as_py()
        item_ids = items["item_id"].combine_chunks()
        return cls(width, item_ids, grams, offsets, values[order], item_indices[order])

    def candidates(
        self, grams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and candidate item indices for each document that contains a sketch value."""
        num_slots = 1 << (FILTER_SLOTS_PER_VALUE * len(self.sketch_values)).bit_length()
        is_occupied = np.zeros(num_slots, dtype=bool)
        is_occupied[self.sketch_values & (num_slots - 1)] = True
        possible_hits = np.flatnonzero(is_occupied[grams & (num_slots - 1)])
        match_indices, starts = arrays.find_in_sorted(
            self.sketch_values, grams[possible_hits]
        )
        hits = possible_hits[match_indices]
        counts = np.searchsorted(self.sketch_values, grams[hits], "right") - starts
        bounds = np.searchsorted(hits, offsets)
        for row in np.flatnonzero(np.diff(bounds)):
            doc_slice = slice(bounds[row], bounds[row + 1])
            yield row, np.unique(
                self.sketch_items[
                    arrays.concat_ranges(starts[doc_slice], counts[doc_slice])
                ]
            )

    def overlaps(
        self, doc_grams: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each given item and the exact number of n-grams it shares with the document."""
        sizes = self.offsets[item_indices + 1] - self.offsets[item_indices]
        match_indices, _ = arrays.find_in_sorted(
            doc_grams,
            self.grams[arrays.concat_ranges(self.offsets[item_indices], sizes)],
        )
        return sizes, np.diff(
            np.searchsorted(match_indices, arrays.lengths_to_offsets(sizes))
        )


def _normalize_word(word: bytes) -> bytes:
    if word.isalnum():
        return word.lower()
    return NOT_ALPHANUMERIC.sub("", word.decode(errors="replace").casefold()).encode()


def _build_index_blocks(
    items: DataFrame, percent: int, width: int
) -> Iterator[tuple[list[_BenchmarkPartition], bool]]:
    """Index the benchmark in blocks small enough to send to every task, yielding ``(partitions, is_last)`` for each."""
    if not 0 < percent <= 100:
        raise ValueError("The containment must be from 1 to 100 percent")

    def shingle_items(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            word_hashes, offsets = hash_words(batch["text"], _normalize_word)
            widths = np.minimum(np.diff(offsets), width)
            grams = arrays.to_list_array(
                *build_shingle_sets(word_hashes, offsets, width)
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "width": widths, "grams": grams}
            )

    distinct_df = items.select(col("item_id").cast("bigint"), "text").distinct()
    sets_df = checkpoint_table(
        distinct_df.mapInArrow(
            shingle_items, "item_id long, width long, grams array<long>"
        ).filter("width > 0")
    )
    num_blocks = max(
        math.ceil((sets_df.agg(F.sum(size("grams"))).first()[0] or 0) / BLOCK_SHINGLES),
        1,
    )
    for block in range(num_blocks):
        table = sets_df.filter(
            pmod(xxhash64("item_id", "grams"), num_blocks) == block
        ).toArrow()
        sizes = table["grams"].combine_chunks().value_lengths().to_numpy()
        partition_keys = (
            np.log2(sizes).astype(np.int64) * width + table["width"].to_numpy()
        )
        yield [
            _BenchmarkPartition.of(table.filter(partition_keys == key), percent)
            for key in np.unique(partition_keys)
        ], block == num_blocks - 1


def _search_partitions(
    partitions: list[_BenchmarkPartition], texts: pa.Array, percent: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield each partition's verified matches as row indices into ``texts`` and a batch of ``MATCH_COLUMNS``."""
    hashed_words = hash_words(texts, _normalize_word)
    sets_by_width = {
        width: build_shingle_sets(*hashed_words, width)
        for width in {partition.width for partition in partitions}
    }
    for partition in partitions:
        grams, offsets = sets_by_width[partition.width]
        matches = []
        for row, item_indices in partition.candidates(grams, offsets):
            sizes, overlaps = partition.overlaps(
                grams[offsets[row] : offsets[row + 1]], item_indices
            )
            is_contained = 100 * overlaps >= percent * sizes
            matches.append(
                np.stack(
                    [np.full(len(item_indices), row), item_indices, sizes, overlaps]
                )[:, is_contained]
            )
        if matches:
            rows, item_indices, sizes, overlaps = np.hstack(matches)
            yield rows, pa.record_batch(
                [partition.item_ids.take(item_indices), sizes, overlaps],
                list(MATCH_COLUMNS),
            )
